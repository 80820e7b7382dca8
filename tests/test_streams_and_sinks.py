"""Streams resume without loss or repeats; writers replace what they cover."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from ratewise import session
from ratewise.operators import routing as R
from ratewise.plans import coverage, routing
from ratewise.sinks.delimited import write_text_file
from ratewise.sinks.stores import add_batch, stored_batches, write_lines_by_day, write_routed
from ratewise.sources.records import scan_region_rules
from ratewise.sources.tables import read_table
from ratewise.streaming import jobs as S


def staged_tables(spark, source_dir, target_dir, n_parts):
    """Copy the usage lines into ``n_parts`` separate part files (arrivals) and
    the static tables as they are; returns the part file names in order."""
    for name in ("region_rules", "provider_registry", "file_inventory"):
        read_table(spark, source_dir, name).write.parquet(f"{target_dir}/staging/{name}")
        os.rename(next(p for p in _parts(f"{target_dir}/staging/{name}")), f"{target_dir}/{name}.parquet")
    lines = read_table(spark, source_dir, "usage_lines").repartition(n_parts, "path")
    lines.write.parquet(f"{target_dir}/staging/usage_lines")
    return sorted(_parts(f"{target_dir}/staging/usage_lines"))


def _parts(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet")]


def arrive(parts, target_dir):
    os.makedirs(f"{target_dir}/usage_lines.parquet", exist_ok=True)
    for p in parts:
        os.rename(p, f"{target_dir}/usage_lines.parquet/{os.path.basename(p)}")


def as_multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_routing_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    parts = staged_tables(spark, small_dir, scratch, 4)
    out, chk = f"{scratch}/routed", f"{scratch}/routed-checkpoint"
    arrive(parts[:2], scratch)
    first = S.stream_route_records(spark, scratch, output=out, checkpoint=chk, files_per_batch=1).count()
    arrive(parts[2:], scratch)
    result = S.stream_route_records(spark, scratch, output=out, checkpoint=chk, files_per_batch=1)
    batch = routing.route_records(spark, small_dir)
    cols = ["path", "raw", "log_date", "route"]
    assert 0 < first < result.count()
    assert as_multiset(result, cols) == as_multiset(batch, cols)


def test_stream_coverage_equals_batch_after_restart(spark, small_dir, scratch):
    parts = staged_tables(spark, small_dir, scratch, 3)
    presence, chk = f"{scratch}/presence", f"{scratch}/presence-checkpoint"
    arrive(parts[:1], scratch)
    early = S.stream_hourly_coverage(spark, scratch, presence=presence, checkpoint=chk).count()
    arrive(parts[1:], scratch)
    final = S.stream_hourly_coverage(spark, scratch, presence=presence, checkpoint=chk)
    cols = ["host", "process", "feed", "log_date", "slot"]
    assert early > final.count()
    assert as_multiset(final, cols) == as_multiset(coverage.missing_hours(spark, small_dir), cols)


def test_stream_collection_stores_each_file_once_after_a_restart(spark, scratch):
    path = "/srv/h1/upload/consolidation_nova_compute/A_nova/202401{:02}.txt".format
    lines = [(path(1), "a"), (path(1), "a"), (path(2), "b\r"), (path(3), ""), ("/srv/h1/upload/other/A/20240101.txt", "no")]
    spark.createDataFrame(lines, "path string, raw string").write.parquet(f"{scratch}/upload_lines.parquet")

    def arrive(*entries):
        rows = [(p, False, 9, dt.datetime(2024, 2, 1, hour)) for p, hour in entries]
        (spark.createDataFrame(rows, "path string, is_dir boolean, length long, modified_at timestamp").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/file_inventory.parquet"))

    def collect():
        manifest = S.stream_collect_deliveries(spark, scratch, store=f"{scratch}/store", checkpoint=f"{scratch}/checkpoint")
        stored = spark.read.parquet(f"{scratch}/store/lines").select("source_path", "raw").collect()
        return sorted((r["source_path"], r["modified_at"].hour) for r in manifest.collect()), sorted(map(tuple, stored))

    arrive((path(1), 1), (path(4), 1), (path(1), 1), ("/srv/h1/upload/other/A/20240101.txt", 1))
    assert collect() == ([(path(1), 1), (path(4), 1)], [(path(1), "a"), (path(1), "a")])
    assert collect()[1] == [(path(1), "a"), (path(1), "a")]
    # Listed again unchanged, listed first, and changed since it was collected.
    arrive((path(1), 1), (path(2), 2), (path(4), 5))
    assert collect() == ([(path(1), 1), (path(2), 2), (path(4), 5)], [(path(1), "a"), (path(1), "a"), (path(2), "b\r")])


def test_repeated_batch_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 2))], "feed string, log_date date")
    table = f"{scratch}/table"
    assert stored_batches(spark, table, rows.schema, ("log_date",)).count() == 0
    for _ in range(2):
        add_batch(rows, 0, table, ("log_date",))
        add_batch(rows.limit(1), 1, table, ("log_date",))
    stored = stored_batches(spark, table, rows.schema, ("log_date",)).collect()
    assert sorted((r["feed"], r["batch"]) for r in stored) == [("a", 0), ("a", 1), ("b", 0)]


def test_day_store_is_read_by_day(spark, small_dir, scratch):
    store = f"{scratch}/lines"
    write_lines_by_day(read_table(spark, small_dir, "usage_lines"), store)
    from_table = coverage.audit_hourly_coverage(spark, small_dir)
    from_store = coverage.audit_hourly_coverage(spark, small_dir, line_store=store)
    pruned = coverage.missing_hours(spark, small_dir, line_store=store)
    assert as_multiset(from_store, from_table.columns) == as_multiset(from_table, from_table.columns)
    assert as_multiset(pruned, pruned.columns) == as_multiset(coverage.missing_hours(spark, small_dir), pruned.columns)
    for df in (from_store, pruned):
        scans = [line for line in df._jdf.queryExecution().toString().split("\n") if "FileScan" in line and "/lines]" in line]
        assert scans and all("PartitionFilters: [isnotnull(log_date" in line for line in scans)


def test_routed_outputs_exist_for_both_routes_and_are_replaced(spark, scratch):
    rules = scan_region_rules(spark.createDataFrame(
        [(1, "prod", "c", [("EU", "2018-01-01")])],
        "group_no int, type string, consolidation string, regions array<struct<name:string,date:string>>"))
    lines = spark.createDataFrame([("/srv/h/collector/p/f/20180105.txt", "EU line\r"),
                                   ("/srv/h/collector/p/f/20180106.txt", "US line"),
                                   ("/srv/h/collector/p/f/notes.txt", "EU")], "path string, raw string")
    out = f"{scratch}/routed"
    write_routed(spark, R.route_records(lines, rules), out)
    assert sorted(d for d in os.listdir(out) if d[0] not in "._") == ["log_date=2018-01-05", "log_date=2018-01-06"]
    assert sorted(os.listdir(out + "/log_date=2018-01-05")) == ["route=non_prod", "route=prod"]
    assert spark.read.option("lineSep", "\n").text(out + "/log_date=2018-01-05/route=prod").collect()[0][0] == "EU line\r"
    again = spark.createDataFrame([("/srv/h/collector/p/f/20180105.txt", "US only")], "path string, raw string")
    write_routed(spark, R.route_records(again, rules), out)
    assert spark.read.text(out + "/log_date=2018-01-05/route=prod").count() == 0
    assert [r[0] for r in spark.read.text(out + "/log_date=2018-01-05/route=non_prod").collect()] == ["US only"]
    assert spark.read.text(out + "/log_date=2018-01-06/route=non_prod").count() == 1


def test_month_end_export_file(spark, small_dir, scratch):
    from ratewise.plans import billing
    target = f"{scratch}/extract.txt"
    lines = billing.export_delimited(spark, small_dir, output_path=target)
    with open(target, encoding="utf-8") as handle:
        text = handle.read().split("\n")
    assert text[-1] == "" and text[:-1] == [r["line"] for r in lines.orderBy("line_no").collect()]
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == list(range(1, len(text)))


def test_failed_export_leaves_the_earlier_file(spark, scratch):
    target = f"{scratch}/extract.csv"
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(30, 0, -1)], "line_no long, line string")
    write_text_file(spark, lines, target)
    with pytest.raises(Exception, match="out of ink"):
        write_text_file(spark, lines.selectExpr("line_no", "raise_error('out of ink') as line"), target)
    with open(target, encoding="utf-8") as handle:
        assert handle.read() == "".join(f"line {i}\n" for i in range(1, 31))


def test_cluster_needs_shared_folders(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    assert session.warehouse_location(spark, "outbox").endswith("/ratewise/outbox")
    default = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    monkeypatch.setattr(session, "_default_warehouse", lambda: default)
    assert session.warehouse_location(spark, "outbox").endswith("/ratewise/outbox")
    # The file that marks the folder is gone again.
    assert not [name for name in os.listdir(default) if name.startswith(".shared-")]
    elsewhere = SimpleNamespace(name=f"{default}/file-of-another-machine")
    monkeypatch.setattr(session.tempfile, "NamedTemporaryFile", lambda **_: nullcontext(elsewhere))
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        session.warehouse_location(spark, "outbox")
