"""Hand-worked cases of metering, misrouted lines, month-end outcomes, record collection and file readers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ratewise.operators import metering as M
from ratewise.operators.billing import account_outcomes
from ratewise.operators.coverage import classify_providers, missing_hours
from ratewise.operators.routing import misrouted_records
from ratewise.sinks.stores import replace_records
from ratewise.sources.jdbc import Connection, jdbc_options
from ratewise.sources.records import scan_usage_records

DAY = dt.date(2024, 1, 2)


def line(date="20240102", pairs="1,Project,p1", resources="1,CPU,2.5"):
    return f"R,{date},{date},01:00:00,02:00:00,{pairs},{resources}"


def parsed(spark, *raws, path="/srv/h/collector/p/f/20240102.txt"):
    return M.parse_records(spark.createDataFrame([(path, r) for r in raws], "path string, raw string"))


def test_unusable_records_are_rejected_with_a_reason(spark):
    cases = {line(): None, line("20240230"): "bad_date", line(pairs="2,Project,p1"): "bad_counts",
             line(resources="1,CPU,1,"): "bad_counts", line(resources="x"): "bad_counts", "": "bad_date",
             "R,20240102": "bad_counts", line(pairs="99999999999"): "bad_counts", line(resources="0"): None,
             line(pairs="2147483647,a"): "bad_counts", line(resources="1,CPU,-1"): "bad_value",
             line(resources="1,CPU,1.1234567"): "bad_value", line(resources="1,CPU,1.") : "bad_value",
             line(pairs='1,"Project","a,b"'): None}
    assert {r["raw"]: r["reason"] for r in parsed(spark, *cases).collect()} == cases


def test_repeats_within_a_file_count_once(spark):
    twice = line(resources="3,CPU,1,RAM,4,CPU,0.000001")
    records = parsed(spark, twice, twice + "\r", line(pairs="0"), line()).union(parsed(spark, twice, path="/other"))
    got = {(r["usage_date"], r["project"], r["resource"]): (r["units"], r["n_records"])
           for r in M.meter_usage(M.metered_records(records)).collect()}
    assert got == {(DAY, "p1", "CPU"): (Decimal("4.500002"), 3), (DAY, "p1", "RAM"): (Decimal("8.000000"), 2),
                   (DAY, None, "CPU"): (Decimal("2.500000"), 1)}


def test_metered_beside_rated_lines(spark):
    records = M.metered_records(parsed(spark, line(), line(pairs="1,Project,p2 ")))
    start = dt.datetime(2024, 1, 2, 5)
    detail = spark.createDataFrame([(1, 7, 1, start), (2, 7, 1, start), (1, 7, 2, start)],
                                   "load_id long, detail_uid long, detail_line int, usage_start timestamp_ntz")
    idents = spark.createDataFrame([(1, 7, 1, 3, "p1"), (2, 7, 1, 3, "p1  "), (1, 7, 2, 3, "p3"), (1, 7, 2, 4, "p9")],
                                   "load_id long, detail_uid long, detail_line int, ident_number int, ident_value string")
    names = spark.createDataFrame([(3, "PROJECT  "), (4, "OTHER")], "ident_number int, ident_name string")
    rows = M.metered_vs_rated(records, detail, idents, names, "2024-01-01", "2024-01-30").collect()
    assert sorted(map(tuple, rows)) == [(DAY, "p1", 1, 1), (DAY, "p2", 1, 0), (DAY, "p3", 0, 1)]


def test_lines_that_name_another_region_are_misrouted(spark):
    entries = spark.createDataFrame([("prod", "A.1", dt.date(2024, 1, 1)), ("prod", "B", dt.date(2024, 1, 3)),
                                     ("non-prod", "C", dt.date(2024, 1, 1))], "type string, name string, go_live date")
    lines = spark.createDataFrame([(f"/srv/h/collector/p/{feed}/{day}.txt", raw) for feed, day, raw in [
        ("A.1", "20240102", "x A.1"), ("A.1", "20240102", "x Ax1"), ("C", "20240102", "A.1 B"), ("C", "20240103", "A.1 B"),
        ("B", "20240102", ""), ("C", "notes", "A.1")]], "path string, raw string")
    got = sorted((r["feed"], r["log_date"].day, r["kind"], r["matched"]) for r in misrouted_records(lines, entries).collect())
    assert got == [("A.1", 2, "false_non_prod", []), ("C", 2, "false_prod", ["A.1"]), ("C", 3, "false_prod", ["A.1", "B"])]


def test_each_account_has_one_outcome(spark):
    keys = "year int, period int, account_code string"
    summary = spark.createDataFrame([(2023, 12, a, Decimal(m)) for a, m in [("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 4)]],
                                    keys + ", money_value decimal(18,4)")
    core = spark.createDataFrame([(2023, 12, "a", "x,prod"), (2023, 12, "a", "y"), (2023, 12, "b", None)],
                                 keys + ", identifiers string")
    dropped = spark.createDataFrame([(2023, 12, "c", "no_detail"), (2023, 12, "d", "no_identifiers")], keys + ", reason string")
    got = {r["account_code"]: (r["outcome"], r["n_extract_rows"], int(r["money_value"]))
           for r in account_outcomes(summary, core, dropped, "%prod%").collect()}
    assert got == {"a": ("extracted", 1, 2), "b": ("filtered", 0, 2), "c": ("no_detail", 0, 3), "d": ("no_identifiers", 0, 4)}


def test_collected_records_replace_their_days_only(spark, scratch):
    def manifest(*days):
        return spark.createDataFrame([("h", "p", "f", dt.date(2024, 1, d), f"/u/{d}") for d in days],
                                     "host string, process string, feed string, log_date date, source_path string")

    def lines(*rows):
        return spark.createDataFrame(list(rows), "path string, raw string")

    store = f"{scratch}/store"
    replace_records(lines(("/u/1", "a"), ("/u/1", "a"), ("/u/2", "b\r"), ("/u/9", "z")), manifest(1, 2), store)
    held = replace_records(lines(("/u/3", "")), manifest(2, 3), store)
    assert sorted((r["log_date"].day, r["raw"]) for r in held.collect()) == [(1, "a"), (1, "a"), (3, "")]


def test_database_reads_are_split_into_ranges():
    options = jdbc_options(Connection("jdbc:db2://host/DB"), table="usage", partition_column="id", lower_bound=0,
                           upper_bound=9, num_partitions=3)
    assert options == {"url": "jdbc:db2://host/DB", "fetchsize": "10000", "dbtable": "usage", "partitionColumn": "id",
                       "lowerBound": "0", "upperBound": "9", "numPartitions": "3"}
