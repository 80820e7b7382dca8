"""Streaming jobs: route lines, collect deliveries, track hourly coverage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.periods import as_date, as_utc_timestamp
from ratewise.operators import coverage as C
from ratewise.operators import routing as R
from ratewise.operators.deliveries import arrivals_manifest
from ratewise.session import scratch_location
from ratewise.sinks.stores import add_batch, materialize, spread_over_writers, stored_batches, with_writers
from ratewise.sources.records import scan_providers, scan_region_rules, scan_usage_records
from ratewise.sources.tables import read_table

HOURLY_AS_OF = "2024-01-31T14:30:00Z"


def _source(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None) -> DataFrame:
    """A table's Parquet files as a stream of arriving rows."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source watches a folder; a glob naming the table's file (or its
    # folder of part files) keeps other tables of the folder out.
    base = tables_dir.rstrip("/")
    return reader.option("basePath", base).parquet(f"{base}/{name}.parque[t]")


def run_to_end(df: DataFrame, output: str, checkpoint: str, partition_by: list[str] | None = None,
               name: str | None = None) -> None:
    """Append ``df`` to Parquet at ``output`` until the source has no more
    data, keeping progress in ``checkpoint``."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start(output)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def route_stream(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """The batch router applied to a stream of lines (stateless, map only)."""
    return R.route_records(lines, entries)


def stream_route_records(spark: SparkSession, tables_dir: str, output: str | None = None,
                         checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Route usage lines as they arrive into per-date prod and non-prod
    outputs (``log_date=…/route=…``); returns everything routed so far."""
    output = output or scratch_location(spark, "routed")
    checkpoint = checkpoint or scratch_location(spark, "routed-checkpoint")
    entries = scan_region_rules(read_table(spark, tables_dir, "region_rules"))
    routed = route_stream(_source(spark, tables_dir, "usage_lines", files_per_batch), entries)
    run_to_end(routed, output, checkpoint, ["log_date", "route"], "route_records")
    return (spark.read.schema(routed.schema).parquet(output)
            .select("path", "raw", F.col("log_date").cast("date").alias("log_date"), "route"))


def run_batches(stream: DataFrame, store_batch: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Hand each batch of ``stream`` to ``store_batch`` until the source has no
    more data. A batch may come again after a failure, with the same number."""
    query = (stream.writeStream.foreachBatch(store_batch).option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_collect_deliveries(spark: SparkSession, tables_dir: str, store: str | None = None,
                              checkpoint: str | None = None, target_root: str = "/collected",
                              files_per_batch: int | None = None, content: DataFrame | None = None) -> DataFrame:
    """Collect daily delivery files as the listing reports them; returns the manifest of all collected.

    ``store`` gets two tables: ``lines`` holds the files' lines (``content``,
    by default the upload area's) by process, feed and day, and ``manifest`` one
    row per file, written after its lines. A file that is listed again
    unchanged is not collected again; one with a new change time is, and
    replaces the old one in the manifest. Progress is kept in ``checkpoint``,
    so a stopped run goes on where it was.
    """
    store = store or scratch_location(spark, "collected")
    checkpoint = checkpoint or scratch_location(spark, "collected-checkpoint")
    content = read_table(spark, tables_dir, "upload_lines") if content is None else content
    lines = content.select(F.col("path").alias("source_path"), "raw")
    arrivals = arrivals_manifest(_source(spark, tables_dir, "file_inventory", files_per_batch), target_root)
    version, keys = ["source_path", "modified_at"], ("process", "feed", "log_date")

    def collect(batch: DataFrame, number: int) -> None:
        known = stored_batches(batch.sparkSession, f"{store}/manifest", arrivals.schema).where(F.col("batch") != number)
        fresh = materialize(batch.dropDuplicates(version).join(known.select(version), version, "left_anti")
                            .select(*arrivals.columns))
        rows = spread_over_writers(with_writers(fresh, list(keys)).join(lines, "source_path"), list(keys))
        add_batch(rows, number, f"{store}/lines", keys)
        add_batch(fresh, number, f"{store}/manifest")

    run_batches(arrivals, collect, checkpoint, "collect_deliveries")
    newest = F.max_by(F.struct(*arrivals.columns), "modified_at").alias("newest")
    return (stored_batches(spark, f"{store}/manifest", arrivals.schema).groupBy("source_path").agg(newest)
            .select("newest.*"))


def feed_hours_seen(records: DataFrame) -> DataFrame:
    """The feed-day-slot that each readable record covers, if it is a full hour."""
    return (C.with_start_time(records.select("host", "process", "feed", "log_date", "raw"))
            .select("host", "process", "feed", "log_date", F.col("start_time").alias("slot"))
            .where(F.col("slot").rlike(r"^\d\d:00:00$")))


def stream_hourly_coverage(spark: SparkSession, tables_dir: str, as_of=HOURLY_AS_OF, first_day=None,
                           presence: str | None = None, checkpoint: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Track feed-hour presence from streamed usage lines and report the
    expected feed-hours (from the static registry and listing) still missing.

    Which feed-hours were seen is kept in the table ``presence``, not in the
    stream's state: each batch adds those that are new, so memory does not grow
    with time, and a late line still closes its gap. The report reads the days
    it covers only.
    """
    presence = presence or scratch_location(spark, "feed-hours")
    checkpoint = checkpoint or scratch_location(spark, "feed-hours-checkpoint")
    hours = feed_hours_seen(scan_usage_records(_source(spark, tables_dir, "usage_lines", files_per_batch)))

    def add_hours(batch: DataFrame, number: int) -> None:
        seen = materialize(batch.distinct())
        first, last = seen.agg(F.min("log_date"), F.max("log_date")).first()
        known = (stored_batches(batch.sparkSession, presence, hours.schema, ("log_date",))
                 .where((F.col("batch") != number) & F.col("log_date").between(F.lit(first), F.lit(last))))
        add_batch(seen.join(known.select(C.SLOT_KEYS), C.SLOT_KEYS, "left_anti"), number, presence, ("log_date",))

    run_batches(hours, add_hours, checkpoint, "feed_hours")
    ts = as_utc_timestamp(as_of)
    first = as_date(first_day) if first_day is not None else ts.date().replace(day=1)
    seen = stored_batches(spark, presence, hours.schema, ("log_date",)).where(F.col("log_date").between(F.lit(first), F.lit(ts.date())))
    expected = C.expected_hours(read_table(spark, tables_dir, "file_inventory"),
                                C.classify_providers(scan_providers(read_table(spark, tables_dir, "provider_registry"))),
                                as_of, first)
    return expected.join(seen.select(C.SLOT_KEYS), C.SLOT_KEYS, "left_anti")
