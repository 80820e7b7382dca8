"""Hourly coverage jobs over the collector tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.paths import day_file, feed_dir
from ratewise.functions.periods import as_date, as_utc_timestamp
from ratewise.operators import coverage as C
from ratewise.sources.records import scan_providers as parse_providers
from ratewise.sources.records import scan_usage_records as parse_usage_lines
from ratewise.session import warehouse_location
from ratewise.sinks.stores import materialize, write_lines_by_day
from ratewise.sources.tables import day_lines, read_table

HOURLY_AS_OF = "2024-01-31T14:30:00Z"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_usage_lines(read_table(spark, tables_dir, "usage_lines"))


def _providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_providers(read_table(spark, tables_dir, "provider_registry"))


def scan_usage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines with host, process, feed, day and CSV fields."""
    return _records(spark, tables_dir).drop("path")


def scan_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider names of the registry, with a parse flag per line."""
    return _providers(spark, tables_dir)


def classify_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector process and status of each provider."""
    return C.classify_providers(_providers(spark, tables_dir))


def records_missing_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records lacking required metadata fields."""
    return C.records_missing_metadata(_records(spark, tables_dir))


def unreadable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines too short to hold a start time."""
    return C.unreadable_records(_records(spark, tables_dir))


def observed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct start times per daily usage file."""
    return C.observed_hours(_records(spark, tables_dir))


def missing_hours(spark: SparkSession, tables_dir: str, as_of=HOURLY_AS_OF, line_store: str | None = None) -> DataFrame:
    """Feed-hours of the month to as_of without any record.

    With a ``line_store`` that keeps lines by day, only these days are read.
    """
    last = as_utc_timestamp(as_of).date()
    lines = day_lines(spark, tables_dir, last.replace(day=1), last, line_store)
    return C.missing_hours(parse_usage_lines(lines), read_table(spark, tables_dir, "file_inventory"),
                           C.classify_providers(_providers(spark, tables_dir)), as_of)


def missing_paths(spark: SparkSession, tables_dir: str, as_of=HOURLY_AS_OF) -> DataFrame:
    """Absent feed directories and daily files of the month to as_of."""
    last = as_utc_timestamp(as_of).date()
    return C.missing_paths(read_table(spark, tables_dir, "file_inventory"),
                           C.classify_providers(_providers(spark, tables_dir)), last.replace(day=1), last)


def feed_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, lines, repeats and bad records per listed daily usage file."""
    return C.feed_daily_volume(read_table(spark, tables_dir, "file_inventory"), _records(spark, tables_dir))


def unregistered_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed directories unknown to the registry, and unserved providers."""
    return C.unregistered_feeds(read_table(spark, tables_dir, "file_inventory"), _providers(spark, tables_dir))


def audit_hourly_coverage(spark: SparkSession, tables_dir: str, as_of=HOURLY_AS_OF, log_date=None,
                          mode: str = "up_to_now", line_store: str | None = None) -> DataFrame:
    """Hourly coverage findings of one day (default: as_of's date).

    The audit reads the day's lines twice (record checks and covered hours).
    A ``line_store`` that keeps lines by day gives them directly. Without one,
    they are taken from the full table once, by file name, and written to
    the checkpoint folder; the whole table is scanned a single time.
    """
    day = as_date(log_date) if log_date is not None else as_utc_timestamp(as_of).date()
    lines = day_lines(spark, tables_dir, day, day, line_store)
    if line_store is None:
        lines = materialize(lines)
    return C.audit_hourly_coverage(parse_usage_lines(lines), read_table(spark, tables_dir, "file_inventory"),
                                   _providers(spark, tables_dir), day, as_of, mode)


def feed_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each collector feed's days on which each hour has a record,
    over all usage lines; tells hours a feed always skips from one-off gaps."""
    return C.feed_hour_profile(_records(spark, tables_dir))


def feed_outages(spark: SparkSession, tables_dir: str, as_of=HOURLY_AS_OF) -> DataFrame:
    """Outages of collector feeds in the month to as_of: from when to when, and whether they last."""
    return C.feed_outages(missing_hours(spark, tables_dir, as_of), as_of)


def backfill_missing_hours(spark: SparkSession, tables_dir: str, as_of=HOURLY_AS_OF, store: str | None = None) -> DataFrame:
    """Upload-area records for the hours that collector feeds lack.

    The collector's lines and the added ones are stored together by day in
    ``store`` (default: in the session's warehouse folder), where the audits can
    read them. A rerun replaces the days, so no line is added twice.
    """
    added = materialize(C.backfill_records(missing_hours(spark, tables_dir, as_of), read_table(spark, tables_dir, "upload_lines")))
    path = day_file(feed_dir(F.col("host"), "collector", F.col("process"), F.col("feed")), F.col("log_date"))
    whole = read_table(spark, tables_dir, "usage_lines").select("path", "raw").union(added.select(path, "raw"))
    write_lines_by_day(whole, store or warehouse_location(spark, "usage_by_day"))
    return added
