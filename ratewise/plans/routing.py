"""Routing jobs over the usage lines and region rules of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import routing as R
from ratewise.session import warehouse_location
from ratewise.sinks.stores import write_routed
from ratewise.sources.records import scan_region_rules as flatten_region_rules
from ratewise.sources.tables import read_table

ROUTING_DAY = "2024-01-15"


def scan_region_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per region entry with its parsed go-live date."""
    return flatten_region_rules(read_table(spark, tables_dir, "region_rules"))


def classify_regions(spark: SparkSession, tables_dir: str, log_date=ROUTING_DAY) -> DataFrame:
    """Which configured regions are in production on ``log_date``."""
    return R.classify_regions(scan_region_rules(spark, tables_dir), log_date)


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_records(read_table(spark, tables_dir, "usage_lines"), scan_region_rules(spark, tables_dir))


def route_records(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Every usage line with its route; the per-date prod and non-prod outputs
    are written to ``output_root`` (default: in the session's warehouse folder)."""
    routed = _routed(spark, tables_dir)
    write_routed(spark, routed, output_root or warehouse_location(spark, "routed"))
    return routed


def routed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes per day, host, feed and route."""
    return R.routed_volume(_routed(spark, tables_dir))


def misrouted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines whose route disagrees with the feed that holds them."""
    return R.misrouted_records(read_table(spark, tables_dir, "usage_lines"), scan_region_rules(spark, tables_dir))
