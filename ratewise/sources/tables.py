"""Parquet tables of the rating database and the collector hosts.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy; callers
select the columns and filters they need so that Catalyst prunes the scan and
pushes the predicates into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.paths import day_of_file_name

BILLING_TABLES = ("usage_summary", "usage_detail", "detail_idents", "ident_names")
HOST_TABLES = ("usage_lines", "file_inventory", "job_definitions", "job_logs")
CONFIG_TABLES = ("provider_registry", "region_rules", "recipient_groups")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def day_lines(spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date, store: str | None = None) -> DataFrame:
    """``path, raw`` of the usage lines in files of the days ``first`` to ``last``.

    From a ``store`` that keeps lines by day (``ratewise.sinks.stores.write_lines_by_day``),
    only the folders of these days are read. Without one, the table
    ``usage_lines`` is searched by file name.
    """
    if store is None:
        lines = read_table(spark, tables_dir, "usage_lines")
        return lines.where(day_of_file_name(F.substring_index("path", "/", -1)).between(F.lit(first), F.lit(last)))
    stored = spark.read.schema("path string, raw string, log_date date").parquet(store)
    return stored.where(F.col("log_date").between(F.lit(first), F.lit(last))).select("path", "raw")


def register_views(spark: SparkSession, tables_dir: str, names=BILLING_TABLES) -> None:
    """Register each table as a temporary view of the same name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
