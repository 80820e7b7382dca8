"""Run a user's SQL report over the billing tables and export the result."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.periods import previous_period
from ratewise.sinks.delimited import delimited_line, write_text_file
from ratewise.sources.tables import BILLING_TABLES, register_views


def bundled_report(name: str = "month_end_extract") -> str:
    """Text of a report shipped in ``ratewise/plans/reports``."""
    return resources.files("ratewise.plans").joinpath("reports", f"{name}.sql").read_text()


def run_sql_report(spark: SparkSession, tables_dir: str, sql: str | None = None, sql_path: str | None = None,
                   args: dict | None = None, output_path: str | None = None, as_of="2024-01-31",
                   pattern: str = "%eu-prod%") -> DataFrame:
    """Result of a Spark SQL report (CTEs allowed) over views of the billing
    tables; with ``output_path``, written as the headerless comma-joined file
    in the report's row order (dates ``yyyyMMdd``, nulls ``None``).

    Without ``sql`` or ``sql_path`` the bundled month-end extract runs for the
    period before as_of's month, with ``pattern`` as identifier filter.
    """
    if sql is None and sql_path is not None:
        with open(sql_path, encoding="utf-8") as handle:
            sql = handle.read()
    if sql is None:
        sql = bundled_report()
        year, period = previous_period(as_of)
        args = {"year": year, "period": period, "pattern": pattern, **(args or {})}
    register_views(spark, tables_dir, BILLING_TABLES)
    result = spark.sql(sql, args=args or None)
    if output_path is not None:
        # These numbers grow with the order of the rows.
        numbered = result.select(delimited_line(result).alias("line"), F.monotonically_increasing_id().alias("line_no"))
        write_text_file(spark, numbered, output_path)
    return result
