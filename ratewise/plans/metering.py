"""Metering jobs over the usage lines of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.periods import as_minute
from ratewise.operators import metering as M
from ratewise.session import warehouse_location
from ratewise.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-01-30"


def meter_usage(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Daily units per project and resource, ready for rating.

    Unusable lines replace the table at ``rejects`` (default: in the session's
    warehouse folder), each with its file and the reason.
    """
    parsed = M.parse_records(read_table(spark, tables_dir, "usage_lines"))
    M.rejected_records(parsed).write.mode("overwrite").parquet(rejects or warehouse_location(spark, "rejected_usage"))
    return M.meter_usage(M.metered_records(parsed))


def metered_vs_rated(spark: SparkSession, tables_dir: str, first_day=FIRST_DAY, last_day=LAST_DAY) -> DataFrame:
    """Usage that is never charged, and charges without usage, per day and project."""
    records = M.metered_records(M.parse_records(read_table(spark, tables_dir, "usage_lines")))
    tables = (read_table(spark, tables_dir, name) for name in ("usage_detail", "detail_idents", "ident_names"))
    return M.metered_vs_rated(records, *tables, first_day, last_day)


def hourly_demand(spark: SparkSession, tables_dir: str, start: str = "202401010000", end: str = "202401302300",
                  rejects: str | None = None) -> DataFrame:
    """Metered units per resource for every hour from ``start`` to ``end`` (``yyyyMMddHHmm``).

    Valid records without a real start time replace the table at ``rejects``
    (default: in the session's warehouse folder).
    """
    first, last = as_minute(start), as_minute(end)
    if first >= last:
        raise ValueError(f"{start} is not before {end}")
    started = M.with_start(M.parse_records(read_table(spark, tables_dir, "usage_lines")))
    (started.where(F.col("start").isNull()).select("path", "raw").write.mode("overwrite")
     .parquet(rejects or warehouse_location(spark, "usage_without_time")))
    return M.hourly_demand(started.where(F.col("start").isNotNull()), first, last)
