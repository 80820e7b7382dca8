"""Billing tables from a relational database through Spark's JDBC source.

Reads are split into parallel ranges of a numeric column, so that each task
fetches one slice with its own connection; ``fetchsize`` bounds the rows per
round trip. Credentials come from the caller, never from this package.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """Where and how to connect: ``url`` such as ``jdbc:db2://host:50000/DB``."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    fetchsize: int = 10_000


def jdbc_options(conn: Connection, table: str | None = None, query: str | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None) -> dict[str, str]:
    """Options of one JDBC read; a partitioned read needs column, bounds and count."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    options = {"url": conn.url, "fetchsize": str(conn.fetchsize)}
    if table is not None:
        options["dbtable"] = table
    else:
        options["query"] = query
    if conn.user is not None:
        options["user"] = conn.user
    if conn.password is not None:
        options["password"] = conn.password
    if conn.driver is not None:
        options["driver"] = conn.driver
    if partition_column is not None:
        if table is None:
            raise ValueError("partitioned reads need a table, not a query")
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        options.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    return options


def scan_jdbc(spark: SparkSession, conn: Connection, table: str | None = None,
              query: str | None = None, **partitioning) -> DataFrame:
    """Rows of ``table`` (or of ``query``) read over JDBC, in parallel ranges when
    ``partition_column``, ``lower_bound``, ``upper_bound`` and ``num_partitions``
    are given."""
    options = jdbc_options(conn, table=table, query=query, **partitioning)
    return spark.read.format("jdbc").options(**options).load()
