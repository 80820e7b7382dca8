"""Helpers shared by the audit operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.paths import DEFAULT_ROOT, host_of


def hosts(inventory: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Distinct hosts: folders directly below ``root`` that the listing shows."""
    return (inventory.select(host_of(F.col("path"), root).alias("host"))
            .where(F.col("host").isNotNull()).distinct())


def per_host(hosts: DataFrame, entries: DataFrame) -> DataFrame:
    """Each host with every row of ``entries``, a configuration list.

    The list reaches the hosts as the result of a scalar subquery, so the plan
    does not grow with it.
    """
    listed = entries.agg(F.collect_list(F.struct(*entries.columns))).scalar()
    return hosts.select("host", F.inline(listed))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row.

    The columns come out of a one-element ``inline`` (a generator). A filter
    on them stays above it instead of being pushed below with the expressions
    copied into every predicate (filters get no common-subexpression
    elimination), while filters on ``df``'s own columns still run first.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)
