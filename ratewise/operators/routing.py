"""Routing of usage lines to prod and non-prod by effective-dated region rules.

The rules are a small configuration list. They are folded into one pattern of
region names per go-live date, so routing is a single whole-stage-codegen map
stage with no shuffle of the lines, and its plan grows with the dates only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.paths import DEFAULT_ROOT, area_parts, day_of_file_name, name_of
from ratewise.functions.text import any_of
from ratewise.operators.common import with_columns_once

PROD_TYPE = "prod"


def classify_regions(entries: DataFrame, log_date) -> DataFrame:
    """Per region entry: prod exactly when its group type is ``prod`` and its
    valid go-live date is on or before ``log_date``."""
    day = F.lit(log_date).cast("date")
    is_prod = F.coalesce((F.col("type") == PROD_TYPE) & F.col("go_live").isNotNull() & (F.col("go_live") <= day),
                         F.lit(False))
    return entries.select("group_no", "type", "name", "go_live", is_prod.alias("is_prod"))


def prod_patterns(entries: DataFrame) -> dict[date, str]:
    """Per go-live date, a pattern that finds any name of the prod-group entries of that date."""
    named = entries.where((F.col("type") == PROD_TYPE) & F.col("go_live").isNotNull() & F.col("name").isNotNull())
    dates = named.groupBy("go_live").agg(F.sort_array(F.collect_set("name")).alias("names")).orderBy("go_live")
    return {row["go_live"]: any_of(row["names"]) for row in dates.collect()}


def route_records(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """``path, raw, log_date, route`` of every line occurrence.

    ``log_date`` is the file's ``yyyyMMdd`` name; a line is ``prod`` when it
    contains, case-sensitively, the name of a region in production on that
    date, else ``non_prod``. Lines stay unchanged.
    """
    log_date = day_of_file_name(name_of(F.col("path")))
    hit = F.lit(False)
    for go_live, names in prod_patterns(entries).items():
        hit = hit | F.coalesce((F.lit(go_live) <= F.col("log_date")) & F.col("raw").rlike(names), F.lit(False))
    route = F.when(hit, "prod").otherwise("non_prod")
    return lines.select("path", "raw", log_date.alias("log_date")).withColumn("route", route)


def misrouted_records(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Lines whose route disagrees with the feed that holds them.

    ``false_prod``: sent to prod only because the line mentions a region in
    production, listed in ``matched``. ``false_non_prod``: a line of a feed in
    production that does not name it.
    """
    named = entries.where((F.col("type") == PROD_TYPE) & F.col("go_live").isNotNull() & F.col("name").isNotNull())
    rules = named.agg(F.collect_set(F.struct("name", "go_live"))).scalar()
    routed = with_columns_once(route_records(lines, entries), {"rules": rules})
    live = F.transform(F.filter("rules", lambda r: r["go_live"] <= F.col("log_date")), lambda r: r["name"])
    feed = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    in_production = F.coalesce(F.array_contains(live, F.col("feed")), F.lit(False))
    kind = (F.when((F.col("route") == "prod") & ~in_production, "false_prod")
            .when((F.col("route") == "non_prod") & in_production, "false_non_prod"))
    matched = F.array_sort(F.array_distinct(F.filter(live, lambda name: F.col("raw").contains(name))))
    return (routed.withColumn("feed", feed).withColumn("kind", kind)
            .where(F.col("kind").isNotNull())
            .select("path", "raw", "log_date", "feed", "kind",
                    F.when(F.col("kind") == "false_prod", matched).otherwise(F.array().cast("array<string>"))
                    .alias("matched")))


def routed_volume(routed: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Lines and bytes (UTF-8, plus one newline each) per day, host, feed and route."""
    parts = area_parts(F.col("path"), "collector", root)
    return (routed.select("log_date", parts["host"].alias("host"), parts["feed"].alias("feed"), "route",
                          (F.octet_length("raw") + F.lit(1)).alias("n"))
            .groupBy("log_date", "host", "feed", "route")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n").cast("long").alias("n_bytes")))
