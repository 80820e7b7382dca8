"""Metering: usage records become daily units per project and resource.

A record's fields are counted before they are read: after the five leading
fields comes the number of name/value pairs and the pairs themselves, then the
number of resource/value pairs and these. A record that does not add up is
rejected whole, so that no part of it is charged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.periods import parse_date_strict
from ratewise.functions.text import csv_field_text, split_csv_fields, strip_one_cr, unquote_field
from ratewise.operators.billing import resolve_identifiers
from ratewise.operators.common import with_columns_once

PAIRS_AT = 5


def _count_at(index: int | Column) -> Column:
    """The number in a field, null unless it is written in digits and below the number of fields."""
    field = F.get("fields", index)
    number = F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("int"))
    return F.when(number < F.size("fields"), number)


def _pairs(fields: Column, start: Column, n: Column) -> Column:
    """``n`` structs ``name, value`` of the fields from index ``start``."""
    names = F.filter(F.slice(fields, start + 1, 2 * n), lambda _, i: i % 2 == 0)
    values = F.filter(F.slice(fields, start + 1, 2 * n), lambda _, i: i % 2 == 1)
    return F.arrays_zip(names.alias("name"), values.alias("value"))


def parse_records(lines: DataFrame) -> DataFrame:
    """``path, raw, usage_date, project, resources, reason`` of every usage line.

    ``reason`` says why a line is unusable (``bad_date``, ``bad_counts``,
    ``bad_value``) and is null for a valid one. ``resources`` holds ``name,
    value`` as written.
    """
    fields = with_columns_once(lines.select("path", "raw"), {"fields": split_csv_fields(strip_one_cr(F.col("raw")))})
    counted = fields.withColumn("n_pairs", _count_at(PAIRS_AT))
    resources_at = F.lit(PAIRS_AT + 1) + 2 * F.col("n_pairs")
    counted = counted.withColumn("n_resources", _count_at(resources_at))
    fits = F.coalesce(resources_at + 1 + 2 * F.col("n_resources") == F.size("fields"), F.lit(False))
    read = with_columns_once(counted, {
        "usage_date": parse_date_strict(F.get("fields", 1), "yyyyMMdd"), "fits": fits,
        "pairs": F.when(fits, _pairs(F.col("fields"), F.lit(PAIRS_AT + 1), F.col("n_pairs"))),
        "resources": F.when(fits, _pairs(F.col("fields"), resources_at + 1, F.col("n_resources")))})
    numeric = F.forall("resources", lambda r: r["value"].rlike(r"^[0-9]{1,12}(\.[0-9]{1,6})?\z"))
    reason = (F.when(F.col("usage_date").isNull(), "bad_date").when(~F.col("fits"), "bad_counts")
              .when(~numeric, "bad_value"))
    project = F.get(F.filter("pairs", lambda p: p["name"] == "Project"), 0)["value"]
    return read.select("path", "raw", "usage_date", project.alias("project"), "resources", reason.alias("reason"))


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Unusable lines with their file and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "raw", "reason")


def metered_records(parsed: DataFrame) -> DataFrame:
    """Valid records, each once per file. Repeats are found by a 256-bit hash, so
    the shuffle carries no line."""
    line = F.unhex(F.sha2(strip_one_cr(F.col("raw")), 256)).alias("line")
    return (parsed.where(F.col("reason").isNull()).select("path", line, "usage_date", "project", "resources")
            .distinct())


def meter_usage(records: DataFrame) -> DataFrame:
    """Units and carrying records per record date, project and resource."""
    names = F.transform("resources", lambda r: r["name"])
    used = (records.select("usage_date", "project", names.alias("names"), F.posexplode("resources").alias("at", "used"))
            .select("usage_date", "project", F.col("used.name").alias("resource"),
                    F.col("used.value").cast("decimal(18,6)").alias("value"),
                    (F.array_position("names", F.col("used.name")) == F.col("at") + 1).alias("first")))
    return (used.groupBy("usage_date", "project", "resource")
            .agg(F.sum("value").cast("decimal(28,6)").alias("units"), F.count_if("first").alias("n_records")))


def metered_vs_rated(records: DataFrame, detail: DataFrame, idents: DataFrame, names: DataFrame,
                     first_day, last_day) -> DataFrame:
    """Metered records beside rated detail lines per day and project.

    A project on one side only was used and never charged, or charged without
    use. Both sides are aggregated before they meet.
    """
    days = F.col("usage_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    keys = ["usage_date", "project"]
    metered = (records.where(days & F.col("project").isNotNull()).select("usage_date", F.rtrim("project").alias("project"))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records")))
    line = ["load_id", "detail_uid", "detail_line"]
    projects = (resolve_identifiers(idents, names)
                .where((F.col("ident_name") == "PROJECT") & F.col("ident_value").isNotNull())
                .select(*line, F.col("ident_value").alias("project")))
    rated = (detail.select(*line, F.to_date("usage_start").alias("usage_date")).where(days).join(projects, line)
             .select(*keys, "detail_uid", "detail_line").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_detail_lines")))
    zero = F.lit(0).cast("bigint")
    return metered.join(rated, keys, "full_outer").select(
        *keys, *[F.coalesce(c, zero).alias(c) for c in ("n_records", "n_detail_lines")])


def with_start(parsed: DataFrame) -> DataFrame:
    """Valid records of :func:`parse_records` plus ``start`` in seconds since 1970, null
    unless the record's time is a real ``HH:MM:SS``."""
    time = unquote_field(csv_field_text(strip_one_cr(F.col("raw")), 3))
    read = with_columns_once(parsed.where(F.col("reason").isNull()), {"time": time})
    of_day = (F.substring("time", 1, 2).try_cast("int") * 3600 + F.substring("time", 4, 2).try_cast("int") * 60
              + F.substring("time", 7, 2).try_cast("int"))
    real = F.col("time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return read.withColumn("start", F.when(real, F.unix_date("usage_date").cast("bigint") * 86_400 + of_day)).drop("time")


def hourly_demand(started: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Units and carrying records per resource for every hour from ``first`` to ``last``, those without usage included."""
    zero = int(first.replace(tzinfo=dt.timezone.utc).timestamp())
    hours = int((last - first).total_seconds()) // 3600
    hour = F.floor((F.col("start") - zero) / 3600).cast("int")
    line = F.unhex(F.sha2(strip_one_cr(F.col("raw")), 256)).alias("line")
    records = started.select("path", line, hour.alias("usage_date"), F.lit(None).cast("string").alias("project"), "resources")
    used = meter_usage(records.where(F.col("usage_date").between(0, hours)).distinct()).withColumnRenamed("usage_date", "hour")
    used = used.drop("project")
    grid = used.select("resource").distinct().select("resource", F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("hour"))
    at = F.lit(first).cast("timestamp_ntz") + F.expr("make_dt_interval(0, hour)")
    return grid.join(used, ["resource", "hour"], "left").select(
        at.alias("hour_ts"), "resource", F.coalesce("units", F.lit(0)).cast("decimal(28,6)").alias("units"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
