"""Hourly coverage of usage feeds: providers, record checks, missing hours.

Usage lines are parsed with built-in expressions (see
``ratewise.sources.records``). Expected feed-hours are generated per feed
directory from bounded day and slot sequences (no cross join), and compared
with the observed hours by an anti join on the feed-day-slot key; the
observed side is a distinct over partial aggregates, so a hot feed holding a
large share of the lines shrinks map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.messages import message_for
from ratewise.functions.paths import DEFAULT_ROOT, area_parts, day_file, feed_dir, feed_dir_parts
from ratewise.functions.periods import as_date, as_utc_timestamp, day_sequence, slot_sequence
from ratewise.functions.text import csv_field_text, has_field, has_fields, strip_one_cr, unquote_field
from ratewise.operators.common import hosts, per_host, typed_null, with_columns_once

REQUIRED_FIELDS = ("ActionInProgress", "NetworkZone", "TemplateName")
FEED_KEYS = ["host", "process", "feed"]
SLOT_KEYS = ["host", "process", "feed", "log_date", "slot"]


def classify_providers(providers: DataFrame) -> DataFrame:
    """``provider_name, feed, process, status`` per distinct provider name.

    ``*_nova`` is checked under ``nova_compute``; ``*_cinder`` is checked under
    ``cinder_volume`` unless the name contains ``VMWARE`` (skipped: no records
    are expected); anything else is invalid. Tests are case-sensitive.
    """
    name = F.col("provider_name")
    nova = name.endswith("_nova")
    cinder = name.endswith("_cinder")
    vmware = name.contains("VMWARE")
    return (providers.where(name.isNotNull()).select("provider_name").distinct()
            .select("provider_name", name.alias("feed"),
                    F.when(nova, "nova_compute").when(cinder & ~vmware, "cinder_volume").alias("process"),
                    F.when(nova, "checked").when(cinder & vmware, "skipped").when(cinder, "checked")
                    .otherwise("invalid").alias("status")))


def readable(records: DataFrame) -> DataFrame:
    """Records with at least four fields (a start time at index 3)."""
    return records.where(has_fields(F.col("raw"), 4))


def with_start_time(records: DataFrame) -> DataFrame:
    """``records`` plus ``start_time``, the field at index 3, null for records
    with fewer than four fields. The field is cut out of ``raw`` once per
    record, without splitting the whole line."""
    cut = with_columns_once(records, {"_start": csv_field_text(F.col("raw"), 3)})
    return cut.withColumn("start_time", unquote_field(F.col("_start"))).drop("_start")


def missing_names(line: Column, required=REQUIRED_FIELDS) -> Column:
    """Required names that are no whole field of the line, in the order given: one
    anchored match per name instead of a full split."""
    if not required:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~has_field(line, n), F.lit(n)) for n in required]))


def records_missing_metadata(records: DataFrame, required=REQUIRED_FIELDS) -> DataFrame:
    """Readable records lacking any required metadata name, with the names."""
    missing = with_columns_once(readable(records).select("host", "process", "feed", "log_date", "raw"),
                                {"missing": missing_names(F.col("raw"), required)})
    return (missing.select("host", "process", "feed", "log_date", "raw", "missing")
            .where(F.size("missing") > 0))


def unreadable_records(records: DataFrame) -> DataFrame:
    """Records with fewer than four fields, with their field count."""
    return (records.where(~has_fields(F.col("raw"), 4))
            .select("host", "process", "feed", "log_date", "raw", F.size("fields").cast("int").alias("n_fields")))


def observed_hours(records: DataFrame) -> DataFrame:
    """Distinct start times per daily file, with line and distinct-line counts."""
    return (with_start_time(records.select("host", "process", "feed", "log_date", "raw"))
            .where(F.col("start_time").isNotNull())
            .groupBy("host", "process", "feed", "log_date", "start_time")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("raw").alias("n_distinct")))


def covered_slots(records: DataFrame) -> DataFrame:
    """Distinct feed-day-slots that a readable record's start time equals."""
    return (with_start_time(records.select("host", "process", "feed", "log_date", "raw"))
            .select("host", "process", "feed", "log_date", F.col("start_time").alias("slot"))
            .where(F.col("slot").rlike(r"^\d\d:00:00$"))
            .distinct())


def collector_feed_dirs(inventory: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """``host, process, feed, path`` of directories at ``<root>/<host>/collector/<process>/<feed>``."""
    parts = feed_dir_parts(F.col("path"), "collector", root)
    return (inventory.where(F.col("is_dir"))
            .select(parts["host"].alias("host"), parts["process"].alias("process"),
                    parts["feed"].alias("feed"), "path")
            .where(F.col("host").isNotNull()))


def expected_feeds(inventory: DataFrame, classified: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every host paired with every checked provider: ``host, process, feed, dir``.

    The providers are one array that is exploded per host, so the pairing is a
    generator, not a Cartesian join.
    """
    checked = classified.where(F.col("status") == "checked").select("process", "feed")
    return (per_host(hosts(inventory, root), checked)
            .withColumn("dir", feed_dir(F.col("host"), "collector", F.col("process"), F.col("feed"), root)))


def listed_dirs(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("is_dir")).select(F.col("path").alias("dir"))


def listed_files(inventory: DataFrame) -> DataFrame:
    return inventory.where(~F.col("is_dir")).select(F.col("path").alias("file"))


def expected_hours(inventory: DataFrame, classified: DataFrame, as_of, first_day=None,
                   root: str = DEFAULT_ROOT) -> DataFrame:
    """Every feed-hour that should have a record, for every checked provider directory.

    Days run from ``first_day`` (default: the first of as_of's month) to
    as_of's date; each day has slots 00 to 23, the last one up to as_of's hour.
    """
    ts = as_utc_timestamp(as_of)
    last = ts.date()
    first = as_date(first_day) if first_day is not None else last.replace(day=1)
    dirs = collector_feed_dirs(inventory, root).select(*FEED_KEYS)
    checked = classified.where(F.col("status") == "checked").select("feed", "process")
    hours = slot_sequence(F.lit(0), F.when(F.col("log_date") == F.lit(last), F.lit(ts.hour)).otherwise(F.lit(23)))
    return (dirs.join(checked, ["process", "feed"], "inner")
            .select(*FEED_KEYS, F.explode(day_sequence(first, last)).alias("log_date"))
            .select(*FEED_KEYS, "log_date", F.explode(hours).alias("slot")))


def missing_hours(records: DataFrame, inventory: DataFrame, classified: DataFrame, as_of,
                  first_day=None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Expected feed-hours (see :func:`expected_hours`) without a record. An
    absent or empty file misses every slot."""
    return expected_hours(inventory, classified, as_of, first_day, root).join(
        covered_slots(records), SLOT_KEYS, "left_anti")


def missing_paths(inventory: DataFrame, classified: DataFrame, first_day, last_day,
                  root: str = DEFAULT_ROOT) -> DataFrame:
    """Absent feed directories (once) and absent daily files of present ones."""
    expected = expected_feeds(inventory, classified, root)
    no_dir = (expected.join(listed_dirs(inventory), "dir", "left_anti")
              .select(*FEED_KEYS, F.lit("missing_directory").alias("kind"), typed_null("date").alias("log_date"),
                      F.col("dir").alias("path")))
    files = (expected.join(listed_dirs(inventory), "dir", "left_semi")
             .select(*FEED_KEYS, "dir", F.explode(day_sequence(as_date(first_day), as_date(last_day))).alias("log_date"))
             .withColumn("file", day_file(F.col("dir"), F.col("log_date"))))
    no_file = (files.join(listed_files(inventory), "file", "left_anti")
               .select(*FEED_KEYS, F.lit("missing_file").alias("kind"), "log_date", F.col("file").alias("path")))
    return no_dir.unionByName(no_file)


def unregistered_feeds(inventory: DataFrame, providers: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Collector feed directories no registry provider names (``unregistered``)
    and registry providers that no host serves (``unserved``)."""
    dirs = collector_feed_dirs(inventory, root)
    names = providers.where(F.col("provider_name").isNotNull()).select(F.col("provider_name").alias("feed")).distinct()
    counts = (inventory.where(~F.col("is_dir"))
              .select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("path"))
              .groupBy("path").agg(F.count(F.lit(1)).alias("n_files")))
    unregistered = (dirs.join(names, "feed", "left_anti")
                    .join(counts, "path", "left")
                    .select(F.lit("unregistered").alias("kind"), *FEED_KEYS,
                            F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files")))
    unserved = (names.join(dirs.select("feed"), "feed", "left_anti")
                .select(F.lit("unserved").alias("kind"), typed_null("string").alias("host"),
                        typed_null("string").alias("process"), "feed", F.lit(0).cast("long").alias("n_files")))
    return unregistered.unionByName(unserved)


def feed_daily_volume(inventory: DataFrame, records: DataFrame, required=REQUIRED_FIELDS,
                      root: str = DEFAULT_ROOT) -> DataFrame:
    """Size, lines, distinct lines, unreadable and incomplete records per
    listed daily usage file; an empty file gives zeros."""
    parts = area_parts(F.col("path"), "collector", root)
    files = (inventory.where(~F.col("is_dir"))
             .select("path", parts["host"].alias("host"), parts["process"].alias("process"),
                     parts["feed"].alias("feed"), parts["log_date"].alias("log_date"), "length")
             .where(F.col("log_date").isNotNull()))
    # Lines are first counted per file and text (the shuffle key includes the
    # text, so a file holding most lines still spreads over many tasks); each
    # distinct text is then classified once and the counts summed per file.
    short = ~has_fields(F.col("raw"), 4)
    incomplete = ~short & (F.size(missing_names(F.col("raw"), required)) > 0)
    distinct_lines = (records.groupBy("path", "raw").agg(F.count(F.lit(1)).alias("n"))
                      .select("path", "n", short.alias("short"), incomplete.alias("incomplete")))
    stats = (distinct_lines.groupBy("path")
             .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"),
                  F.sum(F.when(F.col("short"), F.col("n")).otherwise(0)).alias("n_unreadable"),
                  F.sum(F.when(F.col("incomplete"), F.col("n")).otherwise(0)).alias("n_missing_metadata")))
    zero = F.lit(0).cast("long")
    return (files.join(stats, "path", "left")
            .select("host", "process", "feed", "log_date", "length",
                    *[F.coalesce(c, zero).alias(c) for c in ("n_lines", "n_distinct", "n_unreadable",
                                                              "n_missing_metadata")]))


def audit_hourly_coverage(records: DataFrame, inventory: DataFrame, providers: DataFrame, log_date,
                          as_of, mode: str = "up_to_now", required=REQUIRED_FIELDS,
                          root: str = DEFAULT_ROOT) -> DataFrame:
    """Findings of the hourly coverage audit of one day, for every host.

    Kinds: ``no_providers``, ``invalid_provider``, ``missing_directory``,
    ``missing_file``, ``unreadable_record``, ``missing_metadata`` and
    ``missing_hour`` (every slot of an absent file is missing).
    """
    from ratewise.functions.periods import hour_slot_range

    audit = "hourly_coverage"
    day = as_date(log_date)
    lo, hi = hour_slot_range(as_of, mode)
    classified = classify_providers(providers)
    day_lit = F.lit(day)

    def finding(df: DataFrame, kind: str | tuple[str, ...]) -> DataFrame:
        """Findings of one kind, or of several when ``df`` has a ``kind`` column."""
        values = {"host": F.col("host"), "process": F.col("process"), "feed": F.col("feed"),
                  "path": F.col("path"), "slot": F.col("slot"), "raw": F.col("raw")}
        out = df
        for name in ("host", "process", "feed", "path", "slot", "raw"):
            if name not in out.columns:
                out = out.withColumn(name, typed_null("string"))
        if isinstance(kind, str):
            out = out.withColumn("kind", F.lit(kind)).withColumn("message", message_for(audit, kind, values))
        else:
            message = typed_null("string")
            for k in kind:
                message = F.when(F.col("kind") == k, message_for(audit, k, values)).otherwise(message)
            out = out.withColumn("message", message)
        return out.select(F.lit(audit).alias("audit"), "kind", "host", "process", "feed",
                          day_lit.alias("log_date"), "slot", "path", "message")

    no_providers = finding(classified.groupBy().count().where(F.col("count") == 0).select(), "no_providers")
    invalid = finding(per_host(hosts(inventory, root), classified.where(F.col("status") == "invalid").select("feed")),
                      "invalid_provider")
    expected = (expected_feeds(inventory, classified, root)
                .withColumn("file", day_file(F.col("dir"), day_lit)))
    no_dir = finding(expected.join(listed_dirs(inventory), "dir", "left_anti")
                     .select(*FEED_KEYS, F.col("dir").alias("path")), "missing_directory")
    no_file = finding(expected.join(listed_dirs(inventory), "dir", "left_semi")
                      .join(listed_files(inventory), "file", "left_anti")
                      .select(*FEED_KEYS, F.col("file").alias("path")), "missing_file")
    # The file name test is a cheap string check that skips other days'
    # lines before their path is parsed.
    day_records = (records.where(F.col("path").endswith(f"/{day:%Y%m%d}.txt") & (F.col("log_date") == day_lit))
                   .join(expected.select(*FEED_KEYS), FEED_KEYS, "left_semi"))
    # Unreadable and incomplete records come from one pass over the day's lines.
    record_kind = (F.when(~has_fields(F.col("raw"), 4), F.lit("unreadable_record"))
                   .when(F.size(missing_names(F.col("raw"), required)) > 0, F.lit("missing_metadata")))
    bad_records = finding(with_columns_once(day_records.select(*FEED_KEYS, "path", "raw"),
                                            {"kind": record_kind})
                          .select(*FEED_KEYS, "path", "raw", "kind")
                          .where(F.col("kind").isNotNull()), ("unreadable_record", "missing_metadata"))
    seen = (with_start_time(day_records.select(*FEED_KEYS, "raw"))
            .select(*FEED_KEYS, F.col("start_time").alias("slot"))
            .where(F.col("slot").rlike(r"^\d\d:00:00$")).distinct())
    hours = finding(expected.select(*FEED_KEYS, F.col("file").alias("path"),
                                    F.explode(slot_sequence(lo, hi)).alias("slot"))
                    .join(seen, [*FEED_KEYS, "slot"], "left_anti"), "missing_hour")
    result = no_providers
    for part in (invalid, no_dir, no_file, bad_records, hours):
        result = result.unionByName(part)
    return result


def feed_hour_profile(records: DataFrame) -> DataFrame:
    """Per collector feed and hour of day (``HH:00:00``): on how many of the
    feed's days with records that hour has a record, out of how many days,
    and the share. A feed that always skips an hour shows a share of 0 there.

    Days and covered hours are distinct sets built with map-side partial
    aggregation; the 24 hours come from a literal sequence per feed, not from
    a join with the data.
    """
    located = records.where(F.col("host").isNotNull() & F.col("process").isNotNull()
                            & F.col("feed").isNotNull() & F.col("log_date").isNotNull())
    observed = (located.select(*FEED_KEYS, "log_date").distinct()
                .groupBy(*FEED_KEYS).agg(F.count(F.lit(1)).alias("days_observed")))
    hits = (covered_slots(located).groupBy(*FEED_KEYS, "slot")
            .agg(F.count(F.lit(1)).alias("days_with_records")))
    grid = observed.select(*FEED_KEYS, "days_observed", F.explode(slot_sequence(0, 23)).alias("slot"))
    with_hits = F.coalesce(F.col("days_with_records"), F.lit(0).cast("long"))
    return (grid.join(hits, [*FEED_KEYS, "slot"], "left")
            .select(*FEED_KEYS, "slot", with_hits.alias("days_with_records"), "days_observed",
                    (with_hits / F.col("days_observed")).cast("double").alias("share")))


def feed_outages(missing: DataFrame, as_of) -> DataFrame:
    """Unbroken runs of missing feed-hours (rows of :func:`missing_hours`), also across midnight.

    ``is_open`` says that a run reaches as_of's hour, the last one checked. A
    feed has 24 hours a day at most, so ordering them per feed stays small.
    """
    hour = F.unix_date("log_date") * 24 + F.substring("slot", 1, 2).cast("int")
    # Within a run, hours and their ranks grow together.
    run = hour - F.row_number().over(Window.partitionBy(*FEED_KEYS).orderBy(hour))
    runs = (missing.select(*FEED_KEYS, hour.alias("hour"), run.alias("run")).groupBy(*FEED_KEYS, "run")
            .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.count("*").alias("n_hours")))
    at = lambda column: F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, {column})")
    now = int(as_utc_timestamp(as_of).timestamp()) // 3600
    return runs.select(*FEED_KEYS, at("first").alias("first_hour"), at("last").alias("last_hour"), "n_hours",
                       (F.col("last") == now).alias("is_open"))


def backfill_records(missing: DataFrame, upload_lines: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """``host, process, feed, log_date, slot, raw``: lines of the upload area for missing feed-hours.

    A feed's day lies there under the job ``consolidation_<process>``. A line
    fills a gap if its start time is the missing slot, whatever date it carries.
    """
    parts = area_parts(F.col("path"), "upload", root)
    located = (upload_lines.select(parts["host"].alias("host"), parts["process"].alias("job"), parts["feed"].alias("feed"),
                                   parts["log_date"].alias("log_date"), F.col("raw").alias("line"), strip_one_cr(F.col("raw")).alias("raw"))
               .where(F.col("job").startswith("consolidation_") & F.col("log_date").isNotNull())
               .withColumn("process", F.expr("substring(job, 15)")))
    return (with_start_time(located).select(*FEED_KEYS, "log_date", F.col("start_time").alias("slot"), F.col("line").alias("raw"))
            .join(missing, SLOT_KEYS).select(*SLOT_KEYS, "raw"))
