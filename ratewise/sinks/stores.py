"""Partitioned outputs: routed lines, the collector store, findings tables.

All overwrite by partition (``partitionOverwriteMode=dynamic``), so a rerun
replaces what it covers and leaves other days alone; running twice gives the
same store.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.functions.paths import day_of_file_name
from ratewise.operators.billing import MATCH_KEYS, matchable_detail
from ratewise.session import checkpoint_root

ROUTES = ("prod", "non_prod")
# One task writes so much of a partition of collected files.
WRITER_BYTES = 1 << 29


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``, each from few tasks."""
    (df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def write_routed(spark: SparkSession, routed: DataFrame, output_root: str) -> None:
    """Write ``<output_root>/log_date=<d>/route=<prod|non_prod>/`` text files with
    the lines unchanged. For every date present, both routes exist afterwards,
    even when one of them has no line; a rerun of a date replaces both. Lines
    of files that are not named by a day have no output.

    The lines are read once: which routes each day has is observed while they
    are written.
    """
    written = Observation("routes written")
    lines = (routed.where(F.col("log_date").isNotNull())
             .select("raw", F.date_format("log_date", "yyyy-MM-dd").alias("log_date"), "route")
             # Two entries a day at most: bounded by the calendar, not by the lines.
             .observe(written, F.collect_set(F.struct("log_date", "route")).alias("outputs")))
    write_partitions(lines, output_root, ["log_date", "route"], fmt="text")
    present = {tuple(output) for output in written.get["outputs"]}
    for day in sorted({day for day, _ in present}):
        for route in ROUTES:
            if (day, route) not in present:
                empty = spark.createDataFrame([], "raw string")
                empty.write.mode("overwrite").text(f"{output_root.rstrip('/')}/log_date={day}/route={route}")


def write_collected(manifest: DataFrame, store: str, lines: DataFrame) -> None:
    """Write delivered files into the collector store by process, feed and day.

    ``lines`` (``path, raw``) holds the files' content, as read from them or from
    a table. Each line is stored with its row of ``manifest``. A file without
    lines has one row with a null ``raw``, so that it replaces what the store
    had for its day.
    """
    keys = ["process", "feed", "log_date"]
    content = lines.select(F.col("path").alias("source_path"), "raw")
    rows = spread_over_writers(with_writers(manifest, keys).join(content, "source_path", "left"), keys)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(store))


def with_writers(files: DataFrame, keys: list[str]) -> DataFrame:
    """``files`` plus how many tasks should write the partition (``keys``) that each
    belongs to, by the listed ``length`` of all its files; one if they have none."""
    if "length" not in files.columns:
        return files.withColumn("_writers", F.lit(1))
    size = F.sum("length").over(Window.partitionBy(*keys))
    return files.withColumn("_writers", F.greatest(F.lit(1), F.ceil(size / WRITER_BYTES)))


def spread_over_writers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (with ``raw`` and the column of :func:`with_writers`) dealt for writing.

    A store of daily files has many small partitions, and creating their files
    takes most of the time. So they are dealt over all tasks, not packed into
    few, and large ones are split.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    part = F.pmod(F.xxhash64("raw"), F.col("_writers"))
    return rows.repartition(tasks, *keys, part).drop("_writers")


def write_lines_by_day(lines: DataFrame, store: str) -> None:
    """Store usage lines (``path, raw``) by the day in their file's name.

    Jobs that read the store by day (``ratewise.sources.tables.day_lines``) open
    only the folders of the days they need. Days present in ``lines`` are replaced.
    """
    day = day_of_file_name(F.substring_index("path", "/", -1))
    write_partitions(lines.select("path", "raw", day.alias("log_date")), store, ["log_date"])


def write_detail_by_match(detail: DataFrame, table: str, buckets: int | None = None) -> None:
    """Replace ``table`` of the session's catalog by ``detail`` (rated detail lines), ready to meet summary rows.

    The lines are bucketed by the keys that both sides share, so each monthly run
    shuffles summary rows only. Within a bucket they are sorted by accounting
    month, and runs skip the row groups of other months. ``buckets`` defaults to
    the session's number of shuffle partitions.
    """
    buckets = buckets or int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months_first = sorted(MATCH_KEYS, key=lambda key: not key.startswith("accounting"))
    # One task for each bucket, so that a bucket is one file.
    (matchable_detail(detail).repartition(buckets, *MATCH_KEYS).write.mode("overwrite").format("parquet")
     .bucketBy(buckets, *MATCH_KEYS).sortBy(*months_first).saveAsTable(table))


def stored_batches(spark: SparkSession, table: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """All rows that :func:`add_batch` stored in ``table``, with their ``batch``."""
    whole = StructType(list(schema)).add("batch", "long")
    # An empty first batch, so that the table exists.
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(f"{table}/batch=-1")
    return spark.read.schema(whole).parquet(table)


def add_batch(rows: DataFrame, batch: int, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store the rows of one batch of a stream.

    A batch that is repeated after a failure replaces what it stored before.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        f"{table}/batch={batch}")


def replace_records(records: DataFrame, manifest: DataFrame, store: str) -> DataFrame:
    """Store the lines (``path, raw``) of the files in ``manifest`` and return the whole store.

    Lines lie by host, process, feed and day. Those of a file in ``manifest``
    replace what the store had for its day, also when the file has none now:
    such a file leaves a row that is no line.
    """
    keys = ["host", "process", "feed", "log_date"]
    files = with_writers(manifest.withColumnRenamed("source_path", "path").dropDuplicates([*keys, "path"]), keys)
    content = records.select("path", "raw", F.lit(True).alias("is_line"))
    stored = spread_over_writers(files.select("path", "_writers", *keys).join(content, "path", "left").select(
        "raw", F.coalesce("is_line", F.lit(False)).alias("is_line"), "_writers", *keys), keys)
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(store)
    return records.sparkSession.read.schema(stored.schema).parquet(store).where("is_line").select(*keys, "raw")


def replace_run(df: DataFrame, table_path: str, run_date: date, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the table's rows of one run date and read them back.

    Everything stored for that date before is replaced, also when ``df`` has
    fewer partitions or no rows at all.
    """
    part = f"{table_path.rstrip('/')}/run_date={run_date:%Y-%m-%d}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the shared checkpoint folder.

    For a result that several branches of one plan read: its inputs are scanned
    once, and a lost executor re-reads the written files. Spark removes the
    files when nothing refers to the result any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
