"""Headerless, comma-joined, unquoted text export.

Values are joined with no quoting or escaping; dates render as ``yyyyMMdd``
and nulls as ``None``. Rows are numbered in a global order without sending
them through one task: the data is range-partitioned and sorted, stored once
in the checkpoint folder (so both passes see the same rows even if executors
are lost), and each partition's offset comes from a tiny per-partition count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratewise.functions.text import export_text
from ratewise.session import checkpoint_root


def delimited_line(df: DataFrame, columns: list[str] | None = None, null_text: str = "None",
                   sep: str = ","):
    """Column joining ``columns`` of ``df`` as one export line."""
    types = dict(df.dtypes)
    cols = columns or df.columns
    return F.concat_ws(sep, *[export_text(F.col(c), types[c], null_text) for c in cols])


def number_rows(df: DataFrame, order: list, start: int = 1, column: str = "line_no") -> DataFrame:
    """``df`` with a consecutive number in the global ``order``, computed in
    parallel; ties take any of their numbers."""
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is tiny and safe in one window.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(column, (F.col("_offset") + local + F.lit(start)).cast("long"))
            .drop("_pid", "_mid", "_offset"))


def export_lines(df: DataFrame, order: list, columns: list[str] | None = None,
                 null_text: str = "None") -> DataFrame:
    """``line_no, line`` of the export of ``df`` in ``order``."""
    lines = df.select(*order_columns(order), delimited_line(df, columns, null_text).alias("line"))
    numbered = number_rows(lines, [F.col(c) for c in order_columns(order)] + [F.col("line")])
    return numbered.select("line_no", "line")


def order_columns(order: list) -> list[str]:
    return [c if isinstance(c, str) else str(c) for c in order]


def write_text_file(spark: SparkSession, lines: DataFrame, target: str) -> str:
    """Replace the file ``target`` by the ``line`` column of ``lines`` in
    ``line_no`` order, each line ended by a newline.

    One file is one task's work: an executor sorts the lines, on disk where
    memory is short, and writes them to a hidden folder beside the target. The
    finished file then takes the target's name in one step, so a run that fails
    leaves the earlier file whole.
    """
    folder, _, name = target.rpartition("/")
    staging = f"{folder or '.'}/.{name}-{uuid.uuid4().hex}"
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(staging)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    staged = hadoop.Path(staging)
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.FileContext.getFileContext(staged.getFileSystem(settings).getUri(), settings)
    (part,) = [s.getPath() for s in files.util().listStatus(staged) if s.getPath().getName().startswith("part-")]
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.rename(part, hadoop.Path(target), options)
    files.delete(staged, True)
    return target
