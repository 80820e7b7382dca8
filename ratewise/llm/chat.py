"""Training chats from logged conversations, with cumulative snapshots collapsed.

A chat that goes on is often logged again from its start under a new id. Each
conversation gets a rolling hash after every turn. If the hash of a whole
conversation is a prefix hash of a longer one, it is a snapshot of that one and
is dropped. Of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hash(seed: int) -> Column:
    """Hash of a turn with its position, so that a combination by xor keeps the order."""
    return F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) plus ``position``, ``last`` and the 128-bit ``prefix`` hash.

    Repeated rows count once; turns with equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
            .withColumn("position", F.row_number().over(order))
            .withColumn("a", _turn_hash(1)).withColumn("b", _turn_hash(2))
            .withColumn("prefix", F.struct("position", F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b")))
            .withColumn("last", F.lead("position").over(order).isNull()).drop("a", "b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, copies`` of the conversations that no longer one begins with.

    ``copies`` counts the conversations with exactly the same turns.
    """
    hashed = with_prefix_hashes(turns)
    whole = hashed.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = hashed.where("not last").select("prefix").distinct()
    return whole.join(inner, "prefix", "left_anti").select("conv_id", "copies")


def render_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, copies, n_turns, chat``: each maximal conversation as one training text.

    A turn becomes ``<|role|>``, a line end, its text and ``<|end|>``. Missing
    roles are written as ``unknown`` and missing texts are empty. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    kept = turns.select("conv_id", "turn", "role", "text").distinct().join(maximal_conversations(turns), "conv_id")
    # One training text is one value, so its turns have to meet in one row.
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return (kept.groupBy("conv_id", "copies").agg(ordered.alias("turns"))
            .select("conv_id", "copies", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("chat")))
