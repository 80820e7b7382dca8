"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has 64 bits. Two documents are linked when their fingerprints
differ in at most ``radius`` bits, and groups are the connected components of
these links.

Fingerprints are cut into eight bands of eight bits. Two of them that differ in
``radius`` bits agree on all bands but ``radius`` at most, so they meet in a
shard keyed by the agreeing bands. Each shard holds distinct fingerprints that
can differ in ``8 * radius`` bits only, which bounds its size (65,536 for two
bits) however many documents are copies of each other. One BK-tree per shard
then finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.texts import blank_separated_words, with_text_columns
from ratewise.session import checkpoint_root

BANDS = 8
HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(words: list[bytes], shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if set in over half of the shingles' hashes; no words: 0."""
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[start:start + _CHUNK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` plus ``fingerprint`` (long) of each whole text; null and blank texts get 0."""
    def setup():
        return lambda texts: [[simhash(blank_separated_words(t or b""), shingle) for t in texts]]

    return with_text_columns(docs, text, "fingerprint bigint", setup)


class BKTree:
    """Fingerprints in a tree whose children are keyed by their distance to the parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Values at most ``radius`` away. By the triangle inequality they lie below
        edges that differ from the node's own distance by no more than that."""
        stack = [self.root]
        while stack:
            other, children = stack.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                yield other
            if children:
                for edge in range(distance - radius, distance + radius + 1):
                    if edge in children:
                        stack.append(children[edge])


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect one shard's groups: each fingerprint with its group's first one."""
    parent = {values[0]: values[0]}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = BKTree(values[0])
    for value in values[1:]:
        parent[value] = value
        for other in tree.within(value, radius):
            parent[find(value)] = find(other)
        tree.add(value)
    return [(v, root) for v in values if (root := find(v)) != v]


def _links_of_sorted_shards(radius: int):
    """Arrow function over rows sorted by shard: skips shards of one, searches a BK-tree in the others."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b"]
        rest = np.empty((3, 0), dtype=np.int64)

        def search(rows: np.ndarray) -> pa.RecordBatch | None:
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            starts, ends = np.concatenate([[0], new]), np.concatenate([new, [rows.shape[1]]])
            found = []
            for i in np.flatnonzero(ends - starts > 1):
                found += shard_links((rows[2, starts[i]:ends[i]]).tolist(), radius)
            if found:
                return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)
            return None

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                                   for c in batch.columns])], axis=1)
            if rows.shape[1] == 0:
                continue
            same = (rows[:2] == rows[:2, -1:]).all(axis=0)
            last = rows.shape[1] - int(np.argmin(same[::-1])) if not same.all() else 0
            rest = rows[:, last:]
            if last and (out := search(rows[:, :last])) is not None:
                yield out
        if rest.shape[1] > 1 and (out := search(rest)) is not None:
            yield out

    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints at most ``radius`` bits apart.

    ``prints`` has one long column of distinct values. Pairs that other links
    already connect within a shard are left out, so the result stays below one
    row per fingerprint and shard.
    """
    (column,) = prints.columns
    keys = []
    for free in combinations(range(BANDS), radius):
        mask = (1 << 64) - 1
        for band in free:
            mask &= ~(0xFF << (8 * band))
        keys.append(mask - (1 << 64) if mask >> 63 else mask)
    masks = F.posexplode(F.array(*[F.lit(k).cast("long") for k in keys])).alias("kind", "mask")
    shards = (prints.select(F.col(column).alias("print"), masks)
              .select("kind", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print"))
    return (shards.repartition("kind", "key").sortWithinPartitions("kind", "key", "print")
            .mapInArrow(_links_of_sorted_shards(radius), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, group, row_key`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, ``group`` the
    fingerprint that names the component, and ``row_key`` a 96-bit hash of id
    and text. Rows without words share fingerprint 0 and are linked like any
    others. Repeated rows stay. ``component_id`` is null only where no member
    has an id.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _row_key(doc_id, text))
    prints = with_fingerprints(rows, "text", shingle).drop("text").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), radius))
    rooted = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")))
    smallest = rooted.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "group").select("fingerprint", "component_id", "group")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "row_key")


def _row_key(doc_id: str, text: str) -> Column:
    return F.struct(F.xxhash64(doc_id, text).alias("long"), F.hash(text, doc_id).alias("int")).alias("row_key")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Rows without an id are kept only where the whole group has none. Of rows
    that repeat both id and text, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = groups.groupBy("group").agg(F.min(order)["row_key"].alias("key")).select("key.long", "key.int")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _row_key(doc_id, text))
    keyed = keyed.select("row", "row_key.long", "row_key.int")
    return keyed.join(kept, ["long", "int"]).dropDuplicates(["long", "int"]).select("row.*")
