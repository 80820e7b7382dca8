"""The tree of turn prefixes that logged conversations share, by truncation peeling.

A node is a distinct sequence of first turns. The tree is built from its deepest
level up: conversations that end at a level join the nodes that survived from the
level below, the last turn is stripped, and nodes with equal remaining turns are
merged. Counts and sums travel along, so a node is complete when it is found.

Conversations are sorted by their turns first, which puts those below one node
side by side. Each task then peels its own range of them. Only nodes on the first
and last path of a range can go on in another range; these paths are peeled
together at the end. So neither a turn that many conversations start with nor a
very long conversation needs a task or a Spark job of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ratewise.session import checkpoint_root

# A task peels conversations of about so many turns at a time.
RANGE_TURNS = 1_000_000
# Ids of equal conversations are joined in groups that span 2 ** ID_BITS ids.
ID_BITS = 10
NO_ENDS = hashlib.sha256(b"").hexdigest()

# A path has 16 bytes a turn: a hash of the turn and all before it.
HASH_BYTES = 16
_LONG, _LONGS, _BYTES, _TEXT = T.LongType(), T.ArrayType(T.LongType()), T.BinaryType(), T.StringType()
NODES = T.StructType([
    T.StructField(name, kind) for name, kind in [
        ("node", _BYTES), ("parent", _BYTES), ("conv_id", _LONG), ("depth", _LONG), ("parent_conv_id", _LONG),
        ("n_convs", _LONG), ("n_children", _LONG), ("n_leaves", _LONG), ("saved_tokens", _LONG), ("ends_sha256", _TEXT)]])
# Unfinished paths: what is known of the nodes at ``depths`` of each.
PATHS = T.StructType([
    T.StructField(name, kind) for name, kind in [
        ("path", _BYTES), ("sizes", _LONGS), ("depths", _LONGS), ("conv_ids", _LONGS), ("sums", T.ArrayType(_LONGS)),
        ("ends", T.ArrayType(_TEXT))]])
PEELED = T.StructType(NODES.fields + PATHS.fields)
_ARROW = to_arrow_schema(PEELED)


@dataclass
class Nodes:
    """Nodes of which a part of the conversations is counted, as arrays.

    ``row`` is any conversation that begins with the node, ``conv_id`` the
    smallest id, ``ended`` the number of the digest of the conversations that end
    there (or -1), and ``sums`` has the columns conversations, children, leaves
    and saved tokens.
    """

    row: np.ndarray
    conv_id: np.ndarray
    ended: np.ndarray
    sums: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Nodes:
        return Nodes(self.row[chosen], self.conv_id[chosen], self.ended[chosen], self.sums[chosen])

    def __add__(self, other: Nodes) -> Nodes:
        return Nodes(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))

    def merged(self, starts: np.ndarray) -> Nodes:
        """One node for each run of equal ones that begins at ``starts``."""
        return Nodes(self.row[starts], np.minimum.reduceat(self.conv_id, starts),
                     np.maximum.reduceat(self.ended, starts), np.add.reduceat(self.sums, starts))


@dataclass
class Peeled:
    """Finished nodes of all levels, and what is known of those on the outer paths of a range."""

    finished: list[tuple] = field(default_factory=list)
    unfinished: dict[int, list[tuple[int, Nodes]]] = field(default_factory=dict)


def peel(paths: list[bytes], sizes: np.ndarray, depth: np.ndarray, nodes: Nodes, edges: list[int]) -> Peeled:
    """Peel the tree above ``nodes``, which enter at their ``depth``.

    ``paths`` are sorted, and ``sizes`` has the bytes of their turns one after
    another. Nodes on the paths of ``edges`` may have more conversations
    elsewhere, so they are not finished.
    """
    keys = np.frombuffer(b"".join(paths), dtype="<u8").reshape(-1, 2)
    begin = np.cumsum([0] + [len(p) // HASH_BYTES for p in paths])

    def key(row: np.ndarray, level: int) -> np.ndarray:
        return keys[begin[row] + level - 1] if level > 0 else np.zeros((len(row), 2), dtype="<u8")

    result = Peeled(unfinished={edge: [] for edge in edges})
    deepest_first = np.argsort(-depth, kind="stable")
    levels = range(int(depth.max()), -1, -1)
    limits = np.searchsorted(-depth[deepest_first], -np.arange(levels[0], -2, -1))
    survivors = nodes[:0]
    for level, first, end in zip(levels, limits, limits[1:]):
        here = survivors + nodes[deepest_first[first:end]]
        if not len(here.row):
            continue
        order = np.argsort(here.row, kind="stable")
        ordered = key(here.row[order], level)
        new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
        merged, own = here[order].merged(np.flatnonzero(new)), ordered[new]
        done = np.ones(len(own), dtype=bool)
        for edge in edges:
            if begin[edge + 1] - begin[edge] >= level:
                found = done & (own == key(np.array([edge]), level)).all(axis=1)
                done &= ~found
                if found.any():
                    result.unfinished[edge].append((level, merged[found]))
        if len(survivors.row):
            group = np.empty(len(order), dtype=np.int64)
            group[order] = np.cumsum(new) - 1
            parent = group[:len(survivors.row)]
            result.finished[-1] += (np.where(done[parent], merged.conv_id[parent], -1),)
        merged, own = merged[done], own[done]
        conversations, children, leaves, saved = merged.sums.T
        leaves[children == 0] = 1
        if level:
            saved += (conversations - 1) * sizes[begin[merged.row] + level - 1]
        if len(own):
            result.finished.append((level, own, key(merged.row, level - 1), merged))
        # Without their last turn, finished nodes are one child each of what is left.
        survivors = Nodes(merged.row, merged.conv_id, np.full(len(own), -1), merged.sums * [1, 0, 1, 1] + [0, 1, 0, 0])
    return result


def _peeled(rows: list[tuple], whole: bool) -> pa.RecordBatch:
    """Finished nodes and unfinished paths of sorted rows with the fields of ``PATHS``."""
    paths, sizes, depths, conv_ids, sums, ends = zip(*rows)
    digests = [digest for of_row in ends for digest in of_row]
    numbers = np.array([-1 if digest is None else i for i, digest in enumerate(digests)])
    nodes = Nodes(np.repeat(np.arange(len(rows)), [len(d) for d in depths]), np.concatenate(conv_ids), numbers,
                  np.concatenate(sums).astype(np.int64).reshape(-1, 4))
    peeled = peel(paths, np.concatenate(sizes).astype(np.int64), np.concatenate(depths), nodes,
                  [] if whole else sorted({0, len(rows) - 1}))
    found: list[list] = [[] for _ in _ARROW]
    for level, own, above, merged, *parents in peeled.finished:
        n = len(own)
        parent_ids = parents[0].tolist() if parents else [-1] * n
        columns = [_pieces(own), _pieces(above) if level else [None] * n, merged.conv_id.tolist(), [level] * n,
                   [None if i < 0 else i for i in parent_ids], *merged.sums.T.tolist(),
                   [NO_ENDS if i < 0 else digests[i] for i in merged.ended.tolist()]]
        for column, values in zip(found, columns + [[None] * n] * 6):
            column.extend(values)
    for edge, known in peeled.unfinished.items():
        if known:
            path = [paths[edge], sizes[edge], [level for level, _ in known], [int(n.conv_id[0]) for _, n in known],
                    [n.sums[0].tolist() for _, n in known],
                    [None if n.ended[0] < 0 else digests[n.ended[0]] for _, n in known]]
            for column, value in zip(found, [None] * 10 + path):
                column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, _ARROW)], schema=_ARROW)


def _pieces(keys: np.ndarray) -> list[bytes]:
    data = keys.tobytes()
    return [data[i:i + HASH_BYTES] for i in range(0, len(data), HASH_BYTES)]


def _peel_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel sorted groups of equal conversations (``path, sizes, part, n, conv_id, ids``) range by range."""
    rows, turns, digest = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[-1][0] == row["path"]:
                digest.update(b"," + row["ids"].encode())
                rows[-1][3][0] = min(rows[-1][3][0], row["conv_id"])
                rows[-1][4][0][0] += row["n"]
                continue
            if rows:
                rows[-1][5][0] = digest.hexdigest()
            if turns >= RANGE_TURNS:
                yield _peeled(rows, whole=False)
                rows, turns = [], 0
            rows.append((row["path"], row["sizes"], [len(row["sizes"])], [row["conv_id"]], [[row["n"], 0, 0, 0]], [None]))
            turns += len(row["sizes"]) + 1
            digest = hashlib.sha256(row["ids"].encode())
    if rows:
        rows[-1][5][0] = digest.hexdigest()
        yield _peeled(rows, whole=False)


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    if rows:
        yield _peeled(rows, whole=True)


def _paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path, sizes`` from each conversation's turn hashes in order."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("hashes").to_pylist():
                path = [b""]
                for turn in turns:
                    path.append(hashlib.md5(path[-1] + turn).digest())
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("sizes")],
                                             names=["conv_id", "path", "sizes"])

    return conversations.mapInArrow(chain, "conv_id bigint, path binary, sizes array<bigint>")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (``conv_id, turn, role, text``).

    - ``conv_id``: the smallest id of the node's ``n_convs`` conversations, which begin with its ``depth`` turns;
    - ``parent_conv_id``: ``conv_id`` of the node without the last turn; null for the root, which has no turns;
    - ``n_children``, ``n_leaves``: nodes one turn longer, and nodes without any below this one, itself included;
    - ``saved_tokens``: text bytes that need no second pass if shared turns are read once, summed over the subtree;
    - ``ends_sha256``: digest of the ascending ids of conversations that end here, joined by commas.

    Null roles and texts count as empty. Turns are ordered by number, null first,
    and those with equal numbers by a hash of role and text; repeated rows are
    turns of their own. ``conversations`` (``conv_id``) may name some without any
    turn. Rows without a ``conv_id`` are left out. Without conversations there is
    no root.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_hash = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    # Only hashes and sizes of a conversation's turns have to meet, 50 bytes for each.
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", turn_hash.alias("hash"),
                    F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")),
                                allowMissingColumns=True)
    ordered = (rows.where("conv_id is not null").groupBy("conv_id")
               .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
               .select("conv_id", F.col("turns.hash").alias("hashes"), F.col("turns.size").alias("sizes")))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    equal = (_paths(ordered).groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part"))
             .agg(F.any_value("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
                  ids.alias("ids")).checkpoint())
    peeled = (equal.repartitionByRange("path").sortWithinPartitions("path", "part")
              .mapInArrow(_peel_ranges, PEELED).checkpoint())
    # Two paths of each range, whatever the number of conversations.
    rest = peeled.where("path is not null").select(*PATHS.names)
    upper = (rest.coalesce(1).sortWithinPartitions("path").mapInArrow(_peel_rest, PEELED)
             .select(*NODES.names).checkpoint())
    parents = F.broadcast(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id")))
    lower = (peeled.where("node is not null").join(parents, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")))
    return lower.select(*upper.columns).union(upper).drop("node", "parent")
