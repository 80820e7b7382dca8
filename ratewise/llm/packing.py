"""Packing documents into training windows by Karmarkar-Karp multiway differencing.

Each document's ids are cut into full windows and a rest, and rests are cut into
short pieces. A block of such pieces is divided over the fewest windows that
could hold them: every piece starts as a partition of its own, and the two
partial partitions with the largest imbalance are merged again and again, the
fullest window of one with the emptiest of the other. If a window ends above the
capacity, the block is divided again over one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratewise.llm.texts import slices
from ratewise.llm.tokens import TOGETHER_BYTES, encoder, shared_definition

CAPACITY = 1024
# A block holds the pieces of about this many windows: enough for one spare
# window to be a small share, and few enough to divide quickly.
BLOCK_WINDOWS = 64
PIECES_PER_WINDOW = 4

PACKED_COLUMNS = ("doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
                  "sequence_id bigint, offset bigint")


def divide(sizes: list[int], parts: int) -> np.ndarray:
    """The part of each size in a near-equal division by multiway differencing.

    A partial partition is a row of ``parts`` sums in ascending order with the
    smallest taken off, and the node each sum stands for; nodes form trees whose
    leaves are the sizes.
    """
    empty = np.full(parts - 1, -1)
    heap = [(-size, i, np.append(np.zeros(parts - 1, dtype=np.int64), size), np.append(empty, i))
            for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    children: list[tuple[int, int]] = []
    turn = len(sizes)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heapq.heappop(heap)
        sums, right = sums + other_sums[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (right >= 0))
        merged = np.maximum(nodes, right)
        merged[both] = np.arange(len(both)) + len(sizes) + len(children)
        children.extend(zip(nodes[both].tolist(), right[both].tolist()))
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        turn += 1
        heapq.heappush(heap, (int(sums[0] - sums[-1]), turn, sums - sums[0], merged[order]))
    part = np.zeros(len(sizes) + len(children), dtype=np.int64)
    top = heap[0][3]
    part[top[top >= 0]] = np.flatnonzero(top >= 0)
    for i in range(len(children) - 1, -1, -1):
        part[list(children[i])] = part[len(sizes) + i]
    return part[:len(sizes)]


def windows_of(sizes: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """The window of each piece, and the number of windows, none above ``capacity``."""
    parts = -(-sum(sizes) // capacity)
    while True:
        part = divide(sizes, parts)
        if np.bincount(part, weights=sizes, minlength=parts).max() <= capacity:
            return part, parts
        parts += 1


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of all documents in windows of at most ``capacity`` ids.

    A document is its text's ids and then ``end_id``; null and empty texts have
    only that. ``ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers, ``start`` its place in the document, ``sequence_id`` its window and
    ``offset`` its place there. Every id lies in exactly one piece. Each task
    packs the documents it reads, block by block, so nothing is shuffled.
    """
    definition = shared_definition(docs.sparkSession, tokenizer)
    limit = capacity // PIECES_PER_WINDOW

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode_all
        end = np.array([end_id], dtype="<u4").tobytes()
        next_window = TaskContext.get().partitionId() << 33
        names = [c.split()[0] for c in PACKED_COLUMNS.split(", ")]
        full: list[tuple] = []
        block: list[tuple] = []
        waiting = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_window, waiting, full, block
            if block and (last or waiting >= BLOCK_WINDOWS * capacity):
                sizes = [len(piece[2]) // 4 for piece in block]
                part, parts = windows_of(sizes, capacity)
                filled = [0] * parts
                for piece, size, window in zip(block, sizes, part.tolist()):
                    full.append((*piece, next_window + window, filled[window]))
                    filled[window] += size
                next_window += parts
                block, waiting = [], 0
            if full and (last or len(full) >= 2000):
                schema = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), schema)], names=names)
                full = []

        for batch in batches:
            for part in slices(batch, "text", TOGETHER_BYTES):
                for key, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                    ids += end
                    total = len(ids) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        full.append((key, start, ids[4 * start:4 * (start + capacity)], total, next_window, 0))
                        next_window += 1
                    for start in range(whole, total, limit):
                        block.append((key, start, ids[4 * start:4 * min(total, start + limit)], total))
                    waiting += total - whole
                    yield from packed(last=False)
        yield from packed(last=True)

    narrow = docs.selectExpr(f"cast(`{doc_id}` as bigint) as doc_id", f"`{text}` as text")
    return narrow.mapInArrow(pack, PACKED_COLUMNS)
