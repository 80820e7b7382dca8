"""Benchmark passages in documents, by a prefix-filtered containment join.

The benchmark's texts are cut into windows of consecutive words. A document
contains a window if it contains all of the window's short shingles in place, so
one of them is enough to find candidates: the rarest over all documents. Each
window is entered under that shingle alone. Where a document has it, the window
must fit into the document from the shingle's position, and its words are then
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import alphanumeric_words, slices, with_text_columns
from ratewise.session import checkpoint_root

WINDOW = 10
SHINGLE = 3
# Benchmark texts are matched in blocks of about this many characters, each
# small enough to send to every executor.
BLOCK_CHARS = 8_000_000
_PAIRS_AT_ONCE = 1_000_000


@dataclass
class WindowGroup:
    """Distinct windows of one length, and the shingles they are made of."""

    words: np.ndarray
    items: list[list[int]]
    codes: np.ndarray = field(init=False)
    shingles: np.ndarray = field(init=False)
    vocabulary: int = 0

    @property
    def width(self) -> int:
        return min(SHINGLE, self.words.shape[1])

    def prepare(self, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        places = self.words.shape[1] - self.width + 1
        codes = np.stack([self.code(self.words[:, i:i + self.width].T) for i in range(places)], axis=1)
        self.codes, inverse = np.unique(codes, return_inverse=True)
        self.shingles = inverse.reshape(codes.shape)

    def code(self, columns) -> np.ndarray:
        code = np.zeros(len(columns[0]), dtype=np.int64)
        for column in columns:
            code = code * self.vocabulary + column
        return code

    def shingles_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where one of the shingles begins, and which one."""
        columns = [words[i:len(words) - self.width + 1 + i] for i in range(self.width)]
        if not len(columns[0]):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(np.minimum.reduce(columns) >= 0)
        codes = self.code([c[at].astype(np.int64) for c in columns])
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[place] == codes
        return at[known], place[known]

    def enter(self, frequency: np.ndarray) -> None:
        """Enter each window under its rarest shingle; of equally rare ones, under the first."""
        self.offset = frequency[self.shingles].argmin(axis=1)
        prefix = self.shingles[np.arange(len(self.words)), self.offset]
        self.by_prefix = np.argsort(prefix, kind="stable")
        self.first = np.searchsorted(prefix[self.by_prefix], np.arange(len(self.codes) + 1))

    def occurrences(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
        """Start positions and numbers of the windows in ``words``; each position's document
        spans ``begin`` to ``end``."""
        at, shingle = self.shingles_of(words)
        many = self.first[shingle + 1] - self.first[shingle]
        at, shingle, many = at[many > 0], shingle[many > 0], many[many > 0]
        length, done = self.words.shape[1], np.concatenate([[0], np.cumsum(many)])
        low = 0
        while low < len(at):
            high = max(low + 1, int(np.searchsorted(done, done[low] + _PAIRS_AT_ONCE, side="right")) - 1)
            count = many[low:high]
            nth = np.arange(count.sum()) - np.repeat(done[low:high] - done[low], count)
            window = self.by_prefix[np.repeat(self.first[shingle[low:high]], count) + nth]
            place = np.repeat(at[low:high], count)
            start = place - self.offset[window]
            fits = (start >= begin[place]) & (start + length <= end[place])
            start, window = start[fits], window[fits]
            equal = np.ones(len(start), dtype=bool)
            for i in range(length):
                equal &= words[start + i] == self.words[window, i]
            yield start[equal], window[equal]
            low = high


@dataclass
class WindowIndex:
    vocabulary: dict[bytes, int]
    groups: list[WindowGroup]

    @classmethod
    def build(cls, texts: list[bytes], window: int) -> WindowIndex:
        vocabulary: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple, list[int]]] = {}
        for number, text in enumerate(texts):
            words = [vocabulary.setdefault(w, len(vocabulary)) for w in alphanumeric_words(text)]
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                items = by_length.setdefault(length, {}).setdefault(tuple(words[i:i + length]), [])
                if not items or items[-1] != number:
                    items.append(number)
        groups = [WindowGroup(np.array(list(found), dtype=np.int32), list(found.values()))
                  for found in by_length.values()]
        for group in groups:
            group.prepare(len(vocabulary))
        return cls(vocabulary, groups)

    def numbered(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as numbers, -1 for unknown ones, and where each text begins."""
        words = [alphanumeric_words(t or b"") for t in texts]
        begins = np.cumsum([0] + [len(w) for w in words])
        numbers = np.empty(begins[-1], dtype=np.int32)
        for w, begin in zip(words, begins):
            numbers[begin:begin + len(w)] = np.fromiter(map(self.vocabulary.get, w, repeat(-1)), np.int32, len(w))
        return numbers, begins


def _count_shingles(docs: DataFrame, index) -> list[np.ndarray]:
    """How often each shingle of the index occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(g.codes), dtype=np.int64) for g in index.value.groups]
        for batch in batches:
            for part in slices(batch, "text"):
                numbers, _ = index.value.numbered(part.column("text").cast(pa.binary()).to_pylist())
                for group, total in zip(index.value.groups, counts):
                    total += np.bincount(group.shingles_of(numbers)[1], minlength=len(total))
        for number, total in enumerate(counts):
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), number)), pa.array(seen),
                                              pa.array(total[seen])], names=["part", "shingle", "n"])

    counts = [np.zeros(len(g.codes), dtype=np.int64) for g in index.value.groups]
    found = docs.mapInArrow(count, "part bigint, shingle bigint, n bigint").groupBy("part", "shingle").agg(F.sum("n"))
    for part, shingle, n in found.toLocalIterator():
        counts[part][shingle] = n
    return counts


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in parts of bounded size, each on the Spark driver for a moment."""
    texts = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where(
        "item is not null and text is not null").distinct()
    block, size = [], 0
    for row in texts.toLocalIterator():
        block.append((row["item"], row["text"].encode()))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` plus ``n_words``, ``hits`` and ``item_ids``.

    A window is ``window`` consecutive words of a benchmark text, or all of a
    shorter one. ``hits`` are the word ranges of the document that windows
    cover, as start and exclusive end in turn, merged and in order. ``item_ids``
    are the distinct ids (as strings, in order) of the benchmark texts with a
    window in the document. Null texts have no words. Benchmark rows without an
    id or text are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    def no_hits():
        return lambda texts: [[len(alphanumeric_words(t or b"")) for t in texts], [[]] * len(texts), [[]] * len(texts)]

    columns = "n_words bigint, hits array<bigint>, item_ids array<string>"
    found = None
    for block in _blocks(items, item_id, item_text):
        index = WindowIndex.build([t for _, t in block], window)
        if not index.groups:
            continue
        counts = _count_shingles(docs.select(F.col(text).alias("text")), spark.sparkContext.broadcast(index))
        for group, frequency in zip(index.groups, counts):
            group.enter(frequency)
        shared = spark.sparkContext.broadcast((index, [i for i, _ in block]))
        if found is None:
            found = with_text_columns(docs, text, columns, lambda shared=shared: _matcher(shared.value))
        else:
            earlier = found.withColumnsRenamed({"hits": "earlier_hits", "item_ids": "earlier_items"}).checkpoint()
            found = with_text_columns(earlier, text, columns, lambda shared=shared: _matcher(shared.value))
            found = (found.withColumn("hits", _merged(F.concat("earlier_hits", "hits")))
                     .withColumn("item_ids", F.array_sort(F.array_union("earlier_items", "item_ids")))
                     .drop("earlier_hits", "earlier_items"))
    return found if found is not None else with_text_columns(docs, text, columns, no_hits)


def _merged(ranges: Column) -> Column:
    """Sorted and merged word ranges, from a flat array of starts and ends."""
    places = F.sequence(F.lit(0), (F.size(ranges) / 2 - 1).cast("int"))
    pairs = F.array_sort(F.transform(places, lambda i: F.struct(F.get(ranges, i * 2).alias("a"),
                                                                F.get(ranges, i * 2 + 1).alias("b"))))
    empty = F.array().cast("array<bigint>")

    def add(done, pair):
        touches = (F.size(done) > 0) & (F.element_at(done, -1) >= pair["a"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1),
                                        F.array(F.greatest(F.element_at(done, -1), pair["b"])))
                      ).otherwise(F.concat(done, F.array(pair["a"], pair["b"])))

    return F.when(F.size(ranges) == 0, empty).otherwise(F.aggregate(pairs, empty, add))


def _matcher(shared: tuple[WindowIndex, list[str]]):
    index, names = shared

    def match(texts: list[bytes | None]) -> list[list]:
        numbers, begins = index.numbered(texts)
        lengths = np.diff(begins)
        begin, end = np.repeat(begins[:-1], lengths), np.repeat(begins[1:], lengths)
        owner = np.repeat(np.arange(len(texts)), lengths)
        edges = np.zeros(len(numbers) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in texts]
        for group in index.groups:
            for start, window in group.occurrences(numbers, begin, end):
                np.add.at(edges, start, 1)
                np.add.at(edges, start + group.words.shape[1], -1)
                pairs = np.unique(owner[start].astype(np.int64) * len(group.words) + window)
                for doc, number in zip(*map(np.ndarray.tolist, np.divmod(pairs, len(group.words)))):
                    items[doc].update(group.items[number])
        hit = np.cumsum(edges[:-1]) > 0
        hits: list[list[int]] = [[] for _ in texts]
        for doc in [i for i, found in enumerate(items) if found]:
            inside = np.concatenate([[False], hit[begins[doc]:begins[doc + 1]], [False]])
            hits[doc] = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
        return [lengths, hits, [sorted({names[i] for i in found}) for found in items]]

    return match
