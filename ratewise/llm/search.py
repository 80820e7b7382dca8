"""Ranked lexical search of whole texts, by the Best Position Algorithm.

A document's score for an item is the sum of its terms' impacts: rarity of the
term in the corpus, times its frequency in the document, damped by the
document's length. All documents are counted once for the terms of the items.
Each task then builds one list of documents per term, greatest impact first, and
reads the lists of an item side by side. Every document met is looked up in all
lists at once (direct access), which also reveals its places there. From the
first place that a list has not revealed on, impacts bound what an unseen
document can still score. Reading stops when that bound is below the k-th best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ratewise.llm.texts import alphanumeric_words, slices
from ratewise.session import checkpoint_root

# Items are searched in blocks of about this many characters, each small enough for every executor.
BLOCK_CHARS = 8_000_000
# Impact lists are built over the documents of a task, so many entries at a time.
POSTINGS = 2_000_000
_FIRST_READ = 8


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, tf: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds to the score of a document that has it ``tf`` times among ``length`` terms."""
    damping = 10 + 90 * length * documents // all_terms
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * damping))


class ImpactLists:
    """For each term, the documents of one part of the corpus in order of falling impact.

    ``begins`` delimits the postings (``terms``, ``impact``) of each document.
    """

    def __init__(self, begins: np.ndarray, terms: np.ndarray, impact: np.ndarray, n_terms: int):
        self.begins, self.terms, self.impact = begins, terms, impact
        by_list = np.lexsort((-impact, terms))
        self.listed = impact[by_list]
        self.doc = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[by_list]
        self.place = np.empty(len(terms), dtype=np.int64)
        self.place[by_list] = np.arange(len(terms))
        self.edge = np.searchsorted(terms[by_list], np.arange(n_terms + 1))
        self.seen = np.zeros(len(terms) + 1, dtype=bool)
        self.met = np.zeros(len(begins) - 1, dtype=bool)
        self.wanted = np.zeros(n_terms, dtype=bool)

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of ``docs`` for the wanted terms, and their places in those lists."""
        many = self.begins[docs + 1] - self.begins[docs]
        first = np.cumsum(many) - many
        entry = np.arange(many.sum()) + np.repeat(self.begins[docs] - first, many)
        owner = np.repeat(np.arange(len(docs)), many)
        hit = self.wanted[self.terms[entry]]
        entry, owner = entry[hit], owner[hit]
        scores = np.zeros(len(docs), dtype=np.int64)
        np.add.at(scores, owner, self.impact[entry])
        return scores, self.place[entry]

    def best(self, terms: np.ndarray, k: int, least: int = 0) -> list[tuple[int, int]]:
        """Score and number of the ``k`` best documents for ``terms``, of equal ones the first.

        Documents below a score of ``least``, or without any, may be left out.
        """
        low, end = self.edge[terms], self.edge[terms + 1]
        low, end = low[low < end], end[low < end]
        if not len(low):
            return []
        self.wanted[terms] = True
        found, scores, touched = [], np.empty(0, np.int64), []
        unseen, read, step = low.copy(), low.copy(), _FIRST_READ
        while True:
            stop = np.minimum(read + step, end)
            many = stop - read
            entry = np.arange(many.sum()) + np.repeat(read - (np.cumsum(many) - many), many)
            docs = np.unique(self.doc[entry])
            docs = docs[~self.met[docs]]
            self.met[docs] = True
            new, places = self.look_up(docs)
            self.seen[places] = True
            found.append(docs)
            touched.append(places)
            scores = np.concatenate([scores, new])
            read, step = stop, 2 * step
            bound = 0
            for i, place in enumerate(unseen.tolist()):
                last = int(end[i])
                while place < last and self.seen[place]:
                    ahead = self.seen[place:min(place + 4096, last)]
                    gap = int(ahead.argmin())
                    place += len(ahead) if ahead[gap] else gap
                unseen[i] = place
                if place < last:
                    bound += int(self.listed[place])
            kth = max(least, int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0)
            if bound < kth or bound == 0:
                break
        found = np.concatenate(found)
        self.wanted[terms], self.met[found], self.seen[np.concatenate(touched)] = False, False, False
        good = np.flatnonzero(scores >= max(kth, 1))
        good = good[np.lexsort((found[good], -scores[good]))][:k]
        return list(zip(scores[good].tolist(), found[good].tolist()))


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[np.ndarray], dict[bytes, int]]]:
    """Ids, term numbers and vocabulary of the items, in parts of bounded size on the Spark driver."""
    texts = (items.where(F.col(text).isNotNull()).groupBy(F.col(item_id).alias("item"))
             .agg(F.array_join(F.collect_set(text), " ").alias("text")))
    ids, terms, vocabulary, size = [], [], {}, 0
    for row in texts.toLocalIterator():
        numbers = {vocabulary.setdefault(w, len(vocabulary)) for w in alphanumeric_words(row["text"].encode())}
        ids.append(row["item"])
        terms.append(np.array(sorted(numbers), dtype=np.int64))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield ids, terms, vocabulary
            ids, terms, vocabulary, size = [], [], {}, 0
    if vocabulary:
        yield ids, terms, vocabulary


def _count_terms(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc, n`` (all terms of the text) ``, terms, tfs`` (those of the vocabulary, and how often each occurs)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = [alphanumeric_words(t or b"") for t in part.column("text").cast(pa.binary()).to_pylist()]
                lengths = np.array([len(w) for w in words], dtype=np.int64)
                known = np.concatenate([np.fromiter(map(number.get, w, repeat(-1)), np.int64, len(w)) for w in words])
                owner = np.repeat(np.arange(len(words)), lengths)[known >= 0]
                codes, tfs = np.unique(owner * len(number) + known[known >= 0], return_counts=True)
                edges = pa.array(np.searchsorted(codes, np.arange(len(words) + 1) * len(number)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(lengths),
                     pa.ListArray.from_arrays(edges, pa.array(codes % len(number), pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(tfs, pa.int32()))], names=["doc", "n", "terms", "tfs"])

    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema["doc"]]).add("n", "long").add("terms", numbers).add("tfs", numbers)
    return docs.mapInArrow(count, schema)


def _order(row: tuple) -> tuple:
    """Sort key of a score and a document id: best first, then smaller ids, missing ids last."""
    return -row[0], row[1] is None, row[1]


def _best_of_tasks(counted: DataFrame, query, k: int, item_type: T.DataType) -> DataFrame:
    """``item_id, doc_id, score``: the best ``k`` documents of each task for every item."""
    doc_type = counted.schema["doc"].dataType
    schema = T.StructType().add("item_id", item_type).add("doc_id", doc_type).add("score", "long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, weights, documents, all_terms = query.value
        best: list[list[tuple]] = [[] for _ in ids]

        def search_part(part: pa.Table) -> None:
            # Documents are numbered in the order of their ids, which settles ties.
            part = part.sort_by("doc").combine_chunks()
            terms, tfs = (part.column(c).combine_chunks() for c in ("terms", "tfs"))
            begins = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
            numbers, tf = (c.flatten().to_numpy().astype(np.int64) for c in (terms, tfs))
            length = np.repeat(part.column("n").to_numpy(), np.diff(begins))
            lists = ImpactLists(begins, numbers, impacts(weights[numbers], tf, length, documents, all_terms), len(weights))
            names = part.column("doc")
            for known, wanted in zip(best, items):
                found = lists.best(wanted, k, known[-1][0] if len(known) == k else 0)
                known.extend((score, names[doc].as_py()) for score, doc in found)
                known.sort(key=_order)
                del known[k:]

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= POSTINGS:
                search_part(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            search_part(pa.Table.from_batches(waiting))
        rows = [(item, doc, score) for item, found in zip(ids, best) for score, doc in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)],
                                         names=schema.names)

    return counted.mapInArrow(search, schema)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    Terms are runs of letters and digits, with A-Z in lower case. Equal scores
    are ranked by ascending ``doc_id``, missing ids last. Null texts have no
    terms, and items without any have no rows. Rows of ``items`` with one id are
    one item with the terms of all; repeated documents are ranked each.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    item_type = items.schema[item_id].dataType
    found = None
    for ids, terms, vocabulary in _blocks(items, item_id, item_text):
        counted = _count_terms(texts, spark.sparkContext.broadcast(vocabulary)).checkpoint()
        documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        weights = np.full(len(vocabulary), term_weight(documents, 0), dtype=np.int64)
        # One row for each term of the block's items.
        for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = term_weight(documents, holding)
        query = spark.sparkContext.broadcast((ids, terms, weights, documents, all_terms))
        part = _best_of_tasks(counted, query, k, item_type)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], T.StructType().add("item_id", item_type)
                                      .add("doc_id", docs.schema[doc_id].dataType).add("score", "long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
