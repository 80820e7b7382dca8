"""Document quality by a regularised quadratic discriminant.

Each text is reduced to a few statistics, transformed so that they spread
evenly. Both classes get a mean and a covariance, which is shrunk towards the
pooled one and its diagonal. The score is the logistic of the difference of the
two log densities, from Mahalanobis distances by Cholesky factors that are
computed once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import with_text_columns
from ratewise.session import checkpoint_root

POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05

_KINDS = np.array([0 if chr(b).islower() and b < 128 else 1 if chr(b).isupper() and b < 128 else 2 if 48 <= b <= 57
                   else 3 if b in b".,;:'\"-()" else 4 if b < 32 else 5 if b == 32 else 6 if b > 127 else 7
                   for b in range(256)])
# Characters of each kind in a typical text of 100. They are added to every text's
# counts, so that the shares of a short text say little.
_TYPICAL = np.array([72, 3, 0.5, 3, 0.5, 15, 5, 0.5])
STATISTICS = ("length", "lower", "upper", "digits", "marks", "breaks", "blanks", "other_letters", "symbols",
              "word_length", "distinct_words", "commonest_word", "repeated_lines", "compressed")


def text_statistics(text: bytes) -> list[float]:
    """The transformed statistics of a whole text, in the order of ``STATISTICS``."""
    size = len(text)
    kinds = np.bincount(_KINDS[np.frombuffer(text, dtype=np.uint8)], minlength=8)
    shares = np.log((kinds + _TYPICAL) / (size + _TYPICAL.sum())).tolist()
    words = text.split()
    counts = Counter(words)
    lines = text.split(b"\n")
    n = len(words)
    return [np.log1p(size), *shares,
            np.log((size + 120) / (n + 20)),
            np.log((len(counts) + 20) / (n + 20)) / np.log(n + 20),
            np.log((max(counts.values(), default=0) + 2) / (n + 20)),
            np.log((len(lines) - len(set(lines)) + 0.5) / (len(lines) + 5)),
            np.log((len(zlib.compress(text, 1)) + 100) / (size + 200))]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``statistics``; a null text counts as an empty one."""
    return with_text_columns(docs, text, "statistics array<double>",
                             lambda: lambda texts: [[text_statistics(t or b"") for t in texts]])


@dataclass
class QualityModel:
    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log density times prior of the good class over that of the bad one."""
        density = [o - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, o in zip(self.means, self.whiteners, self.offsets)]
        return density[1] - density[0]


def fit(moments: dict[int, np.ndarray]) -> QualityModel:
    """A model from each class's moment matrix, the sum of ``[1, x] [1, x]'`` over its rows."""
    size = len(STATISTICS)
    total = sum(moments.values(), np.zeros((size + 1, size + 1)))
    if total[0, 0] == 0:
        return QualityModel(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2))

    def spread(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = m[0, 1:] / max(m[0, 0], 1)
        return mean, m[1:, 1:] / max(m[0, 0], 1) - np.outer(mean, mean)

    overall, pooled = spread(total)
    means, whiteners, offsets = [], [], []
    for label in (0, 1):
        found = moments.get(label, np.zeros_like(total))
        n = found[0, 0]
        mean, own = spread(found) if n else (overall, pooled)
        pooled_share = POOLED_SHARE + (1 - POOLED_SHARE) * size / (size + n)
        covariance = (1 - pooled_share) * own + pooled_share * pooled
        diagonal = np.diag(np.diag(covariance) + 1e-4)
        covariance = (1 - DIAGONAL_SHARE) * covariance + DIAGONAL_SHARE * diagonal
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((n + 1) / (total[0, 0] + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiteners), np.array(offsets))


def train(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> QualityModel:
    """A model from all labelled rows of ``statistics`` (``doc_id, statistics``)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = np.array(batch.column("statistics").to_pylist()).reshape(-1, len(STATISTICS))
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            of = batch.column("label").to_numpy(zero_copy_only=False)
            for value in np.unique(of).tolist():
                sums[value] = sums.get(value, 0) + rows[of == value].T @ rows[of == value]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [m.ravel().tolist() for m in sums.values()], pa.list_(pa.float64()))], names=["label", "moments"])

    labelled = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    parts = (statistics.join(labelled, "doc_id").select("label", "statistics")
             .mapInArrow(add_up, "label int, moments array<double>"))
    width = len(STATISTICS) + 1
    moments: dict[int, np.ndarray] = {}
    for row in parts.toLocalIterator():
        moments[row["label"]] = moments.get(row["label"], 0) + np.array(row["moments"]).reshape(width, width)
    return fit(moments)


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``statistics`` with ``quality`` (0 to 1, higher is better) in place of the statistics."""
    schema = f"doc_id {statistics.schema['doc_id'].dataType.simpleString()}, quality double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("statistics").to_pylist()).reshape(-1, len(STATISTICS))
            odds = np.clip(model.log_odds(rows), -500, 500)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))],
                                             names=["doc_id", "quality"])

    return statistics.select("doc_id", "statistics").mapInArrow(score, schema)


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """``doc_id, quality`` of every document, learnt from the documents that ``labels`` marks."""
    checkpoint_root(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    statistics = with_statistics(narrow).select("doc_id", "statistics").checkpoint()
    return score_statistics(statistics, train(statistics, labels, doc_id, label))
