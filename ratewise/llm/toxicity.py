"""Toxic documents and their offending sentences, by multiple-instance learning.

Only whole documents are labelled. A sentence's probability is logistic in its
words and their beginnings, and a document is toxic if any sentence is: probabilities are combined by
noisy-or, ``1 - prod(1 - p)``. The word weights are fitted so that the combined
probability matches the document labels, which leaves the blame with the
sentences that explain them.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import with_text_columns

# The model learns from at most so many labelled documents, and only from whole
# texts of at most so many characters: a label says nothing about a part of a text.
SAMPLE_DOCUMENTS = 8_000
SAMPLE_CHARS = 50_000
STEPS = 1_000
RIDGE = 1e-5
REMEMBERED_WORDS = 500_000

_ENDS = b".!?\n"
# Lower-cases A-Z, turns sentence ends into line ends and other ASCII marks into blanks.
_SENTENCES = bytes(10 if b in _ENDS else 32 if b < 128 and not chr(b).isalnum() else b + 32 if 65 <= b <= 90 else b
                   for b in range(256))


def sentence_words(text: bytes) -> list[list[bytes]]:
    """Words of each sentence, with A-Z in lower case; a sentence may have none."""
    return [s.split() for s in text.translate(_SENTENCES).split(b"\n")]


def word_features(word: bytes) -> list[bytes]:
    """The word and its first four to six letters, which inflected forms share."""
    letters = word.decode("utf-8", "replace")
    return [word] + [b"^" + letters[:n].encode() for n in (4, 5, 6) if len(letters) >= n]


class WordWeights(dict):
    """The summed feature weights of words, remembered up to a fixed number of words."""

    def __init__(self, features: dict[bytes, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: bytes) -> float:
        weight = sum(self.features.get(f, 0.0) for f in word_features(word))
        if len(self) < REMEMBERED_WORDS:
            self[word] = weight
        return weight


@dataclass
class ToxicityModel:
    features: dict[bytes, float]
    bias: float

    def scorer(self) -> Callable[[bytes], tuple[float, list[str]]]:
        """A function from a text to its toxicity and the sentences that are more likely toxic than not."""
        weight, bias = WordWeights(self.features).__getitem__, self.bias

        def score(text: bytes) -> tuple[float, list[str]]:
            logits, offending, start = [], [], 0
            for part in text.translate(_SENTENCES).split(b"\n"):
                words = set(part.split())
                if words:
                    logits.append(sum(map(weight, words)) + bias)
                    if logits[-1] > 0:
                        offending.append(text[start:start + len(part)].decode("utf-8", "replace").strip())
                start += len(part) + 1
            return noisy_or(np.array(logits)), offending

        return score


def noisy_or(logits: np.ndarray) -> float:
    """Probability that at least one sentence is toxic; no sentences: 0."""
    return float(-np.expm1(-np.logaddexp(0, logits).sum())) if len(logits) else 0.0


def telling_features(texts: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """Features that toxic documents have more often than chance explains.

    By the Chernoff bound on a binomial tail, less than one of all features is
    expected to pass without being related to the label.
    """
    seen, guilty = Counter(), Counter()
    for text, label in zip(texts, toxic):
        features = {f for word in set(text.translate(_SENTENCES).split()) for f in word_features(word)}
        seen.update(features)
        if label:
            guilty.update(features)
    rate = min(max(toxic.mean(), 1e-9), 1 - 1e-9)

    def surprise(n: int, k: int) -> float:
        share = k / n
        rest = (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else 0.0
        return n * (share * math.log(share / rate) + rest) if share > rate else 0.0

    return sorted(f for f, k in guilty.items() if surprise(seen[f], k) > math.log(len(seen)))


def fit(texts: list[bytes], toxic: list[int]) -> ToxicityModel:
    """Fit feature weights to document labels by gradient steps on the noisy-or likelihood.

    Texts are split again in each of two passes, so that memory holds one
    document's words at a time.
    """
    label = np.array(toxic, dtype=float)
    if not label.any():
        return ToxicityModel({}, -10.0)
    vocabulary = telling_features(texts, label)
    number = {f: i for i, f in enumerate(vocabulary)}
    feature, of_sentence, of_document = array("q"), array("q"), array("q")
    plain = np.zeros(len(label))  # sentences without a telling feature share one probability
    for d, text in enumerate(texts):
        for words in filter(None, sentence_words(text)):
            found = [number[f] for word in set(words) for f in word_features(word) if f in number]
            if found:
                feature.extend(found)
                of_sentence.extend([len(of_document)] * len(found))
                of_document.append(d)
            else:
                plain[d] += 1
    feature, of_sentence, of_document = (np.array(x, dtype=np.int64) for x in (feature, of_sentence, of_document))
    weights, bias = np.zeros(len(vocabulary)), -4.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        logits = np.bincount(of_sentence, weights[feature], minlength=len(of_document)) + bias
        innocent = np.bincount(of_document, np.logaddexp(0, logits), minlength=len(label)) + plain * np.logaddexp(0, bias)
        clean = np.exp(-innocent)
        pull = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(label)
        slope = pull[of_document] * np.exp(-np.logaddexp(0, -logits))
        all_slopes = slope.sum() + (pull * plain).sum() * np.exp(-np.logaddexp(0, -bias))
        gradient = np.append(np.bincount(feature, slope[of_sentence], minlength=len(weights)) + RIDGE * weights, all_slopes)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(vocabulary, weights.tolist())), float(bias))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """A model from at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen by a hash of their id.

    A document or text with several labels counts as toxic if one says so. Of these, texts above ``SAMPLE_CHARS`` characters are left out of learning; all texts can be scored.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    texts = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
             .where(F.length("text") <= SAMPLE_CHARS))
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("label").alias("label")).orderBy("text")
    texts, toxic = [], []
    for row in sample.toLocalIterator():
        texts.append(row["text"].encode())
        toxic.append(row["label"])
    return fit(texts, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``toxicity`` (0 to 1) and ``offending``, the sentences that are likely toxic.

    Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        score = shared.value.scorer()
        return lambda texts: list(zip(*[score(t or b"") for t in texts]))

    return with_text_columns(docs, text, "toxicity double, offending array<string>", setup)
