"""Text quality by naive Bayes support vectors over n-grams of word shapes.

A word's shape is the kind of its first and last characters and whether it
repeats the word before it. Which shapes follow each other tells prose from
shouting, tables, symbol noise and stuttering in any language. Indicators of
n-grams are scaled by the log ratio of their counts in the two classes, and a
linear hinge-loss model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.hashing import NOT_SPACE, ODD, mixed, run_hasher, texts, word_bounds
from tripgraph.llm.labelled import fit_logistic, training_sample

BUCKETS = 1 << 16

# Documents with at least this probability of being good are kept.
ACCEPTED = 0.3

# Kinds of bytes: lower case and non-ASCII, upper case, digit, sentence mark, any other mark by itself.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91], _KIND[48:58] = 2, 3
_KIND[[ord(c) for c in ".,;:"]] = 4


def features(data: np.ndarray) -> np.ndarray:
    """Sorted distinct buckets of the 1- to 3-grams of word shapes in a text."""
    start, end = word_bounds(data, NOT_SPACE)
    if not len(start):
        return np.zeros(0, np.int64)
    words = run_hasher(data)(start, end)
    again = np.concatenate([[False], words[1:] == words[:-1]]).astype(np.uint64)
    places = (start, np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1)
    shape = mixed(sum((_KIND[data[p]] * ODD[i] for i, p in enumerate(places)), again * ODD[4]))
    grams, gram = [], np.zeros(len(shape), np.uint64)
    for n in range(min(3, len(shape))):
        gram = gram[: len(shape) - n] + shape[n:] * ODD[n]
        grams.append(mixed(gram + np.uint64(n)))
    return np.unique(np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these features is good."""
        margin = self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.weights[BUCKETS]
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit(samples: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 20) -> QualityModel:
    """Fit to feature buckets and labels (true for good texts)."""
    counts = np.ones((2, BUCKETS))
    for found, label in zip(samples, good):
        counts[int(label), found] += 1
    ratio = np.append(np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum()), 1.0)
    rows = [np.append(found, BUCKETS) for found in samples]
    values = [ratio[r] / np.append(np.full(len(r) - 1, np.sqrt(max(len(r) - 1, 1))), 1.0) for r in rows]
    norms = np.array([v @ v for v in values])
    sign = np.where(good, 1.0, -1.0)
    # The rarer class weighs as much as the other one.
    limit = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    alpha, w = np.zeros(len(rows)), np.zeros(BUCKETS + 1)
    order = np.random.default_rng(5)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            step = (1 - sign[i] * (values[i] @ w[rows[i]])) / norms[i]
            new = min(max(alpha[i] + step, 0.0), limit[i])
            w[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
            alpha[i] = new
    margins = np.array([v @ w[r] for r, v in zip(rows, values)])
    return QualityModel(w * ratio, *fit_logistic(margins, good.astype(float)))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit to ``labels.quality`` of at most ``per_class`` documents of either class.

    Only their feature buckets reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t) for t in texts(batch.column(0))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1).cast(pa.int32())], ["found", "label"])

    sample = training_sample(documents, labels, "quality", per_class)
    table = sample.mapInArrow(run, "found array<long>, label int").toArrow()
    found = [np.asarray(x.values, np.int64) for x in table["found"]]
    return fit(found, table["label"].to_numpy() == 1)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The probability that each whole text is good: (``doc_id``, ``version``, ``score``).

    ``version`` is a hash of the text, which tells texts under one id apart.
    Null and empty texts have no n-grams and get the model's score for that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(features(t)) for t in texts(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), scores], ["doc_id", "version", "score"])

    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {doc_id}, version long, score double")
