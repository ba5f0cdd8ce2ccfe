"""Toxic spans by a linear-chain conditional random field over words.

Words are tagged clean or toxic. What a word adds to the toxic tag comes from
its hash and those of its beginnings, so unseen forms of a known insult count.
Training words are labelled from labelled documents: toxic are those whose form
or beginning occurs in toxic documents and practically never in clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripgraph.llm.hashing import ALPHANUMERIC, run_hasher, texts, word_bounds
from tripgraph.llm.labelled import fit_logistic, training_sample

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
SEGMENT = 32

# Texts are tagged together up to about this many words, which bounds a task's memory.
WORDS_AT_ONCE = 1_000_000


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of a text: buckets of the word and its beginnings, first byte, past-the-end byte."""
    start, end = word_bounds(data, ALPHANUMERIC)
    hashed = run_hasher(data)
    ends = [end, *[np.minimum(start + n, end) for n in BEGINNINGS]]
    runs = [(hashed(start, e) + np.uint64(i)) % np.uint64(BUCKETS) for i, e in enumerate(ends)]
    return np.stack(runs, axis=1).astype(np.int32), start, end


def _sorted_steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest sequences first, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")


def marginals(
    emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per word of sequences laid end to end, how likely it is toxic and tagged like the word before.

    The second has no meaning for the first word of a sequence.

    ``emission`` holds log odds and ``transition`` log weights from tag to tag.
    Forward and backward odds are carried along all sequences at once.
    """
    order, active = _sorted_steps(lengths)
    first = (np.cumsum(lengths) - lengths)[order]
    w = np.exp(transition)
    odds = np.exp(np.clip(emission, -30, 30))
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    a = np.ones(0)
    for t, n in enumerate(active):
        at = first[:n] + t
        a = odds[at] if t == 0 else odds[at] * (w[0, 1] + w[1, 1] * a[:n]) / (w[0, 0] + w[1, 0] * a[:n])
        ahead[at] = a
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        x = odds[at + 1] * behind[at + 1]
        behind[at] = (w[1, 0] + w[1, 1] * x) / (w[0, 0] + w[0, 1] * x)
    both = ahead * behind
    # Weights of both tags of a word (its own and all that follows) with both tags of the word before.
    x, a = odds * behind, np.roll(ahead, 1)
    same, other = w[0, 0] + a * w[1, 1] * x, a * w[1, 0] + w[0, 1] * x
    return both / (1 + both), same / (same + other)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    transition: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def tag(self, found: list[np.ndarray]) -> np.ndarray:
        emission = self.weights[np.concatenate(found)].sum(axis=1) + self.bias
        return marginals(emission.astype(float), np.array([len(f) for f in found]), self.transition)[0]

    def document(self, tags: np.ndarray) -> float:
        """Probability that a text with these word probabilities is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * _evidence(tags) + self.offset, -30, 30))))


def _evidence(tags: np.ndarray) -> float:
    strong = tags[tags > 0.05]
    return float(np.log(strong.sum() + 0.02))


def label_words(
    found: list[np.ndarray], toxic: np.ndarray, least: int = 4, share: float = 0.01, odds: float = 30.0
) -> list[np.ndarray]:
    """Tags for the words of labelled documents, true for toxic.

    A form or beginning is toxic if at least ``least`` toxic documents and a
    ``share`` of all toxic ones hold it, ``odds`` times its share among clean
    ones. Copies of a document, told by two MinHash values of its words, count once,
    lest their rare words look like insults.
    """
    counts, total, seen = np.zeros((2, BUCKETS)), np.zeros(2), set()
    for f, label in zip(found, toxic):
        held = np.unique(f).astype(np.int64)
        key = (bool(label), *[int(((held * m) % 2147483647).min()) for m in (48271, 69621)])
        if key not in seen:
            seen.add(key)
            counts[int(label), held] += 1
            total[int(label)] += 1
    shares = (counts + 0.1) / np.maximum(total, 1)[:, None]
    bad = (counts[1] >= max(least, share * total[1])) & (shares[1] >= odds * shares[0])
    return [bad[f].any(axis=1) & label for f, label in zip(found, toxic)]


def fit(found: list[np.ndarray], toxic: np.ndarray, rounds: int = 40, rate: float = 0.5) -> ToxicityModel:
    """Fit tags by adaptive gradient ascent on segments, then the step from tags to documents."""
    found, toxic = [f for f in found if len(f)], toxic[[len(f) > 0 for f in found]]
    if not found:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -5.0, np.zeros((2, 2)))
    tags = np.concatenate(label_words(found, toxic))
    words = np.concatenate(found)
    lengths = np.concatenate([np.append(np.full(len(f) // SEGMENT, SEGMENT), len(f) % SEGMENT) for f in found])
    lengths = lengths[lengths > 0]
    starts = np.cumsum(lengths) - lengths
    # All segments with toxic words and as many others as they are, at least a thousand.
    hot = np.maximum.reduceat(tags, starts)
    cold = np.flatnonzero(~hot)
    cold = np.random.default_rng(3).permutation(cold)[: max(1000, 2 * hot.sum())]
    chosen = np.concatenate([np.flatnonzero(hot), cold])
    at = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in chosen])
    words, tags, lengths = words[at], tags[at].astype(float), lengths[chosen]
    inner = np.ones(len(tags), bool)
    inner[np.cumsum(lengths) - lengths] = False
    inner = np.flatnonzero(inner)
    w, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    bias, stay = -3.0, 0.0
    for _ in range(rounds):
        transition = np.array([[stay, 0.0], [0.0, stay]])
        p, agree = marginals(w[words].sum(axis=1) + bias, lengths, transition)
        miss = tags - p
        slope = np.bincount(words.ravel(), np.repeat(miss, words.shape[1]), BUCKETS) - 1e-3 * w
        seen += slope**2
        w += rate * slope / np.sqrt(seen)
        bias += rate * miss.mean()
        # Neighbours' tags should agree as often as the model expects.
        same = tags[inner] * tags[inner - 1] + (1 - tags[inner]) * (1 - tags[inner - 1])
        stay += rate * float((same - agree[inner]).mean())
    model = ToxicityModel(w.astype(np.float32), bias, np.array([[stay, 0.0], [0.0, stay]]))
    tagged = np.split(model.tag(found), np.cumsum([len(f) for f in found])[:-1])
    evidence = np.array([_evidence(t) for t in tagged])
    return ToxicityModel(model.weights, bias, model.transition, *fit_logistic(evidence, toxic.astype(float)))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit to ``labels.toxic`` of at most ``per_class`` documents of either class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t)[0].tobytes() for t in texts(batch.column(0))], pa.binary())
            yield pa.RecordBatch.from_arrays([found, batch.column(1).cast(pa.int32())], ["found", "label"])

    sample = training_sample(documents, labels, "toxic", per_class)
    table = sample.mapInArrow(run, "found binary, label int").toArrow()
    found = [np.frombuffer(x.as_py(), np.int32).reshape(-1, 1 + len(BEGINNINGS)) for x in table["found"]]
    return fit(found, table["label"].to_numpy() == 1)


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, tags: np.ndarray) -> list[dict[str, int]]:
    """Offending words as code point offsets, neighbours joined."""
    hit = np.flatnonzero(tags > 0.5)
    if not len(hit):
        return []
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    groups = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": int(chars[start[g[0]]]), "end": int(chars[end[g[-1]]])} for g in groups]


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(``doc_id``, ``score``, ``spans``): probability that a whole text is toxic, and where.

    Null and empty texts have no words and get the lowest score.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores: list[float] = []
            spans: list[list[dict[str, int]]] = []
            waiting: list[tuple] = []

            def tag_waiting() -> None:
                if not waiting:
                    return
                tags = model.tag([w[1] for w in waiting])
                cuts = np.cumsum([len(w[1]) for w in waiting])[:-1]
                for (data, _, start, end), t in zip(waiting, np.split(tags, cuts)):
                    scores.append(model.document(t))
                    spans.append(_spans(data, start, end, t))
                waiting.clear()

            held = 0
            for data in texts(batch.column(1)):
                waiting.append((data, *features(data)))
                held += len(waiting[-1][1])
                if held > WORDS_AT_ONCE:
                    tag_waiting()
                    held = 0
            tag_waiting()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "spans"]
            )

    docs = documents.select("doc_id", "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {doc_id}, score double, spans array<struct<start:int,end:int>>")
