"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is turned by one random rotation and stored as one bit for each
dimension, with its alignment, the cosine between the vector and its code. For
an anchor, counted bits give an estimate of each score. What the code leaves of
a vector is orthogonal to the code and of known length, so the Cauchy-Schwarz
inequality bounds the error for certain. Only rows whose interval reaches the
asked range are scored, in exact integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.llm.components import stored

# Anchors and rows that meet in one task.
BLOCK, SHARD = 4096, 2000
# Bits of an anchor's components; the error of rounding them is part of the interval.
PLANES = 8
# Above what double precision itself can round away.
SLACK = 1e-9
# Anchors compared at once, which bounds memory.
STEP = 128


def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    short = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, short)]).view(np.uint64)


def _turned(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the vectors, and the vectors at length 1 after the rotation; zero vectors stay zero."""
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    unit = vectors / np.where(length > 0, length, 1)[:, None]
    return length, unit @ rotation(vectors.shape[1]).T


@dataclass
class Codes:
    """One-bit codes of integer vectors with what is needed to bound scores."""

    bits: np.ndarray  # 64-bit words
    length: np.ndarray  # of the vector
    alignment: np.ndarray  # cosine of vector and code

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        length, turned = _turned(vectors)
        return cls(_words(turned >= 0), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]))


def score_intervals(anchors: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of all ``anchors`` with all coded vectors."""
    length, turned = _turned(anchors)
    dim = anchors.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-12) / (2**PLANES - 1)
    levels = np.rint((turned - low) / step).astype(np.int64)
    rounded = low + step * levels
    lost = np.sqrt(((turned - rounded) ** 2).sum(axis=1))
    # Components where the code is 1, summed up bit by bit of the anchor.
    hits = np.zeros((len(anchors), len(codes.bits)))
    for plane in range(PLANES):
        mine = _words((levels >> plane) & 1 == 1)
        hits += np.bitwise_count(mine[:, None] & codes.bits[None]).sum(axis=2, dtype=np.int64) * float(2**plane)
    ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
    with_code = (2 * (low * ones + step * hits) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(dim)
    across = np.sqrt(np.maximum((rounded**2).sum(axis=1)[:, None] - with_code**2, 0))
    beyond = across * np.sqrt(np.maximum(1 - codes.alignment**2, 0)) + lost[:, None] + SLACK
    estimate, scale = with_code * codes.alignment, length[:, None] * codes.length
    return (estimate - beyond) * scale, (estimate + beyond) * scale


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, equal ones by smaller id."""
    if len(scores) > 4 * n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a table."""
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), table["label"].to_numpy(), flat.reshape(len(table), -1).astype(np.int64)


def _nearest(n: int):
    """Per anchor: the ``n`` best rows of its own label in one shard."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            (ids, labels, mine), (others, their_labels, theirs) = _columns(anchors), _columns(rows)
            codes = Codes.of(theirs)
            for at in range(0, len(ids), STEP):
                low, high = score_intervals(mine[at : at + STEP], codes)
                for i in range(len(low)):
                    same = np.flatnonzero((their_labels == labels[at + i]) & (others != ids[at + i]))
                    if len(same) > n:
                        least = np.partition(low[i, same], len(same) - n)[len(same) - n]
                        same = same[high[i, same] >= least]
                    scores = theirs[same] @ mine[at + i]
                    best = _first(scores, others[same], n)
                    found += zip([ids[at + i]] * len(best), others[same][best], scores[best])
        names = ["anchor_id", "positive_id", "positive_score"]
        return pa.table({k: pa.array([row[j] for row in found], pa.int64()) for j, k in enumerate(names)})

    return run


def _hardest(n: int, least: int):
    """Per anchor and positive: the ``n`` best rows of other labels in one shard within the asked range."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(rows):
            (ids, labels, mine), (others, their_labels, theirs) = _columns(anchors), _columns(rows)
            positives = anchors["positives"].to_pylist()
            codes = Codes.of(theirs)
            for at in range(0, len(ids), STEP):
                low, high = score_intervals(mine[at : at + STEP], codes)
                for i in range(len(low)):
                    tops = [p["positive_score"] for p in positives[at + i]]
                    reached = (100 * high[i] >= least * min(tops)) & (low[i] <= max(tops))
                    near = np.flatnonzero(reached & (their_labels != labels[at + i]) & (others != ids[at + i]))
                    scores = theirs[near] @ mine[at + i]
                    for p in positives[at + i]:
                        top = p["positive_score"]
                        fit = np.flatnonzero((100 * scores >= least * top) & (scores <= top))
                        best = fit[_first(scores[fit], others[near][fit], n)]
                        start = (ids[at + i], p["positive_id"], top)
                        found += [(*start, others[near][j], scores[j]) for j in best]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table({k: pa.array([row[j] for row in found], pa.int64()) for j, k in enumerate(names)})

    return run


def _ranked(rows: DataFrame, keys: list[str], score: str, name: str, n: int) -> DataFrame:
    """The first ``n`` rows of each key with their ``rank``; Spark cuts them in every task before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256
) -> DataFrame:
    """(``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``) of all anchors.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``. Components count as ``floor(scale * x)``, scores
    are inner products of these integers, equal scores are ordered by id. An
    anchor's positives are its best ``positives`` rows of the same label. For
    each, the best ``negatives`` rows of other labels are returned that score at
    most as high as the positive and at least ``least`` percent of that.

    Rows take no part if their id, label or vector is null, or if a component
    is null, not finite or too large for 64-bit scores. Vectors meet only those
    of the same length. Rows sharing an id count as one, with the lowest label
    and then the lowest vector among them. Other columns are ignored.

    All rows are compared with all anchors, in blocks of bounded size.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    # Squares that sum up to 2**56 leave room for a hundred times any score in 64 bits.
    largest = 2.0**28 / scale
    fits = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    whole = F.transform("v", lambda x: F.floor(x * scale))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = stored(
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fits & (F.size("v") > 0))
        .withColumn("v", whole)
        .where(squares < 2.0**56)
        .groupBy("id", "anchor")
        .agg(F.min(F.struct("label", "v")).alias("row"))
        .select("id", "anchor", "row.*", F.size("row.v").alias("dim")),
        "integers",
    )
    # How many parts of each side meet: one row for each length of vectors, so few that every task gets them.
    parts = usable.groupBy("dim").agg(
        F.ceil(F.count("*") / SHARD).alias("shards"), F.ceil(F.count_if("anchor") / BLOCK).alias("blocks")
    ).where("blocks > 0")
    placed = usable.join(F.broadcast(parts), "dim")
    part_of = F.xxhash64("id")
    spread = placed.select(
        "id", "label", "v", "dim",
        F.pmod(part_of, "shards").alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
    )
    anchors = placed.where("anchor").select(
        "id", "label", "v", "dim",
        F.pmod(part_of, "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
    ).toDF("id", "label", "v", "dim", "block", "shard")  # columns of their own, so that both sides can meet
    key = ["dim", "block", "shard"]
    best = (
        anchors.groupBy(*key)
        .cogroup(spread.groupBy(*key))
        .applyInArrow(_nearest(positives), "anchor_id long, positive_id long, positive_score long")
    )
    chosen = stored(
        _ranked(best, ["anchor_id"], "positive_score", "positive_id", positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")),
        "positives",
    )
    asked = anchors.join(chosen.withColumnRenamed("anchor_id", "id"), "id")
    found = (
        asked.groupBy(*key)
        .cogroup(spread.groupBy(*key))
        .applyInArrow(
            _hardest(negatives, least),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
    )
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
