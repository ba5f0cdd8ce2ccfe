"""Bounded training samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from all training: a fifth of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(``text``, ``label``): at most ``per_class`` documents of either class, none of them held out.

    They are the first by a hash of their id, so the choice is random but does
    not change between runs.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(~held_out("doc_id")).dropna().distinct()
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order).limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most two classes of per_class ids and labels: small enough to send to every executor.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn a score into the probability of ``y``, by damped Newton steps."""
    design = np.column_stack([x, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        w += np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * w)
    return float(w[0]), float(w[1])
