"""K-means over any list of numeric columns, from given start centres.

The points stay in Spark: a step is one aggregate that assigns every point to
its nearest centre and sums up each centre's points, so only the centres reach
the Spark driver. Fixed start centres make the groups reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Centres:
    """Fitted centres over ``columns``."""

    columns: list[str]
    centres: list[list[float]]
    steps: int = 0
    converged: bool = True

    def assign(self, points: DataFrame, name: str) -> DataFrame:
        """``points`` with the number of the nearest centre in Euclidean distance, ties to the lower.

        It is null where a feature is null or NaN.
        """
        if not self.centres:
            return points.withColumn(name, F.lit(None).cast("int"))
        here = F.array(*[F.col(c).cast("double") for c in self.columns])
        # The centres are data, not code, so all steps run the same compiled plan.
        centres = F.lit(self.centres)

        def square(x: Column, y: Column) -> Column:
            return (x - y) * (x - y)

        def way(centre: Column) -> Column:
            return F.aggregate(F.zip_with("_here", centre, square), F.lit(0.0), lambda total, x: total + x)

        near = points.withColumn("_here", here).withColumn("_ways", F.transform(centres, way))
        known = F.forall("_here", lambda x: x.isNotNull() & ~F.isnan(x))
        nearest = (F.array_position("_ways", F.array_min("_ways")) - 1).cast("int")
        return near.withColumn(name, F.when(known, nearest)).drop("_here", "_ways")


def fit_centres(
    points: DataFrame, columns: Sequence[str], start: Sequence[Sequence[float]], max_steps: int = 20, tol: float = 1e-4
) -> Centres:
    """Lloyd's steps over the numeric ``columns`` of ``points``, beginning with the ``start`` centres.

    A step assigns every point to its nearest centre and moves each centre that
    holds points to their mean; others stay. The fit ends after the first step
    in which no centre moved further than ``tol``, or after ``max_steps``.
    Points with a null or NaN feature belong to no centre.
    """
    fitted = Centres(list(columns), [list(map(float, c)) for c in start], converged=not len(start))
    if not fitted.centres:
        return fitted
    features = points.select(*[F.col(c).cast("double").alias(c) for c in columns])
    while fitted.steps < max_steps and not fitted.converged:
        fitted.steps += 1
        means = (
            fitted.assign(features, "_centre")
            .groupBy("_centre")
            .agg(*[F.avg(c).alias(c) for c in columns])
            .where(F.col("_centre").isNotNull())
            .collect()
        )
        moved = list(fitted.centres)
        for row in means:
            moved[row["_centre"]] = [row[c] for c in columns]
        way = max(sum((a - b) ** 2 for a, b in zip(old, new)) ** 0.5 for old, new in zip(fitted.centres, moved))
        fitted.centres = moved
        fitted.converged = way <= tol
    return fitted
