"""Time bands: one-dimensional k-means on pickup hour of week.

Every trip is a point on the weekly axis. Because the axis has only 10,080
distinct values (one per minute), the clustering never touches trip rows: one
distributed scan aggregates trips into a pickup-minute histogram of at most
10,080 rows, and the k-means steps work on that histogram. The
fitted model is k centres; assigning a band to a trip is then a plain column
expression, evaluated inside whole-stage code generation with no join.

Two fitting methods are offered:

* ``fit_deterministic_bands`` - Lloyd's algorithm from fixed, evenly spaced
  start centres, so the bands are reproducible. Ties go to the lower centre,
  a centre without points stays where it is. The histogram is a bounded
  summary (10,080 rows at most), so its steps run on the Spark driver.
* ``fit_mllib_bands`` - MLlib's randomised k-means (k-means|| start) with a
  seed, weighted by the histogram counts, which optimises the same objective
  as fitting on every trip.

In one dimension nearest-centre cells are intervals, so bands are disjoint
minute ranges; clusters are numbered in ascending centre order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.config import BAND_MAX_STEPS, BAND_TOLERANCE_HOURS, MINUTES_PER_WEEK, NUM_BANDS
from tripgraph.functions.timeaxis import hour_from_minute, minute_of_week


def pickup_minute_histogram(trips: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    """Trips per pickup minute of the week: ``minute_of_week int, trips bigint``.

    A partial (map-side) aggregate: each task emits at most 10,080 rows, so a
    hot minute or zone never concentrates raw rows in one task.
    """
    return (
        trips.select(minute_of_week(ts_col).alias("minute_of_week"))
        .groupBy("minute_of_week")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def nearest_centre(value: Column, centres: list[float]) -> Column:
    """Index of the centre nearest to ``value``; equal distances go to the lower index."""
    if not centres:
        return F.lit(None).cast("int")
    distances = [F.abs(value - F.lit(float(c))) for c in centres]
    if len(distances) == 1:
        return F.lit(0)
    best = F.least(*distances)
    expr = None
    for j, d in enumerate(distances[:-1]):
        expr = F.when(d == best, F.lit(j)) if expr is None else expr.when(d == best, F.lit(j))
    return expr.otherwise(F.lit(len(distances) - 1))


@dataclass
class BandModel:
    """Fitted band centres (hours) plus the fit's step count."""

    centres: list[float]
    steps: int = 0
    converged: bool = True
    method: str = "lloyd"
    counts: list[int] = field(default_factory=list)

    def band_of_hour(self, hour: Column | str) -> Column:
        h = F.col(hour) if isinstance(hour, str) else hour
        return nearest_centre(h, self.centres)

    def band_of_minute(self, minute: Column | str) -> Column:
        m = F.col(minute) if isinstance(minute, str) else minute
        return nearest_centre(hour_from_minute(m), self.centres)

    def nonempty_bands(self) -> list[int]:
        return [j for j, n in enumerate(self.counts) if n > 0]


def _band_stats(histogram: DataFrame, centres: list[float]) -> dict[int, tuple[int, int]]:
    """Per band: (sum of minute * trips, trips) under the given centres, as a Spark aggregate."""
    rows = (
        histogram.select(
            nearest_centre(hour_from_minute("minute_of_week"), centres).alias("band"),
            "minute_of_week",
            "trips",
        )
        .groupBy("band")
        .agg(
            F.sum(F.col("minute_of_week").cast("long") * F.col("trips")).alias("minute_sum"),
            F.sum("trips").alias("n"),
        )
        .collect()
    )
    return {int(r["band"]): (int(r["minute_sum"]), int(r["n"])) for r in rows}


def minute_hours(minutes: np.ndarray) -> np.ndarray:
    """Hour-of-week of minutes of the week, with the same arithmetic as the Spark columns."""
    return (minutes // 60).astype(np.float64) + (minutes % 60) / 60.0


def nearest(hours: np.ndarray, centres: list[float]) -> np.ndarray:
    """Index of the nearest centre per point; ``argmin`` keeps the first, so ties go lower."""
    return np.argmin(np.abs(hours[:, None] - np.asarray(centres, dtype=np.float64)[None, :]), axis=1)


def lloyd_1d(
    minutes: np.ndarray,
    counts: np.ndarray,
    k: int = NUM_BANDS,
    max_steps: int = BAND_MAX_STEPS,
    tol_hours: float = BAND_TOLERANCE_HOURS,
) -> BandModel:
    """Lloyd's k-means on weighted minutes from centres ``(j + 0.5) * 168 / k`` hours.

    A step assigns every minute to its nearest centre (ties lower) and moves
    each centre holding trips to their mean, computed exactly as
    ``sum(minute * trips) / (60 * trips)`` with integer sums. The fit stops
    after the first step in which no centre moves more than ``tol_hours``, or
    after ``max_steps``.
    """
    minutes = np.asarray(minutes, dtype=np.int64)
    counts = np.asarray(counts, dtype=np.int64)
    if minutes.size == 0 or int(counts.sum()) == 0:
        return BandModel(centres=[], steps=0, converged=True, counts=[])
    hours = minute_hours(minutes)
    weighted = minutes * counts
    centres = [(j + 0.5) * (MINUTES_PER_WEEK / 60.0) / k for j in range(k)]
    steps, converged = 0, False
    for steps in range(1, max_steps + 1):
        band = nearest(hours, centres)
        moved = list(centres)
        for j in range(k):
            in_j = band == j
            n = int(counts[in_j].sum())
            if n:
                moved[j] = int(weighted[in_j].sum()) / (60 * n)
        shift = max(abs(a - b) for a, b in zip(moved, centres))
        centres = moved
        if shift <= tol_hours:
            converged = True
            break
    band = nearest(hours, centres)
    sizes = [int(counts[band == j].sum()) for j in range(k)]
    return BandModel(centres=centres, steps=steps, converged=converged, counts=sizes)


def fit_deterministic_bands(
    histogram: DataFrame,
    k: int = NUM_BANDS,
    max_steps: int = BAND_MAX_STEPS,
    tol_hours: float = BAND_TOLERANCE_HOURS,
) -> BandModel:
    """Deterministic bands from a pickup-minute histogram.

    The histogram has at most 10,080 rows - one per minute of the week -
    whatever the number of trips, so it is collected once (a bounded summary,
    like MLlib's per-step cluster sums) and the steps run on the Spark driver
    in a few milliseconds instead of one Spark job each.
    """
    rows = histogram.select("minute_of_week", "trips").collect()
    if len(rows) > MINUTES_PER_WEEK:
        raise ValueError("a pickup-minute histogram cannot have more than 10,080 rows")
    minutes = np.array([r[0] for r in rows], dtype=np.int64)
    counts = np.array([r[1] for r in rows], dtype=np.int64)
    return lloyd_1d(minutes, counts, k, max_steps, tol_hours)


def fit_mllib_bands(histogram: DataFrame, k: int = NUM_BANDS, seed: int = 1) -> BandModel:
    """MLlib k-means with default settings and an explicit seed.

    The histogram is fitted with ``weightCol="trips"``: the weighted objective
    over distinct minutes equals the objective over every trip. Centres are
    renumbered in ascending order so bands read in time order.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = histogram.select(
        hour_from_minute("minute_of_week").alias("pickup_hour_of_week"),
        F.col("trips").cast("double").alias("trips"),
    ).persist()
    try:
        if points.limit(1).count() == 0:
            return BandModel(centres=[], method="mllib", counts=[])
        features = VectorAssembler(inputCols=["pickup_hour_of_week"], outputCol="features").transform(points)
        model = KMeans(
            k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="trips"
        ).fit(features)
        centres = sorted(float(c[0]) for c in model.clusterCenters())
        final = _band_stats(histogram, centres)
        counts = [final.get(j, (0, 0))[1] for j in range(len(centres))]
        return BandModel(
            centres=centres,
            steps=int(model.summary.numIter),
            converged=True,
            method="mllib",
            counts=counts,
        )
    finally:
        points.unpersist()


def assign_bands(trips: DataFrame, model: BandModel, hour_col: str = "pickup_hour_of_week") -> DataFrame:
    """Trips plus ``cluster int``: the band whose centre is nearest, ties lower."""
    return trips.withColumn("cluster", model.band_of_hour(hour_col).cast("int"))


def band_table(histogram: DataFrame, model: BandModel) -> DataFrame:
    """One row per band holding trips: cluster, centre, first_minute, last_minute, trips."""
    if not model.centres:
        return histogram.sparkSession.createDataFrame(
            [], "cluster int, centre double, first_minute int, last_minute int, trips bigint"
        )
    centres = F.array(*[F.lit(float(c)) for c in model.centres])
    return (
        histogram.select(
            model.band_of_minute("minute_of_week").cast("int").alias("cluster"),
            "minute_of_week",
            "trips",
        )
        .groupBy("cluster")
        .agg(
            F.min("minute_of_week").alias("first_minute"),
            F.max("minute_of_week").alias("last_minute"),
            F.sum("trips").alias("trips"),
        )
        .select(
            "cluster",
            F.element_at(centres, F.col("cluster") + 1).alias("centre"),
            F.col("first_minute").cast("int"),
            F.col("last_minute").cast("int"),
            F.col("trips").cast("long"),
        )
    )


def band_summary(bands: DataFrame) -> DataFrame:
    """Earliest and latest pickup hour of week per band, from :func:`band_table` rows.

    The hours are derived from the first and last minute with the same
    arithmetic as the trip columns, so they equal max/min over the trips.
    """
    return bands.select(
        "cluster",
        hour_from_minute("last_minute").alias("max_pickup_hour_of_week"),
        hour_from_minute("first_minute").alias("min_pickup_hour_of_week"),
    )


def _spread(minutes: np.ndarray, counts: np.ndarray) -> Fraction:
    """Sum of squared distances in hours to the mean, exact."""
    m, n = minutes.astype(object), counts.astype(object)
    total = int(n.sum())
    return Fraction(int((n * m * m).sum()) * total - int((n * m).sum()) ** 2, total * 3600)


def best_splits(minutes: np.ndarray, counts: np.ndarray, max_k: int) -> list[tuple[float, list[int]]]:
    """For 1 to ``max_k`` bands: the least possible cost and the first minute of each band that reaches it.

    ``minutes`` are distinct and ascending. In one dimension the best bands are
    intervals, so the best split into k bands is the best split of some first
    part into k - 1 bands and one band more.
    """
    n = len(minutes)
    # Around the middle of the week sums stay small, which keeps their differences precise.
    m, w = minutes.astype(np.float64) - MINUTES_PER_WEEK / 2, counts.astype(np.float64)
    weight, first, second = (np.concatenate([[0.0], np.cumsum(x)]) for x in (w, w * m, w * m * m))

    def band(start: np.ndarray | int, end: int) -> np.ndarray:
        """Cost of one band over the points from each ``start`` up to ``end``."""
        return second[end] - second[start] - (first[end] - first[start]) ** 2 / (weight[end] - weight[start])

    cost = np.array([0.0, *(band(0, end) for end in range(1, n + 1))])
    starts: list[np.ndarray] = []
    found = []
    for k in range(1, max_k + 1):
        if 1 < k <= n:
            last, best = np.zeros(n + 1, np.int64), np.full(n + 1, np.inf)
            for end in range(k, n + 1):
                tries = cost[k - 1 : end] + band(np.arange(k - 1, end), end)
                last[end] = k - 1 + int(np.argmin(tries))
                best[end] = tries[last[end] - k + 1]
            cost = best
            starts.append(last)
        bounds = [n]
        for last in reversed(starts):
            bounds.append(int(last[bounds[-1]]))
        bounds = [0, *sorted(set(bounds) - {0})]
        exact = sum((_spread(minutes[a:b], counts[a:b]) for a, b in zip(bounds, bounds[1:])), Fraction(0))
        found.append((float(exact), [int(minutes[a]) for a in bounds[:-1]]))
    return found


def band_fit_by_count(histogram: DataFrame, max_k: int = 12) -> DataFrame:
    """How well the best possible split into 1 to ``max_k`` bands fits: ``k, cost, first_minutes``.

    ``cost`` is the sum of squared distances in hours of all pickups to their
    band's centre. The histogram has at most 10,080 rows whatever the number of
    trips, so the search runs on the Spark driver.
    """
    rows = sorted(tuple(r) for r in histogram.select("minute_of_week", "trips").collect())
    minutes, counts = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1))
    fits = best_splits(minutes, counts, max_k) if rows else []
    return histogram.sparkSession.createDataFrame(
        [(k, cost, first) for k, (cost, first) in enumerate(fits, start=1)],
        "k int, cost double, first_minutes array<int>",
    )
