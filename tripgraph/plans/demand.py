"""When and where trips start and end: zone profiles, flows, vehicle balance and a forecast.

All of it works on counts per zone and time that one scan of the trips gives,
so nothing but this first aggregate grows with the trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.functions.timeaxis import hour_of_week
from tripgraph.operators.clustering import fit_centres
from tripgraph.session import cut_lineage

HOURS = 168


def pickup_shares(banded: DataFrame, bands: int) -> DataFrame:
    """Per pickup zone ``id, pickups`` and ``share_0, share_1, ...``: the part of its pickups in each band."""
    counts = banded.groupBy(F.col("PULocationID").alias("id"), "cluster").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("id").agg(
        F.sum("n").alias("pickups"),
        *[
            (F.sum(F.when(F.col("cluster") == j, F.col("n")).otherwise(0)) / F.sum("n")).alias(f"share_{j}")
            for j in range(bands)
        ],
    )


def zone_demand_groups(zones: DataFrame, columns: Sequence[str] | None = None, k: int = 7) -> DataFrame:
    """Zones grouped by k-means over numeric feature columns: ``id, pickups, zone_group``.

    ``zones`` has one row per zone; ``columns`` are by default all its columns
    but ``id`` and ``pickups``. The busiest zones are the start centres, so the
    groups are reproducible and don't depend on how often trips are stored.
    """
    columns = [c for c in zones.columns if c not in ("id", "pickups")] if columns is None else list(columns)
    points = cut_lineage(zones)
    busiest = points.orderBy(F.desc("pickups"), "id").limit(k).collect()
    fitted = fit_centres(points, columns, [[row[c] for c in columns] for row in busiest])
    return fitted.assign(points, "zone_group").select("id", "pickups", "zone_group")


def borough_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``trips`` with ``pickup_borough`` and ``dropoff_borough``, null where zone or borough are unknown."""
    boroughs = zones.groupBy("zone_id").agg(F.min("borough").alias("borough"))
    for end, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        known = boroughs.toDF(f"_{end}", f"{end}_borough")
        trips = trips.join(known, F.col(column) == F.col(f"_{end}"), "left")
    return trips


def _every_hour(ids: DataFrame) -> DataFrame:
    """Each distinct ``id`` with every whole hour of the week."""
    return ids.distinct().select("id", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour_of_week"))


def vehicle_balance(trips: DataFrame, declared: DataFrame) -> DataFrame:
    """Per zone and hour of the week ``departures``, ``arrivals`` and ``balance``.

    ``balance`` is what has arrived and not left since Monday 00:00. Zones are
    those of ``declared`` and all where a trip starts or ends; hours without
    trips count too.
    """

    def end(column: str, hour: str, departures: int) -> Column:
        return F.struct(
            F.col(column).alias("id"),
            F.floor(hour).cast("int").alias("hour_of_week"),
            F.lit(departures).alias("departures"),
            F.lit(1 - departures).alias("arrivals"),
        )

    ends = F.array(end("PULocationID", "pickup_hour_of_week", 1), end("DOLocationID", "dropoff_hour_of_week", 0))
    counts = (
        trips.select(F.inline(ends))
        .groupBy("id", "hour_of_week")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )
    so_far = Window.partitionBy("id").orderBy("hour_of_week")
    return (
        _every_hour(declared.select("id").union(counts.select("id")))
        .join(counts, ["id", "hour_of_week"], "left")
        .na.fill(0, ["departures", "arrivals"])
        .withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
    )


def pickup_forecast(
    trips: DataFrame, declared: DataFrame, start: dt.date, weeks: int = 26, recent: int = 3, prior: float = 50.0
) -> DataFrame:
    """Expected pickups per zone and hour in the week from ``start``: ``id, hour_of_week, forecast, actual``.

    Most zones have few pickups in any one hour, so their own average says
    little. The forecast spreads the weekly total of the last ``recent`` weeks
    by shares from the last ``weeks`` weeks. What the shares of a zone and of an
    hour let expect of both together counts like ``prior`` pickups that were
    seen, so the cell's own pickups decide where there are many. Trips from
    ``start`` on only give ``actual``.
    """
    day, week = dt.datetime.combine(start, dt.time()), dt.timedelta(weeks=1)

    def within(first: dt.datetime, last: dt.datetime) -> Column:
        at = F.col("pickup_datetime")
        return (at >= F.lit(first).cast("timestamp_ntz")) & (at < F.lit(last).cast("timestamp_ntz"))

    counts = (
        trips.where(F.col("pickup_datetime") < F.lit(day + week).cast("timestamp_ntz"))
        .groupBy(F.col("PULocationID").alias("id"), F.floor(hour_of_week("pickup_datetime")).cast("int").alias("hour_of_week"))
        .agg(
            F.count_if(within(day - weeks * week, day)).alias("seen"),
            F.count_if(within(day - recent * week, day)).alias("recent"),
            F.count_if(within(day, day + week)).alias("actual"),
            F.count_if(F.col("pickup_datetime") < F.lit(day).cast("timestamp_ntz")).alias("earlier"),
        )
        .persist()
    )
    total = counts.agg(F.sum("seen").alias("seen"), F.sum("recent").alias("recent")).first()
    seen, level = total["seen"] or 0, (total["recent"] or 0) / recent
    by_zone = counts.groupBy("id").agg(F.sum("seen").alias("zone_seen"))
    by_hour = counts.groupBy("hour_of_week").agg(F.sum("seen").alias("hour_seen"))
    expected = F.col("zone_seen") * F.col("hour_seen") / F.lit(float(seen or 1))
    share = F.try_divide(expected * (F.col("seen") + prior), (expected + prior) * F.lit(float(seen or 1)))
    return (
        _every_hour(declared.select("id").union(counts.where("earlier > 0").select("id")))
        .join(counts, ["id", "hour_of_week"], "left")
        .join(by_zone, "id", "left")
        .join(by_hour, "hour_of_week", "left")
        .na.fill(0)
        .select("id", "hour_of_week", (share * level).alias("forecast"), "actual")
    )
