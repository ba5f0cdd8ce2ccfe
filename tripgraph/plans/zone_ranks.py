"""Zone ranking per time band: the analysis half of the system.

Cleaned trips -> pickup-minute histogram -> band centres -> edge counts per
band -> per-band vertex sets -> one grouped PageRank over all bands at once.

The trip table is scanned twice, each time reading only the columns it
needs: once for the histogram (pickup time only) and once for the band edge
counts (two zone ids and the pickup hour). Everything after that works on
aggregates whose size is bounded by bands x zones^2, not by trips.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.config import MINUTES_PER_WEEK, NUM_BANDS
from tripgraph.folders import file_system, put_in_place, remove_own
from tripgraph.functions.timeaxis import minute_of_week, monday_weekday
from tripgraph.operators.bands import (
    BandModel,
    assign_bands,
    band_summary,
    band_table,
    fit_deterministic_bands,
    fit_mllib_bands,
    minute_hours,
    nearest,
    pickup_minute_histogram,
)
from tripgraph.operators.graph import (
    dangling_vertices,
    od_edge_counts,
    symmetrize_edges,
    vertex_union,
)
from tripgraph.operators.pagerank import PageRankResult, pagerank
from tripgraph.session import stored
from tripgraph.sinks.csv import write_band_summary, write_ranks

BAND = "cluster"
STATE = "state"

# Band fits that run side by side; each waits for one small job.
FITS_AT_ONCE = 8


@dataclass
class BandGraphs:
    """Everything the band ranking needs, computed once."""

    model: BandModel
    histogram: DataFrame  # minute_of_week, trips
    bands: DataFrame  # cluster, centre, first_minute, last_minute, trips
    edges: DataFrame  # cluster, src, dst, weight
    vertices: DataFrame  # cluster, id

    def release(self) -> None:
        """Free what is kept in memory, once nothing more is computed from it."""
        self.histogram.unpersist()


def declared_zone_ids(zones: DataFrame) -> DataFrame:
    """Declared zone ids, each once, as ``id bigint``."""
    return zones.select(F.col("zone_id").cast("long").alias("id")).where(F.col("id").isNotNull()).distinct()


def fit_bands(
    trips: DataFrame, method: str = "lloyd", k: int = NUM_BANDS, seed: int = 1
) -> tuple[BandModel, DataFrame]:
    """Fit band centres from the trips' pickup-minute histogram."""
    # At most 10,080 rows; kept in memory for the fit and the band table.
    histogram = pickup_minute_histogram(trips).persist()
    if method == "lloyd":
        model = fit_deterministic_bands(histogram, k)
    elif method == "mllib":
        model = fit_mllib_bands(histogram, k, seed)
    else:
        raise ValueError(f"unknown band method {method!r}; use 'lloyd' or 'mllib'")
    return model, histogram


def build_band_graphs(
    trips: DataFrame, zones: DataFrame, method: str = "lloyd", k: int = NUM_BANDS, seed: int = 1
) -> BandGraphs:
    model, histogram = fit_bands(trips, method, k, seed)
    banded = assign_bands(trips.select("PULocationID", "DOLocationID", "pickup_hour_of_week"), model)
    # At most bands x zones^2 rows, reused by ranking and the graph reports. Read back they
    # make few partitions; kept in memory they would keep all those of the shuffle.
    edges = stored(od_edge_counts(banded, [BAND]), "band-edges")
    keys = [(j,) for j in model.nonempty_bands()]
    vertices = vertex_union(declared_zone_ids(zones), edges, [BAND], keys)
    return BandGraphs(
        model=model,
        histogram=histogram,
        bands=band_table(histogram, model),
        edges=edges,
        vertices=vertices,
    )


def rank_band_graphs(
    graphs: BandGraphs,
    *,
    weighted: bool = False,
    directed: bool = True,
    personalization: DataFrame | None = None,
    dangling: DataFrame | None = None,
    start: DataFrame | None = None,
    **options,
) -> PageRankResult:
    """One PageRank per band, all bands in one loop, each with its own N and stop step."""
    return pagerank(
        graphs.vertices,
        graphs.edges,
        [BAND],
        weight_col="weight" if weighted else None,
        directed=directed,
        personalization=personalization,
        dangling=dangling,
        start=start,
        **options,
    )


def write_outputs(graphs: BandGraphs, result: PageRankResult, output_dir: str) -> None:
    """Band summary CSV and one rank CSV per band, each in place of the whole former output."""
    write_band_summary(band_summary(graphs.bands), f"{output_dir}/band_summary")
    write_ranks(result.ranks, f"{output_dir}/ranks")


def replace_outputs(spark: SparkSession, written: str, output_dir: str) -> None:
    """Put outputs that :func:`write_outputs` wrote to the folder ``written`` in place of those in ``output_dir``."""
    fs, target = file_system(spark, output_dir)
    fs.mkdirs(target)
    for name in ("band_summary", "ranks"):
        put_in_place(spark, f"{written}/{name}", f"{output_dir}/{name}")
    remove_own(spark, written)


def zone_ranks_by_band(
    trips: DataFrame,
    zones: DataFrame,
    *,
    method: str = "lloyd",
    k: int = NUM_BANDS,
    seed: int = 1,
    output_dir: str | None = None,
    **rank_options,
) -> tuple[BandGraphs, PageRankResult]:
    """Split the week into bands and rank every zone of each band's trip graph."""
    graphs = build_band_graphs(trips, zones, method, k, seed)
    result = rank_band_graphs(graphs, **rank_options)
    if output_dir is not None:
        write_outputs(graphs, result, output_dir)
    return graphs, result


def zone_ranks_over_time(
    trips: DataFrame, zones: DataFrame, states: int
) -> list[tuple[BandGraphs, PageRankResult]]:
    """:func:`zone_ranks_by_band` for several states of a growing trip table at once.

    ``trips`` has each trip once, with the ``first`` and ``last`` of the states 0
    to ``states - 1`` that hold it. The table is read twice for all states
    together, and their graphs are ranked in one loop. The edges of these
    graphs carry no trip counts.
    """
    minute = minute_of_week("pickup_datetime").alias("minute_of_week")
    counts = trips.groupBy(minute, "first", "last").agg(F.count(F.lit(1)).alias("trips"))
    histograms = stored(
        counts.select("minute_of_week", "trips", F.explode(F.sequence("first", "last")).alias(STATE))
        .groupBy(STATE, "minute_of_week")
        .agg(F.sum("trips").alias("trips")),
        "pickup-minutes",
    )
    of_state = [histograms.where(F.col(STATE) == i).select("minute_of_week", "trips") for i in range(states)]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = list(pool.map(fit_deterministic_bands, of_state))

    edges = stored(_edges_over_time(trips, models), "band-edges")
    keys = [(i, j) for i, model in enumerate(models) for j in model.nonempty_bands()]
    vertices = vertex_union(declared_zone_ids(zones), edges, [STATE, BAND], keys)
    ranked = pagerank(vertices, edges, [STATE, BAND])

    def only(df: DataFrame, i: int) -> DataFrame:
        return df.where(F.col(STATE) == i).drop(STATE)

    return [
        (
            BandGraphs(model, of_state[i], band_table(of_state[i], model), only(edges, i), only(vertices, i)),
            PageRankResult(only(ranked.ranks, i), only(ranked.convergence, i)),
        )
        for i, model in enumerate(models)
    ]


def _edges_over_time(trips: DataFrame, models: list[BandModel]) -> DataFrame:
    """Each pair of zones with a trip, once per state and band: ``state, cluster, src, dst``.

    A minute of the week stays in one band over many states, so a trip meets few
    of these stretches, and only the earliest start per end is carried on.
    """
    minutes = np.arange(MINUTES_PER_WEEK)
    hours = minute_hours(minutes)
    bands = np.array([nearest(hours, m.centres) if m.centres else np.full(len(minutes), -1) for m in models])
    stretches = []
    for m in minutes:
        starts = [0, *(np.flatnonzero(np.diff(bands[:, m])) + 1), len(models)]
        stretches += [(int(m), int(a), int(b) - 1, int(bands[a, m])) for a, b in zip(starts, starts[1:])]
    stretch = trips.sparkSession.createDataFrame(stretches, f"minute int, since int, until int, {BAND} int")
    return (
        trips.select(
            minute_of_week("pickup_datetime").alias("minute"), "PULocationID", "DOLocationID", "first", "last"
        )
        .join(F.broadcast(stretch), "minute")
        .where("since <= last AND first <= until")
        .groupBy(
            BAND,
            F.col("PULocationID").alias("src"),
            F.col("DOLocationID").alias("dst"),
            F.least("last", "until").alias("to"),
        )
        .agg(F.min(F.greatest("first", "since")).alias("from"))
        .select(F.explode(F.sequence("from", "to")).alias(STATE), BAND, "src", "dst")
        .distinct()
    )


def band_graph_summary(graphs: BandGraphs) -> DataFrame:
    """Per band: trips, vertices, edges, self-loops and dangling zones."""
    edge_stats = graphs.edges.groupBy(BAND).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    vertex_stats = graphs.vertices.groupBy(BAND).agg(F.count(F.lit(1)).alias("vertices"))
    dangling = (
        dangling_vertices(graphs.vertices, graphs.edges, [BAND])
        .groupBy(BAND)
        .agg(F.count(F.lit(1)).alias("dangling"))
    )
    return (
        graphs.bands.select(BAND, "trips")
        .join(vertex_stats, BAND)
        .join(edge_stats, BAND, "left")
        .join(dangling, BAND, "left")
        .select(
            F.col(BAND).cast("int").alias(BAND),
            F.col("trips").cast("long").alias("trips"),
            F.col("vertices").cast("long").alias("vertices"),
            F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
            F.coalesce("self_loops", F.lit(0)).cast("long").alias("self_loops"),
            F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
        )
    )


def whole_history_graph(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The single trip graph over all history: vertices ``id`` and edges ``src, dst, weight``."""
    edges = od_edge_counts(trips, []).persist()
    vertices = vertex_union(declared_zone_ids(zones), edges, [])
    return vertices, edges


def whole_history_pagerank(trips: DataFrame, zones: DataFrame, **options) -> PageRankResult:
    vertices, edges = whole_history_graph(trips, zones)
    try:
        return pagerank(vertices, edges, [], **options)
    finally:
        edges.unpersist()


def pagerank_by_weekday(trips: DataFrame, zones: DataFrame, **options) -> PageRankResult:
    """An independent PageRank per pickup weekday (0 Monday to 6 Sunday)."""
    daily = trips.select(
        monday_weekday("pickup_datetime").cast("int").alias("weekday"), "PULocationID", "DOLocationID"
    )
    edges = od_edge_counts(daily, ["weekday"]).persist()
    vertices = vertex_union(declared_zone_ids(zones), edges, ["weekday"])
    try:
        return pagerank(vertices, edges, ["weekday"], **options)
    finally:
        edges.unpersist()


def top_zones(ranks: DataFrame, n: int = 10, group_col: str = BAND) -> DataFrame:
    """The ``n`` highest-ranked zones per band: rank descending, then smaller id."""
    from pyspark.sql import Window

    order = Window.partitionBy(group_col).orderBy(F.col("rank").desc(), F.col("id").asc())
    return (
        ranks.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= n)
        .select(group_col, F.col("position").cast("int"), "id", "rank")
    )


__all__ = [
    "BandGraphs",
    "band_graph_summary",
    "build_band_graphs",
    "declared_zone_ids",
    "fit_bands",
    "pagerank_by_weekday",
    "rank_band_graphs",
    "symmetrize_edges",
    "top_zones",
    "whole_history_graph",
    "whole_history_pagerank",
    "write_outputs",
    "zone_ranks_by_band",
    "zone_ranks_over_time",
]
