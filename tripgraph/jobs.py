"""Named jobs over a data folder.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the project's tables
as ``<name>.parquet`` (the three raw provider tables, the landing-folder
listing ``feed_files``, the earlier ingest's ``processed_files``, ``zones`` and
``zone_vectors``). Each returns a DataFrame. Jobs that write files or tables
write them under the shared work area (``spark.checkpoint.dir``) and return what
they wrote, read back. Result files have one folder per job, ``outputs/<job>``,
which each run replaces.

Run one from the command line with ``python -m tripgraph <job> <data_dir>``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.config import CLEAN_COLUMNS, CLEAN_SCHEMA, NUM_BANDS, PROVIDERS, provider_table
from tripgraph.folders import beside, written_here
from tripgraph.functions.timeaxis import hour_of_week as hour_of_week_expr
from tripgraph.functions.timeaxis import monday_weekday as weekday_expr
from tripgraph.operators import batching, cleaning, graph, vectors
from tripgraph.operators.bands import assign_bands as assign_bands_op
from tripgraph.operators.bands import band_fit_by_count as band_fit_op
from tripgraph.operators.bands import band_summary as band_summary_op
from tripgraph.operators.bands import band_table, pickup_minute_histogram as histogram_op
from tripgraph.operators.communities import communities
from tripgraph.operators.medians import grouped_medians
from tripgraph.operators.pagerank import PageRankResult
from tripgraph.plans import demand
from tripgraph.plans import zone_ranks as zr
from tripgraph.plans.ingest import FeedIngest, RankRefresher, folder_ingest, run_with_refresh
from tripgraph.session import new_work_path, output_path
from tripgraph.sinks import csv as csv_sink
from tripgraph.sinks.tables import append_trips, create_trip_table, loads_table, read_trip_table
from tripgraph.sources import feed
from tripgraph.sources.tables import (
    read_feed_listing,
    read_processed_files,
    read_provider_tables,
    read_zone_vectors,
    read_zones,
)
from tripgraph.sources.trips import TableTripSource, file_row_counts
from tripgraph.streaming.ranks import follow_listing
from tripgraph.streaming.trips import (
    provider_stream,
    read_pair_counts,
    start_clean_stream,
    start_pair_count_stream,
)

log = logging.getLogger("tripgraph")

# Rankings whose files are written side by side; each takes a few small jobs.
OUTPUTS_AT_ONCE = 8


# ---------------------------------------------------------------- helpers


def _source(spark: SparkSession, data_dir: str) -> TableTripSource:
    return TableTripSource(read_provider_tables(spark, data_dir))


def _frames(spark: SparkSession, data_dir: str):
    return _source(spark, data_dir).all_frames()


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_frames(spark, data_dir))


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _graphs(spark: SparkSession, data_dir: str, method: str = "lloyd") -> zr.BandGraphs:
    return zr.build_band_graphs(_clean(spark, data_dir), read_zones(spark, data_dir), method)


def _zone_vector(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return vectors.named_vector(read_zone_vectors(spark, data_dir), name)


# ------------------------------------------------------------- file feed


def file_inventory(spark: SparkSession, data_dir: str, folder: str = "/data/landing/feed00000") -> DataFrame:
    """Entries directly inside one landing folder with their size in MiB; nothing filtered."""
    return feed.folder_entries(read_feed_listing(spark, data_dir), folder)


def period_scan(spark: SparkSession, data_dir: str, year: int = 2024, month: int | None = None) -> DataFrame:
    """Provider files of one year (or month) by their standard names: path, provider, month."""
    return feed.select_period(read_feed_listing(spark, data_dir), year, month).select(
        "path", "provider", "month"
    )


def file_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed entries that look like finished Parquet files."""
    return feed.name_filtered(read_feed_listing(spark, data_dir))


def file_size_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed entries of at least 1000 bytes; smaller ones are error pages."""
    return feed.size_filtered(read_feed_listing(spark, data_dir))


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet-named listed files that no earlier ingest has taken: path, size_mib."""
    return feed.unprocessed(
        read_feed_listing(spark, data_dir), read_processed_files(spark, data_dir)
    ).select("path", feed.size_mib().alias("size_mib"))


def admitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the next ingest may read: path, size_mib, modification_time."""
    return feed.admitted(read_feed_listing(spark, data_dir), read_processed_files(spark, data_dir))


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.admitted_entries(
        read_feed_listing(spark, data_dir), read_processed_files(spark, data_dir)
    ).select("path", "length")


def byte_bounded_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next ingest batch under the 1000 MiB budget: path, size_mib, cumulative_mib."""
    return batching.byte_bounded_batch(_pending(spark, data_dir))


def ingest_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pending files cut into batches: path, batch, size_mib, batch_mib."""
    return batching.batch_plan(_pending(spark, data_dir))


# --------------------------------------------------------------- raw rows


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per provider and source file, each provider read with its own schema."""
    return file_row_counts(_frames(spark, data_dir))


def schema_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw column of each provider supplies each cleaned column, from schemas only."""
    return cleaning.schema_resolution(spark, _frames(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows harmonised to the five target columns, nothing dropped."""
    return cleaning.resolve_aliases(_frames(spark, data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with the first failing column as the reason."""
    return cleaning.cleaning_rejects(_frames(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and dropped rows per provider and source file."""
    return cleaning.cleaning_report(_frames(spark, data_dir))


def hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct pickup or dropoff time on the weekly axis: ts, hour_of_week."""
    harmonised = cleaning.resolve_aliases(_frames(spark, data_dir))
    # Both times of a row come from one scan; the distinct is a partial aggregate.
    times = harmonised.select(F.explode(F.array("pickup_datetime", "dropoff_datetime")).alias("ts"))
    return (
        times.where(F.col("ts").isNotNull())
        .distinct()
        .select("ts", hour_of_week_expr("ts").alias("hour_of_week"))
    )


def monday_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct pickup date with its weekday index, Monday = 0."""
    harmonised = cleaning.resolve_aliases(_frames(spark, data_dir))
    return (
        harmonised.where(F.col("pickup_datetime").isNotNull())
        .select(F.to_date("pickup_datetime").alias("day"))
        .distinct()
        .select("day", weekday_expr("day").cast("int").alias("weekday"))
    )


# ------------------------------------------------------------ clean table


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw rows into the seven-column trip table, stored as a catalog table."""
    table = _unique("cleaned_trips")
    create_trip_table(spark, table, new_work_path(spark, "cleaned-trips"))
    frames = _frames(spark, data_dir)
    append_trips(cleaning.clean_trips(frames, keep=("source_file",)), table)
    return read_trip_table(spark, table)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, then read it back with lower-case column names."""
    table = _unique("cleaned_trips")
    create_trip_table(spark, table, new_work_path(spark, "cleaned-trips"))
    append_trips(cleaning.clean_trips(_frames(spark, data_dir), keep=("source_file",)), table)
    return read_trip_table(spark, table).select(*[F.col(c.lower()).alias(c) for c in CLEAN_COLUMNS])


def pickup_minute_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup minute of the week."""
    return histogram_op(_clean(spark, data_dir))


def od_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per ordered (pickup, dropoff) zone pair over the whole history."""
    return graph.od_edge_counts(_clean(spark, data_dir), []).withColumnRenamed("weight", "trips")


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-history zone graph made undirected: arcs both ways per pair."""
    return graph.symmetrize_edges(graph.od_edge_counts(_clean(spark, data_dir), []), [])


def ingest_period(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 7) -> DataFrame:
    """Cleaned rows of one month's provider files, chosen by file name."""
    return _ingest_selected(spark, data_dir, year, month).drop("month")


def ingest_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Cleaned rows of one year's provider files, chosen by file name, with the file's month."""
    return _ingest_selected(spark, data_dir, year, None)


def _ingest_selected(spark: SparkSession, data_dir: str, year: int, month: int | None) -> DataFrame:
    listing = read_feed_listing(spark, data_dir)
    chosen = feed.select_period(listing, year, month).where(feed.large_enough()).select(
        "path", F.col("month").cast("int").alias("month")
    )
    frames = _source(spark, data_dir).frames_of_file_table(chosen)
    cleaned = cleaning.clean_trips(frames, keep=("provider", "source_file"))
    months = chosen.select(F.col("path").alias("source_file"), "month")
    return cleaned.join(months, "source_file").select("provider", "month", *CLEAN_COLUMNS)


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider file: cleaned trips before, inside and after the month its name gives.

    Months arrive late and clocks fail; this shows how much of each landed
    file belongs elsewhere on the calendar. Files without a standard name have
    no file month and count no trip as late or ahead.
    """
    cleaned = cleaning.clean_trips(_frames(spark, data_dir), keep=("provider", "source_file"))
    name_month = F.regexp_extract(feed.base_name("source_file"), r"_tripdata_(\d{4}-\d{2})\.parquet$", 1)
    month = F.try_to_timestamp(name_month, F.lit("yyyy-MM")).cast("date")
    pickup_month = F.trunc(F.col("pickup_datetime"), "month")
    return (
        cleaned.select("provider", "source_file", month.alias("file_month"), pickup_month.alias("m"))
        .groupBy("provider", "source_file", "file_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("m") == F.col("file_month"), 1)).alias("in_month"),
            F.count(F.when(F.col("m") < F.col("file_month"), 1)).alias("late"),
            F.count(F.when(F.col("m") > F.col("file_month"), 1)).alias("ahead"),
        )
    )


# ------------------------------------------------------------------ bands


def deterministic_bands(spark: SparkSession, data_dir: str, k: int = NUM_BANDS) -> DataFrame:
    """Seven reproducible time bands: cluster, centre, first_minute, last_minute, trips."""
    model, histogram = zr.fit_bands(_clean(spark, data_dir), "lloyd", k)
    return band_table(histogram, model)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = NUM_BANDS, seed: int = 1) -> DataFrame:
    """MLlib's seeded k-means on pickup hour of week, bands numbered by ascending centre."""
    model, histogram = zr.fit_bands(_clean(spark, data_dir), "mllib", k, seed)
    return band_table(histogram, model)


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip with its deterministic band."""
    trips = _clean(spark, data_dir)
    model, _ = zr.fit_bands(trips)
    return assign_bands_op(trips, model)


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest pickup hour of week per band."""
    model, histogram = zr.fit_bands(_clean(spark, data_dir))
    return band_summary_op(band_table(histogram, model))


def band_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the band summary CSV (replacing its folder) and read it back."""
    model, histogram = zr.fit_bands(_clean(spark, data_dir))
    path = output_path(spark, "band_summary_csv")
    csv_sink.write_band_summary(band_summary_op(band_table(histogram, model)), path)
    return csv_sink.read_band_summary(spark, path)


def distinct_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bands that hold at least one trip."""
    model, histogram = zr.fit_bands(_clean(spark, data_dir))
    return band_table(histogram, model).select("cluster")


def filter_band(spark: SparkSession, data_dir: str, cluster: int = 3) -> DataFrame:
    """The trips of one band, with their band column."""
    trips = _clean(spark, data_dir)
    model, _ = zr.fit_bands(trips)
    return assign_bands_op(trips, model).where(F.col("cluster") == F.lit(cluster))


def band_fit_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the week splits into 1 to 12 bands: the least possible cost and a split that reaches it."""
    return band_fit_op(histogram_op(_clean(spark, data_dir)))


# ------------------------------------------------------- demand and flows


def _banded(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _clean(spark, data_dir)
    return assign_bands_op(trips, zr.fit_bands(trips)[0])


def zone_demand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of zones with pickups at similar times of the week: id, pickups, zone_group."""
    return demand.zone_demand_groups(demand.pickup_shares(_banded(spark, data_dir), NUM_BANDS))


def borough_flows_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total fare and exact median fare between boroughs in each band; unknown boroughs are null."""
    flows = demand.borough_trips(_banded(spark, data_dir), read_zones(spark, data_dir))
    return grouped_medians(flows, ["cluster", "pickup_borough", "dropoff_borough"], "base_passenger_fare").toDF(
        "cluster", "pickup_borough", "dropoff_borough", "trips", "total_fare", "median_fare"
    )


def zone_communities_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that mostly exchange trips among themselves in each band: cluster, id, community."""
    trips = _banded(spark, data_dir).select(
        "cluster", F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")
    )
    return communities(trips, ["cluster"])


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles pile up or run short: arrivals, departures and their running balance per zone and hour."""
    return demand.vehicle_balance(_clean(spark, data_dir), zr.declared_zone_ids(read_zones(spark, data_dir)))


def pickup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual pickups per zone and hour in the week from 25 July 2024."""
    return demand.pickup_forecast(
        _clean(spark, data_dir), zr.declared_zone_ids(read_zones(spark, data_dir)), dt.date(2024, 7, 25)
    )


# ------------------------------------------------------------------ graphs


def vertex_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared zone ids every band graph contains."""
    return zr.declared_zone_ids(read_zones(spark, data_dir))


def od_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ordered zone pair within each band: cluster, src, dst, weight."""
    return _graphs(spark, data_dir).edges


def unweighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's simple directed zone graph."""
    return graph.unweighted_edges(_graphs(spark, data_dir).edges)


def vertex_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's vertices: declared zones plus every zone its trips touch."""
    return _graphs(spark, data_dir).vertices


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band, the share of a zone's departing trips that go to each destination."""
    return graph.transition_probabilities(_graphs(spark, data_dir).edges, ["cluster"], "weight")


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band, zones with no departing trip (a self-loop counts as departing)."""
    g = _graphs(spark, data_dir)
    return graph.dangling_vertices(g.vertices, g.edges, ["cluster"])


def uniform_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band, the vertex count N and the uniform value 1/N."""
    return graph.uniform_vector(_graphs(spark, data_dir).vertices, ["cluster"])


def missing_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band and named zone vector, the band's vertices that lack a value."""
    g = _graphs(spark, data_dir)
    return vectors.missing_by_vector(g.vertices, read_zone_vectors(spark, data_dir), ["cluster"])


def band_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: trips, vertices, edges, self-loops and dangling zones."""
    return zr.band_graph_summary(_graphs(spark, data_dir))


def vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which named zone vectors can serve as start, teleport or dangling vector."""
    vertices, _ = zr.whole_history_graph(_clean(spark, data_dir), read_zones(spark, data_dir))
    return vectors.validate_vectors(vertices, read_zone_vectors(spark, data_dir))


# ---------------------------------------------------------------- ranking


def _whole(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    result = zr.whole_history_pagerank(_clean(spark, data_dir), read_zones(spark, data_dir), **options)
    return result.ranks


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history zone ranks with the default settings."""
    return _whole(spark, data_dir)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one PageRank update from the uniform start on the whole-history graph."""
    return _whole(spark, data_dir, max_iter=1, on_failure="report")


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history ranks with edges weighted by trip counts."""
    return _whole(spark, data_dir, weight_col="weight")


def pagerank_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history ranks on the undirected zone graph."""
    return _whole(spark, data_dir, directed=False)


def pagerank_personalized(spark: SparkSession, data_dir: str, vector: str = "residents") -> DataFrame:
    """Whole-history ranks whose random jumps follow a named zone vector."""
    return _whole(spark, data_dir, personalization=_zone_vector(spark, data_dir, vector))


def pagerank_dangling(spark: SparkSession, data_dir: str, vector: str = "airport_focus") -> DataFrame:
    """Whole-history ranks where dead-end zones pass their rank along a named vector."""
    return _whole(spark, data_dir, dangling=_zone_vector(spark, data_dir, vector))


def pagerank_warm_start(spark: SparkSession, data_dir: str, vector: str = "prior_ranks") -> DataFrame:
    """Whole-history ranks started from a previous rank vector."""
    return _whole(spark, data_dir, start=_zone_vector(spark, data_dir, vector))


def pagerank_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent ranking per pickup weekday: weekday, id, rank."""
    return zr.pagerank_by_weekday(_clean(spark, data_dir), read_zones(spark, data_dir)).ranks


def _band_ranks(spark: SparkSession, data_dir: str, job: str, **options):
    graphs = _graphs(spark, data_dir)
    output = output_path(spark, job)
    result = zr.rank_band_graphs(graphs, **options)
    zr.write_outputs(graphs, result, output)
    return graphs, result, output


def zone_ranks_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: zone ranks per time band, with band summary and rank files written."""
    return _band_ranks(spark, data_dir, "zone_ranks_by_band")[1].ranks


def weighted_zone_ranks_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ranks per band with edges weighted by trip counts."""
    return _band_ranks(spark, data_dir, "weighted_zone_ranks_by_band", weighted=True)[1].ranks


def undirected_zone_ranks_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ranks per band on undirected band graphs."""
    return _band_ranks(spark, data_dir, "undirected_zone_ranks_by_band", directed=False)[1].ranks


def personalized_zone_ranks_by_band(
    spark: SparkSession, data_dir: str, vector: str = "residents"
) -> DataFrame:
    """Zone ranks per band with random jumps following a named zone vector."""
    teleport = _zone_vector(spark, data_dir, vector)
    return _band_ranks(spark, data_dir, "personalized_zone_ranks_by_band", personalization=teleport)[1].ranks


def seeded_kmeans_zone_ranks_by_band(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Bands from MLlib's seeded randomised k-means, then unweighted ranks per band."""
    graphs = zr.build_band_graphs(
        _clean(spark, data_dir), read_zones(spark, data_dir), "mllib", NUM_BANDS, seed
    )
    return zr.rank_band_graphs(graphs).ranks


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: the step at which the flagship ranking stopped and its last L1 change."""
    result = zr.rank_band_graphs(_graphs(spark, data_dir), on_failure="report")
    failed = result.convergence.where(~F.col("converged"))
    if failed.limit(1).count():
        log.error("pagerank: some bands did not converge within the step limit")
    return result.convergence


def pagerank_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's stationary ranks to within 1e-5 in L1, however many steps it takes."""
    graphs = _graphs(spark, data_dir)
    # Stopping at an L1 change below 1e-7 bounds the distance to the fixed
    # point by alpha / (1 - alpha) * 1e-7, which is below 1e-6.
    result = zr.rank_band_graphs(graphs, abs_tol=1e-7, max_iter=1000)
    totals = result.ranks.groupBy("cluster").agg(F.sum("rank").alias("_t"))
    return result.ranks.join(totals, "cluster").select(
        "cluster", "id", (F.col("rank") / F.col("_t")).alias("rank")
    )


def top_zones_by_band(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten highest-ranked zones of each band."""
    return zr.top_zones(_band_ranks(spark, data_dir, "top_zones_by_band")[1].ranks, n)


def top_zone_names_by_band(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten highest-ranked zones of each band with borough and zone name.

    Names are trimmed of trailing blanks; undeclared zones have no name.
    """
    zones = read_zones(spark, data_dir).select(
        F.col("zone_id").cast("long").alias("id"),
        F.trim("borough").alias("borough"),
        F.trim("zone_name").alias("zone_name"),
    )
    top = zr.top_zones(_band_ranks(spark, data_dir, "top_zone_names_by_band")[1].ranks, n)
    return top.join(zones, "id", "left").select("cluster", "position", "id", "borough", "zone_name", "rank")


def ranks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one Key,Value CSV per band (replacing the folder) and read them back."""
    output = _band_ranks(spark, data_dir, "ranks_csv")[2]
    return csv_sink.read_ranks(spark, f"{output}/ranks")


# ----------------------------------------------------------------- ingest


def _feed_ingest(spark: SparkSession, data_dir: str, label: str) -> FeedIngest:
    return FeedIngest(
        spark=spark,
        source=_source(spark, data_dir),
        trip_table=_unique(f"{label}_trips"),
        processed_table=_unique(f"{label}_processed"),
        location=new_work_path(spark, label),
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next batch to an empty trip table, then replay it: each row stays once."""
    ingest = _feed_ingest(spark, data_dir, "append")
    ingest.setup(read_processed_files(spark, data_dir))
    batch = batching.byte_bounded_batch(_pending(spark, data_dir))
    paths = [r["path"] for r in batch.select("path").collect()]
    ingest.ingest_files(paths)
    ingest.ingest_files(paths)
    return ingest.trips()


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every new landed file in byte-bounded batches; returns the rows appended."""
    ingest = _feed_ingest(spark, data_dir, "ingest")
    ingest.setup(read_processed_files(spark, data_dir))
    ingest.drain(lambda: read_feed_listing(spark, data_dir))
    return ingest.trips()


def processed_set_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed-file set an ingest leaves behind, the state a restart resumes from."""
    ingest = _feed_ingest(spark, data_dir, "ingest")
    ingest.setup(read_processed_files(spark, data_dir))
    ingest.drain(lambda: read_feed_listing(spark, data_dir))
    return ingest.processed()


def feed_to_zone_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """From an empty state: ingest every admissible listed file, then rank zones per band."""
    ingest = _feed_ingest(spark, data_dir, "feed")
    ingest.setup()
    ingest.drain(lambda: read_feed_listing(spark, data_dir))
    graphs, result = zr.zone_ranks_by_band(
        ingest.trips(), read_zones(spark, data_dir), output_dir=output_path(spark, "feed_to_zone_ranks")
    )
    return result.ranks


class _Publisher:
    """Ranks all trips it is given; the functions it returns put the outputs in place of the former ones."""

    def __init__(self, zones: DataFrame, output_dir: str):
        self.zones = zones
        self.output_dir = output_dir

    def __call__(self, trips: DataFrame) -> Callable[[], None]:
        graphs, result = zr.zone_ranks_by_band(trips, self.zones)

        def publish() -> None:
            zr.write_outputs(graphs, result, self.output_dir)
            graphs.release()

        return publish

    def together(self, trips: DataFrame, rankings: int) -> list[Callable[[], None]]:
        """The same for several states of the trip table, whose outputs are written side by side."""

        def written(ranked: tuple[zr.BandGraphs, PageRankResult]) -> Callable[[], None]:
            folder = beside(self.output_dir)
            written_here(folder)
            zr.write_outputs(*ranked, folder)
            return partial(zr.replace_outputs, trips.sparkSession, folder, self.output_dir)

        with ThreadPoolExecutor(OUTPUTS_AT_ONCE) as pool:
            return list(pool.map(written, zr.zone_ranks_over_time(trips, self.zones, rankings)))


def _published(spark: SparkSession, output_dir: str) -> DataFrame:
    return csv_sink.read_ranks(spark, f"{output_dir}/ranks").toDF("cluster", "id", "rank")


def _earlier_state(spark: SparkSession, data_dir: str, label: str) -> FeedIngest:
    """An ingest whose table holds the listed files named in ``processed_files``, all of them ranked."""
    listing, earlier = read_feed_listing(spark, data_dir), read_processed_files(spark, data_dir)
    ingest = _feed_ingest(spark, data_dir, label)
    ingest.setup(earlier)
    ingest.backfill(listing.join(earlier.select("path"), "path", "left_semi"))
    ingest.mark_ranked()
    return ingest


def refresh_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files into a table that holds the earlier-processed files, then rerank.

    The earlier state is rebuilt by backfilling the listed files named in
    ``processed_files``. Bands and ranks are recomputed over the whole table
    after every ten appended batches and once the feed is drained; the newest
    ranks are returned, none if there was no new batch.
    """
    ingest = _earlier_state(spark, data_dir, "refresh")
    output = f"{ingest.location}/zone-ranks"
    run_with_refresh(
        ingest, lambda: read_feed_listing(spark, data_dir), _Publisher(read_zones(spark, data_dir), output)
    )
    return _published(spark, output)


def zone_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What newly landed files do to the ranking: each zone's rank per band before and after their ingest.

    The trips before are the table as of its last load before the ingest. Each
    side has bands of its own, paired by number. The two rankings run side by
    side, as each is a chain of small jobs.
    """
    ingest = _earlier_state(spark, data_dir, "changes")
    before = ingest.last_load()
    ingest.drain(lambda: read_feed_listing(spark, data_dir))
    zones = read_zones(spark, data_dir)

    def ranks(trips: DataFrame, name: str) -> DataFrame:
        return zr.zone_ranks_by_band(trips, zones)[1].ranks.withColumnRenamed("rank", name)

    if ingest.last_load() == before:
        return ranks(ingest.trips(), "rank_before").withColumn("rank_after", F.col("rank_before"))
    with ThreadPoolExecutor(2) as pool:
        old, new = pool.map(ranks, (ingest.trips(as_of=before), ingest.trips()), ("rank_before", "rank_after"))
    return old.join(new, ["cluster", "id"], "full")


def continuous_zone_ranks(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Follow the listing as a stream of arriving files from an empty state; returns the ranks published last.

    With the ``state_dir`` of an earlier call it goes on where that one stopped.
    """
    state = state_dir or new_work_path(spark, "continuous")
    name = f"continuous_{zlib.crc32(state.encode()):08x}"
    ingest = FeedIngest(spark, _source(spark, data_dir), f"{name}_trips", f"{name}_processed", location=state)
    ingest.setup()
    refresher = RankRefresher(ingest, _Publisher(read_zones(spark, data_dir), f"{state}/zone-ranks"))
    # A stream takes a plain path for a folder; a pattern may name a single file too.
    schema = read_feed_listing(spark, data_dir).schema
    listing = spark.readStream.schema(schema).parquet(f"{data_dir}/feed_files.parque[t]")
    follow_listing(listing, refresher, f"{state}/checkpoint")
    return _published(spark, f"{state}/zone-ranks")


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trip table empty, fill it, and create it again as a restart does: its columns and row counts.

    Columns: ``position, column_name, data_type, rows_created, rows_kept``.
    """
    table, folder = _unique("created_trips"), new_work_path(spark, "created-trips")
    create_trip_table(spark, table, folder)
    created = spark.table(table).count() + spark.table(loads_table(table)).count()
    append_trips(cleaning.clean_trips(_frames(spark, data_dir), keep=("source_file",)), table)
    create_trip_table(spark, table, folder)
    kept = read_trip_table(spark, table).count()
    fields = enumerate(spark.table(table).schema.fields, start=1)
    return spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), created, kept) for i, f in fields],
        "position int, column_name string, data_type string, rows_created bigint, rows_kept bigint",
    )


def follow_folder(
    spark: SparkSession, data_dir: str, landing_dir: str, state_dir: str, keep_running: bool = False
) -> DataFrame:
    """Ingest the Parquet files below a landing folder and rank the zones over all trips so far.

    ``state_dir`` keeps trips, loads and outputs; a later call with the same
    folder resumes there, takes only new files and makes up for a ranking that
    was due. ``keep_running`` polls the folder for ever, reranking after ten
    batches or a minute without new files. Returns the ranks over the whole
    table; ``data_dir`` holds the zones.
    """
    ingest = folder_ingest(spark, state_dir)
    output = f"{ingest.location}/zone-ranks"
    run_with_refresh(
        ingest,
        lambda: feed.list_folder(spark, landing_dir, recursive=True),
        _Publisher(read_zones(spark, data_dir), output),
        stop_when_idle=not keep_running,
    )
    return _published(spark, output)


# --------------------------------------------------------------- streaming


def _provider_streams(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    tables = read_provider_tables(spark, data_dir)
    # A stream takes a plain path for a folder. A pattern may name a single file too,
    # and a table is either.
    return [
        (
            p,
            provider_stream(
                spark, f"{data_dir}/{provider_table(p)}.parque[t]", tables[p].schema, max_files_per_trigger
            ),
        )
        for p in PROVIDERS
    ]


def streaming_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the provider tables as streams into a table; returns the table once drained."""
    table = _unique("streamed_trips")
    work = new_work_path(spark, "stream-clean")
    spark.sql(
        f"CREATE TABLE {table} ({', '.join(f'`{c}` {t}' for c, t in _clean_ddl())}) "
        f"USING parquet LOCATION '{work}/table'"
    )
    query = start_clean_stream(_provider_streams(spark, data_dir), table, f"{work}/checkpoint")
    query.awaitTermination()
    return spark.table(table).select(*CLEAN_COLUMNS)


def streaming_od_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trip counts per zone pair, kept in checkpointed streaming state."""
    work = new_work_path(spark, "stream-pairs")
    query = start_pair_count_stream(
        _provider_streams(spark, data_dir), f"{work}/counts", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return read_pair_counts(spark, f"{work}/counts")


def _clean_ddl():
    return [(f.name, f.dataType.simpleString()) for f in CLEAN_SCHEMA.fields]
