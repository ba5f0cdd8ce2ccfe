"""Grouped PageRank as a distributed power iteration.

Many independent graphs (one per group key, for example per time band) are
ranked in one loop. With N vertices in a group, damping ``alpha``, teleport
distribution ``p``, dangling distribution ``d`` and dangling vertex set ``D``::

    P(u,v) = w(u,v) / sum_t w(u,t)
    x'(v)  = alpha * sum_u x(u) P(u,v) + alpha * d(v) * sum_{u in D} x(u) + (1 - alpha) * p(v)

A group stops at the first step whose L1 change ``sum_v |x'(v) - x(v)|`` is
below ``N * tol`` and returns that ``x'``; it is then frozen while the other
groups continue. Ranks sum to 1 in every group.

Execution plan
--------------
* The transition table is hash-partitioned by (graph, src) and the rank state
  by (graph, id) into the same number of partitions, then checkpointed. A
  step joins the two partition by partition (no shuffle), sums
  contributions per destination (one shuffle of at most one row per
  destination per task) and joins the sums back to the co-partitioned state.
* The loop runs in a session of its own, whose settings suit it; tables pass
  between the two sessions through the shared work folder.
* The per-graph L1 change and dangling mass ride along as observed metrics
  of the step's checkpoint job, so a step is one Spark job; only a few
  numbers per still-active graph reach the Spark driver.
* Every step's state is checkpointed reliably: the lineage stays one step
  long and survives the loss of executors.
* The partition count follows the number of vertex and edge rows, so small
  graphs do not pay for thousands of empty tasks and large graphs spread out.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.config import PAGERANK_ALPHA, PAGERANK_MAX_ITER, PAGERANK_TOL
from tripgraph.operators.graph import symmetrize_edges
from tripgraph.session import cut_lineage, stored

GID = "_gid"
VERTICES_PER_PARTITION = 20_000
EDGES_PER_PARTITION = 100_000
NAMED_VERTICES = 20  # missing vertices that an error message names
MAX_OBSERVED_GRAPHS = 64  # above this, per-graph figures come from a grouped collect


class PageRankConvergenceError(RuntimeError):
    """Some group did not meet its stop rule within ``max_iter`` steps."""

    def __init__(self, message: str, convergence: DataFrame):
        super().__init__(message)
        self.convergence = convergence


class VectorError(ValueError):
    """A start, teleport or dangling vector is unusable for some group.

    The message names the first missing vertices; ``missing`` holds all of
    them as ``(group..., id)``, or is None if no vertex lacks a value.
    """

    def __init__(self, message: str, missing: DataFrame | None = None):
        super().__init__(message)
        self.missing = missing


@dataclass
class PageRankResult:
    ranks: DataFrame  # group..., id, rank
    convergence: DataFrame  # group..., steps, l1_change, converged


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    alpha: float = PAGERANK_ALPHA,
    tol: float = PAGERANK_TOL,
    max_iter: int = PAGERANK_MAX_ITER,
    weight_col: str | None = None,
    personalization: DataFrame | None = None,
    start: DataFrame | None = None,
    dangling: DataFrame | None = None,
    directed: bool = True,
    abs_tol: float | None = None,
    on_failure: str = "raise",
) -> PageRankResult:
    """Rank every vertex of every group.

    Parameters
    ----------
    vertices, edges
        ``(group..., id)`` and ``(group..., src, dst[, weight_col])``. Edge
        endpoints missing from ``vertices`` are added as vertices.
    weight_col
        ``None`` ranks the simple graph: each distinct (src, dst) weighs 1.
        Otherwise weights of repeated pairs add up and a null weight counts 1.
    personalization, dangling
        ``(group..., id, value)`` or ``(id, value)`` (then used for every
        group). Values are restricted to the group's vertices and scaled to
        sum 1; every vertex needs a value, values must not be negative and
        the sum must be positive. ``dangling`` defaults to the teleport vector.
    start
        Start vector with the same shape; vertices without a value start at 0.
    directed
        ``False`` ranks the undirected graph: arcs both ways for each pair.
    abs_tol
        Stop when the L1 change is below this absolute value instead of
        ``N * tol``.
    on_failure
        ``"raise"`` raises :class:`PageRankConvergenceError` when a group does
        not stop within ``max_iter`` steps; ``"report"`` returns such a group's
        last iterate instead and marks it ``converged = false``.
    """
    group_cols = list(group_cols)
    spark = vertices.sparkSession

    e = edges.select(*group_cols, "src", "dst", *([weight_col] if weight_col else []))
    if not directed:
        e = _undirected(e, group_cols, weight_col)
    if weight_col is None:
        e = e.select(*group_cols, "src", "dst").distinct().withColumn("w", F.lit(1.0))
    else:
        e = e.groupBy(*group_cols, "src", "dst").agg(
            F.sum(F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0))).alias("w")
        )
    v = (
        vertices.select(*group_cols, F.col("id").cast("long").alias("id"))
        .unionByName(e.select(*group_cols, F.col("src").cast("long").alias("id")))
        .unionByName(e.select(*group_cols, F.col("dst").cast("long").alias("id")))
        .distinct()
    )

    # One job lists the graphs with their vertex and edge counts: one row per graph.
    counted = (
        v.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("m"))
        .unionByName(
            e.groupBy(*group_cols).agg(F.lit(0).cast("long").alias("n"), F.count(F.lit(1)).alias("m"))
        )
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    )
    sizes = [r for r in counted.collect() if r["n"] > 0]
    if not sizes:
        return _empty_result(v, group_cols)
    keys = [tuple(r[c] for c in group_cols) for r in sizes]
    n_of = {i: int(r["n"]) for i, r in enumerate(sizes)}
    names = {i: dict(zip(group_cols, k)) for i, k in enumerate(keys)}
    key_schema = T.StructType(
        [v.schema[c] for c in group_cols]
        + [T.StructField(GID, T.IntegerType(), False), T.StructField("n", T.LongType(), False)]
    )
    gmap = F.broadcast(
        spark.createDataFrame([(*k, i, n_of[i]) for i, k in enumerate(keys)], key_schema)
    )
    parts = _partitions(sum(n_of.values()), sum(int(r["m"]) for r in sizes))

    vg = _with_gid(v, gmap, group_cols, n_of).select(GID, "id", "n")
    eg = _with_gid(e, gmap, group_cols, n_of).select(
        GID, F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"), "w"
    )
    totals = eg.groupBy(GID, "src").agg(F.sum("w").alias("out_w"))
    sources = totals.where(F.col("out_w") > 0).select(GID, F.col("src").alias("id"), F.lit(True).alias("has_out"))
    base = vg.join(sources, [GID, "id"], "left").select(
        GID, "id", "n", F.col("has_out").isNull().alias("is_dangling")
    )
    uniform = F.lit(1.0) / F.col("n")

    if personalization is None:
        base = base.withColumn("p", uniform)
    else:
        p = _scaled_required(base, personalization, group_cols, gmap, names, "personalization")
        base = base.join(p.withColumnRenamed("value", "p"), [GID, "id"])
    if dangling is None:
        base = base.withColumn("d", F.col("p"))
    else:
        d = _scaled_required(base, dangling, group_cols, gmap, names, "dangling")
        base = base.join(d.withColumnRenamed("value", "d"), [GID, "id"])
    base = base.select(GID, "id", "n", "is_dangling", "p", "d")
    if start is None:
        base = base.withColumn("x", uniform)
    else:
        base = base.join(_scaled_start(base, start, group_cols, gmap, names), [GID, "id"])
    state_cols = [GID, "id", "n", "is_dangling", "p", "d"]

    active = list(range(len(keys)))
    finished: list[DataFrame] = []
    report: list[tuple[int, int, float, bool]] = []
    last_err: dict[int, float] = {}

    inner = _co_partitioned_session(spark, parts)
    shares = (
        eg.join(totals, [GID, "src"])
        .where(F.col("out_w") > 0)
        .select(GID, "src", "dst", (F.col("w") / F.col("out_w")).alias("prob"))
    )
    # The transition table and the start state are independent: materialise
    # them as two concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        trans_job = pool.submit(stored, shares, "transitions", inner)
        state_job = pool.submit(_kept_with_figures, base, active, None, lambda df: stored(df, "start", inner))
        trans = cut_lineage(trans_job.result().repartition(parts, GID, "src"))
        state, figures = state_job.result()
    state = state.repartition(parts, GID, "id")
    mass = {g: f[0] for g, f in figures.items()}

    new = state
    for step in range(1, max_iter + 1):
        contrib = (
            state.select(GID, F.col("id").alias("src"), "x")
            .join(trans, [GID, "src"])
            .groupBy(GID, "dst")
            .agg(F.sum(F.col("x") * F.col("prob")).alias("c"))
            .withColumnRenamed("dst", "id")
        )
        masses = inner.createDataFrame(
            [(g, float(mass.get(g, 0.0))) for g in active], f"{GID} int, dm double"
        )
        stepped = (
            state.join(contrib, [GID, "id"], "left")
            .join(F.broadcast(masses), GID)
            .select(
                *state_cols,
                F.col("x").alias("x_old"),
                (
                    F.lit(alpha) * F.coalesce(F.col("c"), F.lit(0.0))
                    + F.lit(alpha) * F.col("dm") * F.col("d")
                    + F.lit(1.0 - alpha) * F.col("p")
                ).alias("x"),
            )
        )
        new, figures = _kept_with_figures(stepped, active, "x_old", cut_lineage)
        done = []
        for g, (dm, err) in figures.items():
            mass[g] = dm
            last_err[g] = err
            limit = abs_tol if abs_tol is not None else n_of[g] * tol
            if err < limit:
                done.append(g)
                report.append((g, step, err, True))
        if done:
            finished.append(new.where(F.col(GID).isin(done)).select(GID, "id", F.col("x").alias("rank")))
        active = [g for g in active if g not in set(done)]
        if not active:
            break
        state = new.where(F.col(GID).isin(active)).select(*state_cols, "x")
    else:
        for g in active:
            report.append((g, max_iter, last_err.get(g, float("nan")), False))
        if on_failure == "report" and max_iter > 0:
            finished.append(
                new.where(F.col(GID).isin(active)).select(GID, "id", F.col("x").alias("rank"))
            )

    conv = spark.createDataFrame(
        report, f"{GID} int, steps int, l1_change double, converged boolean"
    )
    convergence = conv.join(gmap, GID).select(*group_cols, "steps", "l1_change", "converged")
    if active and on_failure == "raise":
        failed = ", ".join(f"{names[g] or 'the graph'} by {last_err.get(g, float('nan')):.3g}" for g in active)
        raise PageRankConvergenceError(
            f"ranks still change by more than allowed after step {max_iter}: {failed}",
            convergence,
        )
    ranks = finished[0]
    for part in finished[1:]:
        ranks = ranks.unionByName(part)
    ranks = stored(ranks, "ranks", spark).join(gmap, GID).select(*group_cols, "id", "rank")
    return PageRankResult(ranks=ranks, convergence=convergence)


def _partitions(vertex_rows: int, edge_rows: int) -> int:
    """Enough partitions for the rank state and the transition table."""
    wanted = max(vertex_rows / VERTICES_PER_PARTITION, edge_rows / EDGES_PER_PARTITION)
    return max(1, math.ceil(wanted))


def _co_partitioned_session(spark: SparkSession, parts: int) -> SparkSession:
    """A session for the iteration: a fixed partition count and no adaptive re-planning.

    Adaptive execution hides the partitioning of checkpointed data, which
    would force a re-shuffle of the rank state and the transition table on
    every step. The caller's own session, and what else runs in it, keeps its
    settings.
    """
    inner = spark.newSession()
    inner.conf.set("spark.sql.adaptive.enabled", "false")
    inner.conf.set("spark.sql.shuffle.partitions", str(parts))
    # The co-partitioned join beats re-broadcasting the transition table on
    # every step; the explicit broadcast of per-graph figures still applies.
    inner.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return inner


_observations = 0
_observation_lock = threading.Lock()


def _kept_with_figures(
    df: DataFrame, active: list[int], old_col: str | None, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[int, tuple]]:
    """``df`` as materialised by ``keep``, and per graph (dangling mass[, L1 change from ``old_col``]).

    For a modest number of graphs the figures are observed metrics of the
    materialising job itself; otherwise one grouped aggregate is collected.
    """
    dm = F.when(F.col("is_dangling"), F.col("x")).otherwise(F.lit(0.0))
    err = F.abs(F.col("x") - F.col(old_col)) if old_col else None
    if len(active) <= MAX_OBSERVED_GRAPHS:
        global _observations
        with _observation_lock:
            _observations += 1
            name = f"pagerank_{_observations}"
        obs = Observation(name)
        metrics = []
        for g in active:
            in_g = F.col(GID) == F.lit(g)
            metrics.append(F.sum(F.when(in_g, dm).otherwise(F.lit(0.0))).alias(f"dm_{g}"))
            if err is not None:
                metrics.append(F.sum(F.when(in_g, err).otherwise(F.lit(0.0))).alias(f"err_{g}"))
        out = keep(df.observe(obs, *metrics))
        got = obs.get
        figures = {
            g: (float(got[f"dm_{g}"] or 0.0),) + ((float(got[f"err_{g}"] or 0.0),) if err is not None else ())
            for g in active
        }
        return out, figures
    out = keep(df)
    aggs = [F.sum(dm).alias("dm")] + ([F.sum(err).alias("err")] if err is not None else [])
    figures = {}
    for r in out.groupBy(GID).agg(*aggs).collect():
        figures[int(r[GID])] = (float(r["dm"]),) + ((float(r["err"]),) if err is not None else ())
    return out, figures


def _undirected(e: DataFrame, group_cols: list[str], weight_col: str | None) -> DataFrame:
    if weight_col is None:
        return symmetrize_edges(e, group_cols)
    w = F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0))
    pairs = e.groupBy(
        *group_cols, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.sum(w).alias(weight_col))
    forward = pairs.select(*group_cols, F.col("a").alias("src"), F.col("b").alias("dst"), weight_col)
    backward = pairs.where(F.col("a") != F.col("b")).select(
        *group_cols, F.col("b").alias("src"), F.col("a").alias("dst"), weight_col
    )
    return forward.unionByName(backward)


def _with_gid(
    df: DataFrame, gmap: DataFrame, group_cols: list[str], sizes: dict[int, int] | None = None
) -> DataFrame:
    """Attach the graph number (and size) by joining the short key table."""
    if not group_cols:
        # An ungrouped input is graph 0.
        out = df.withColumn(GID, F.lit(0))
        return out.withColumn("n", F.lit(sizes[0]).cast("long")) if sizes else out
    cond = [df[c].eqNullSafe(gmap[c]) for c in group_cols]
    return df.join(gmap, cond).drop(*[gmap[c] for c in group_cols])


def _vector_on_vertices(
    base: DataFrame, vector: DataFrame, group_cols: list[str], gmap: DataFrame, how: str
) -> DataFrame:
    """Vector values on each group's vertices; duplicate entries collapse to one."""
    per_group = bool(group_cols) and all(c in vector.columns for c in group_cols)
    keys = [*group_cols, "id"] if per_group else ["id"]
    vec = vector.select(*keys, F.col("value").cast("double").alias("value")).groupBy(*keys).agg(
        F.max("value").alias("value")
    )
    if per_group:
        vec = _with_gid(vec, gmap, group_cols).select(GID, "id", "value")
        return base.select(GID, "id").join(vec, [GID, "id"], how)
    return base.select(GID, "id").join(vec, "id", how)


def _check_vector(
    checked: DataFrame, group_cols: list[str], gmap: DataFrame, names: dict[int, dict], kind: str, require_all: bool
) -> None:
    stats = (
        checked.groupBy(GID)
        .agg(
            F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
            F.count(F.when(F.col("value") < 0, 1)).alias("negative"),
            F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("total"),
        )
        .collect()
    )
    problems = []
    unvalued = None
    lacking = sum(r["missing"] for r in stats) if require_all else 0
    if lacking:
        unvalued = checked.where(F.col("value").isNull()).select(GID, "id")
        listed = ", ".join(
            f"{r['id']} in {names[int(r[GID])]}" if names[int(r[GID])] else str(r["id"])
            for r in unvalued.orderBy(GID, "id").limit(NAMED_VERTICES).collect()
        )
        more = ", ..." if lacking > NAMED_VERTICES else ""
        problems.append(f"{kind} vector must have a value for every vertex; {lacking} missing: {listed}{more}")
    for r in stats:
        where = f" in {names[int(r[GID])]}" if names[int(r[GID])] else ""
        if r["negative"]:
            problems.append(f"{kind} vector has {r['negative']} negative values{where}")
        elif not (r["total"] and r["total"] > 0):
            problems.append(f"{kind} vector sums to zero{where}")
    if problems:
        raise VectorError("; ".join(problems), unvalued and unvalued.join(gmap, GID).select(*group_cols, "id"))


def _scaled_required(
    base: DataFrame, vector: DataFrame, group_cols: list[str], gmap: DataFrame,
    names: dict[int, dict], kind: str,
) -> DataFrame:
    checked = _vector_on_vertices(base, vector, group_cols, gmap, "left")
    _check_vector(checked, group_cols, gmap, names, kind, require_all=True)
    return _scale(checked)


def _scaled_start(
    base: DataFrame, start: DataFrame, group_cols: list[str], gmap: DataFrame, names: dict[int, dict]
) -> DataFrame:
    checked = _vector_on_vertices(base, start, group_cols, gmap, "left")
    _check_vector(checked, group_cols, gmap, names, "start", require_all=False)
    filled = checked.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    return _scale(filled).withColumnRenamed("value", "x")


def _scale(checked: DataFrame) -> DataFrame:
    """Divide by the group total (a grouped sum joined back, one row per group)."""
    totals = checked.groupBy(GID).agg(F.sum("value").alias("_total"))
    return checked.join(totals, GID).select(GID, "id", (F.col("value") / F.col("_total")).alias("value"))


def _empty_result(v: DataFrame, group_cols: list[str]) -> PageRankResult:
    ranks = v.where(F.lit(False)).select(*group_cols, "id", F.lit(0.0).alias("rank"))
    conv = v.where(F.lit(False)).select(
        *group_cols,
        F.lit(0).alias("steps"),
        F.lit(0.0).alias("l1_change"),
        F.lit(True).alias("converged"),
    )
    return PageRankResult(ranks=ranks, convergence=conv)
