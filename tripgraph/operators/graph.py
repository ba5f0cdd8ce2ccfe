"""Origin-destination graphs as DataFrames.

A graph is two DataFrames keyed by optional group columns (one graph per
group, for example per time band): ``vertices(group..., id)`` and
``edges(group..., src, dst[, weight])``. Edge tables are aggregates of trips,
so their size is bounded by groups x zones^2 however many trips there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def od_edge_counts(
    trips: DataFrame,
    group_cols: Sequence[str] = ("cluster",),
    src_col: str = "PULocationID",
    dst_col: str = "DOLocationID",
) -> DataFrame:
    """Trips per ordered (pickup, dropoff) pair within each group, self-loops included.

    The count is a partial aggregate, so a zone that carries a third of all
    trips still produces one row per pair per task before the shuffle.
    """
    return (
        trips.groupBy(*group_cols, F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def unweighted_edges(edges: DataFrame, group_cols: Sequence[str] = ("cluster",)) -> DataFrame:
    """The simple directed graph: each (group, src, dst) once, without counts."""
    return edges.select(*group_cols, "src", "dst").distinct()


def symmetrize_edges(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Arcs both ways for every pair with a trip either way; a self-loop stays one arc."""
    pairs = edges.select(
        *group_cols,
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
    ).distinct()
    forward = pairs.select(*group_cols, F.col("a").alias("src"), F.col("b").alias("dst"))
    backward = pairs.where(F.col("a") != F.col("b")).select(
        *group_cols, F.col("b").alias("src"), F.col("a").alias("dst")
    )
    return forward.unionByName(backward)


def group_keys(df: DataFrame, group_cols: Sequence[str]) -> list[tuple]:
    """Distinct group keys, collected: one row per graph, never per trip or edge."""
    if not group_cols:
        return [()]
    return [tuple(r) for r in df.select(*group_cols).distinct().collect()]


def replicate_per_group(
    declared: DataFrame, group_cols: Sequence[str], keys: Sequence[tuple], id_col: str = "id"
) -> DataFrame:
    """Every declared id once per group key, by exploding the short list of keys.

    ``keys`` is the list of graphs (for example the bands that hold trips),
    so the output is groups x declared ids, the vertex rows the result needs.
    """
    if not group_cols:
        return declared.select(F.col(id_col).alias("id"))
    if not keys:
        return declared.where(F.lit(False)).select(
            *[F.lit(None).cast("int").alias(c) for c in group_cols], F.col(id_col).alias("id")
        )
    structs = F.array(
        *[
            F.struct(*[F.lit(v).alias(c) for c, v in zip(group_cols, key)])
            for key in keys
        ]
    )
    return declared.select(F.explode(structs).alias("_g"), F.col(id_col).alias("id")).select(
        *[F.col(f"_g.{c}").alias(c) for c in group_cols], "id"
    )


def vertex_union(
    declared: DataFrame,
    edges: DataFrame,
    group_cols: Sequence[str] = ("cluster",),
    keys: Sequence[tuple] | None = None,
) -> DataFrame:
    """Per group: every declared id plus every edge endpoint, each once.

    ``declared`` has an ``id`` column. ``keys`` lists the groups that exist
    (default: the groups present in ``edges``). Undeclared endpoints are added,
    never dropped.
    """
    if keys is None:
        keys = group_keys(edges, group_cols)
    base = replicate_per_group(declared.select(F.col("id").cast("long").alias("id")), group_cols, keys)
    src = edges.select(*group_cols, F.col("src").cast("long").alias("id"))
    dst = edges.select(*group_cols, F.col("dst").cast("long").alias("id"))
    return base.unionByName(src).unionByName(dst).distinct()


def out_weights(edges: DataFrame, group_cols: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """Total outgoing weight per (group, src); unweighted edges weigh 1 each."""
    w = F.lit(1.0) if weight_col is None else F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0))
    return edges.groupBy(*group_cols, "src").agg(F.sum(w).alias("out_weight"))


def dangling_vertices(
    vertices: DataFrame, edges: DataFrame, group_cols: Sequence[str] = ("cluster",),
    weight_col: str | None = None,
) -> DataFrame:
    """Vertices with no outgoing weight in their group; a self-loop counts as outgoing."""
    sources = (
        out_weights(edges, group_cols, weight_col)
        .where(F.col("out_weight") > 0)
        .select(*group_cols, F.col("src").alias("id"))
    )
    return vertices.select(*group_cols, "id").join(sources, [*group_cols, "id"], "left_anti")


def transition_probabilities(
    edges: DataFrame, group_cols: Sequence[str] = ("cluster",), weight_col: str | None = "weight"
) -> DataFrame:
    """``probability = weight / (total weight leaving src in the group)``.

    With ``weight_col=None`` every edge weighs 1. A missing weight counts as 1.
    """
    w = F.lit(1.0) if weight_col is None else F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0))
    weighted = edges.select(*group_cols, "src", "dst", w.alias("_w"))
    totals = weighted.groupBy(*group_cols, "src").agg(F.sum("_w").alias("_total"))
    return (
        weighted.join(totals, [*group_cols, "src"])
        .where(F.col("_total") > 0)
        .select(*group_cols, "src", "dst", (F.col("_w") / F.col("_total")).alias("probability"))
    )


def uniform_vector(vertices: DataFrame, group_cols: Sequence[str] = ("cluster",)) -> DataFrame:
    """Vertex count N per group and the uniform value 1/N."""
    return (
        vertices.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("vertices"))
        .withColumn("value", F.lit(1.0) / F.col("vertices"))
    )
