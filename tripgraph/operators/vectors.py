"""Named zone vectors: coverage checks and validation for ranking.

A vector table holds ``vector_name, zone_id, value`` rows, one vector per
name. Ranking uses a vector as a start, teleport or dangling distribution; a
teleport or dangling vector must cover every vertex, values must not be
negative and the total must be positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicated(zone_vectors: DataFrame) -> DataFrame:
    """One entry per (vector_name, zone_id); repeated entries are copies of one value."""
    return zone_vectors.groupBy("vector_name", "zone_id").agg(F.max("value").alias("value"))


def named_vector(zone_vectors: DataFrame, name: str) -> DataFrame:
    """The vector called ``name`` as ``id bigint, value double``."""
    return (
        deduplicated(zone_vectors.where(F.col("vector_name") == F.lit(name)))
        .select(F.col("zone_id").cast("long").alias("id"), F.col("value").cast("double").alias("value"))
    )


def vector_names(zone_vectors: DataFrame) -> list[str]:
    """Distinct vector names: a short catalog of labels."""
    return sorted(r[0] for r in zone_vectors.select("vector_name").distinct().collect() if r[0] is not None)


def missing_by_vector(
    vertices: DataFrame, zone_vectors: DataFrame, group_cols: Sequence[str] = ("cluster",)
) -> DataFrame:
    """Per group and vector name, the vertices that have no entry: ``group..., vector_name, id``.

    Zero values count as present; entries for non-vertices are ignored.
    """
    names = vector_names(zone_vectors)
    present = (
        zone_vectors.select(F.col("zone_id").cast("long").alias("id"), "vector_name")
        .groupBy("id")
        .agg(F.collect_set("vector_name").alias("present"))
    )
    everything = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    lacking = F.array_except(everything, F.coalesce(F.col("present"), F.array().cast("array<string>")))
    return (
        vertices.select(*group_cols, "id")
        .join(present, "id", "left")
        .select(*group_cols, F.explode(lacking).alias("vector_name"), "id")
    )


def validate_vectors(vertices: DataFrame, zone_vectors: DataFrame) -> DataFrame:
    """Per vector name: coverage of ``vertices``, negatives, total and usability.

    ``usable_as_start``: no negative value on a vertex and a positive total.
    ``usable_as_teleport`` (and as dangling vector): also no missing vertex.
    """
    spark = vertices.sparkSession
    ids = vertices.select(F.col("id").cast("long").alias("id")).distinct()
    n = ids.count()
    entries = deduplicated(zone_vectors).select(
        "vector_name", F.col("zone_id").cast("long").alias("id"), "value"
    )
    stats = (
        entries.join(ids, "id")
        .groupBy("vector_name")
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count(F.when(F.col("value") < 0, 1)).alias("negative"),
            F.sum("value").alias("total"),
        )
    )
    names = spark.createDataFrame([(v,) for v in vector_names(zone_vectors)], "vector_name string")
    return (
        names.join(stats, "vector_name", "left")
        .select(
            "vector_name",
            (F.lit(n) - F.coalesce(F.col("present"), F.lit(0))).cast("long").alias("missing"),
            F.coalesce(F.col("negative"), F.lit(0)).cast("long").alias("negative"),
            F.coalesce(F.col("total"), F.lit(0.0)).cast("double").alias("total"),
        )
        .withColumn("usable_as_start", (F.col("negative") == 0) & (F.col("total") > 0))
        .withColumn("usable_as_teleport", F.col("usable_as_start") & (F.col("missing") == 0))
    )
