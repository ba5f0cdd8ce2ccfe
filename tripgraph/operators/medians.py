"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.operators.batching import running_totals


def grouped_medians(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group its number of rows, the sum and the exact median of a numeric column.

    Returns ``group..., rows, total, median``. For an even count the median is
    the mean of the two middle values. Null groups are groups like any other.
    Null values must be left out before.

    No group is gathered in one task: equal values are counted first, running
    totals over all groups and values in order come from range partitions, and
    the middle rows are those whose totals cross half of their group.
    """
    keys = [f"_g{i}" for i in range(len(group_cols))]
    counts = (
        rows.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)], F.col(value_col).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_order", F.struct(*keys, "_value"))
    )
    ordered = running_totals(counts, "_order", "_n")
    groups = ordered.groupBy(*[F.col(k).alias(c) for c, k in zip(group_cols, keys)]).agg(
        F.min("cum_excl").alias("_start"), F.sum("_n").alias("rows"), F.sum(F.col("_value") * F.col("_n")).alias("total")
    )
    same = F.lit(True)
    for c, k in zip(group_cols, keys):
        same = same & F.col(c).eqNullSafe(F.col(k))

    def at(place: str) -> Column:
        return F.max(F.when(F.expr(f"_start + {place} >= cum_excl AND _start + {place} < cum_incl"), F.col("_value")))

    return (
        groups.join(ordered.select(*keys, "_value", "cum_excl", "cum_incl"), same)
        .groupBy(*group_cols, "rows", "total")
        .agg(((at("(rows - 1) div 2") + at("rows div 2")) / 2).alias("median"))
    )
