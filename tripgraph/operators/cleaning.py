"""Harmonising the providers' raw trip rows into one cleaned trip table.

Each provider names and types its columns differently. For every cleaned
column the first alias present in a frame's own schema is used (names match
case-insensitively unless ``strict``), cast to the target type with
``try_cast`` so that bad values become null instead of failing the job. A null
in the chosen alias is never filled from another alias. A row is dropped when
any of the five base values is null or the fare is NaN; nothing else is
removed, so negative fares, reversed times, late months and undeclared zones
stay.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.config import BASE_COLUMNS, COLUMN_ALIASES, TARGET_TYPES
from tripgraph.functions.timeaxis import hour_of_week

Frames = Iterable[tuple[str, DataFrame]]


class UnresolvedColumnWarning(UserWarning):
    """A cleaned column has no alias in a provider's schema; all its rows will drop."""


def resolve_schema(
    schema: T.StructType, strict: bool = False
) -> dict[str, T.StructField | None]:
    """The raw field that supplies each cleaned column, or None."""
    if strict:
        by_name = {f.name: f for f in schema.fields}
    else:
        by_name = {}
        for f in schema.fields:
            by_name.setdefault(f.name.lower(), f)
    out: dict[str, T.StructField | None] = {}
    for target, aliases in COLUMN_ALIASES.items():
        found = None
        for alias in aliases:
            found = by_name.get(alias if strict else alias.lower())
            if found is not None:
                break
        out[target] = found
    return out


def schema_resolution(spark: SparkSession, frames: Frames, strict: bool = False) -> DataFrame:
    """Which raw column of each provider feeds each cleaned column, from schemas only."""
    rows = []
    for provider, df in frames:
        for target, field in resolve_schema(df.schema, strict).items():
            rows.append(
                (
                    provider,
                    target,
                    field.name if field else None,
                    field.dataType.simpleString() if field else None,
                )
            )
    return spark.createDataFrame(
        rows, "provider string, target_column string, source_column string, source_type string"
    )


def harmonize(df: DataFrame, provider: str, strict: bool = False) -> DataFrame:
    """Raw rows as ``provider, source_file`` plus the five targets, nothing dropped.

    Zone ids become bigint (doubles truncate toward zero; NaN, infinite,
    out-of-range and non-integer text become null), the fare becomes double
    (NaN stays NaN) and times become ``timestamp_ntz`` with their wall-clock
    value unchanged. A target without alias is a typed null and is reported
    with an :class:`UnresolvedColumnWarning`.
    """
    resolved = resolve_schema(df.schema, strict)
    targets: list[Column] = []
    for target in BASE_COLUMNS:
        field = resolved[target]
        if field is None:
            warnings.warn(
                f"{provider}: no column supplies {target} "
                f"(looked for {', '.join(COLUMN_ALIASES[target])}); every row will be dropped",
                UnresolvedColumnWarning,
                stacklevel=2,
            )
            targets.append(F.lit(None).cast(TARGET_TYPES[target]).alias(target))
        else:
            targets.append(F.col(f"`{field.name}`").try_cast(TARGET_TYPES[target]).alias(target))
    source_file = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
    return df.select(F.lit(provider).alias("provider"), source_file.alias("source_file"), *targets)


def resolve_aliases(frames: Frames, strict: bool = False) -> DataFrame:
    """All raw rows of all providers harmonised, repeated rows repeated."""
    return _union([harmonize(df, provider, strict) for provider, df in frames])


def is_clean() -> Column:
    """True when all five base values are present and the fare is a number."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in BASE_COLUMNS])
    return present & ~F.isnan(F.col("base_passenger_fare"))


def drop_reason() -> Column:
    """The first failing target as '<target> null', or 'base_passenger_fare NaN'."""
    reason = None
    for target in BASE_COLUMNS:
        test = F.col(target).isNull()
        label = f"{target} null"
        reason = F.when(test, label) if reason is None else reason.when(test, label)
        if target == "base_passenger_fare":
            reason = reason.when(F.isnan(F.col(target)), "base_passenger_fare NaN")
    return reason


def with_hours(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven cleaned columns (after ``keep``) from harmonised, clean rows."""
    return df.select(
        *keep,
        *BASE_COLUMNS,
        hour_of_week("pickup_datetime").alias("pickup_hour_of_week"),
        hour_of_week("dropoff_datetime").alias("dropoff_hour_of_week"),
    )


def clean_frame(
    df: DataFrame, provider: str, strict: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One provider frame cleaned; ``keep`` adds harmonised columns such as source_file."""
    return with_hours(harmonize(df, provider, strict).where(is_clean()), keep)


def clean_trips(frames: Frames, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned trip table: one row per surviving raw row, seven columns."""
    return _union([clean_frame(df, provider, strict, keep) for provider, df in frames])


def cleaning_rejects(frames: Frames, strict: bool = False) -> DataFrame:
    """The harmonised rows that cleaning drops, each with the reason it was dropped."""
    return resolve_aliases(frames, strict).where(~is_clean()).withColumn("reason", drop_reason())


def cleaning_report(frames: Frames, strict: bool = False) -> DataFrame:
    """Raw, kept and dropped row counts per provider and source file, in one scan."""
    return (
        resolve_aliases(frames, strict)
        .groupBy("provider", "source_file")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count(F.when(is_clean(), F.lit(1))).alias("kept_rows"),
        )
        .withColumn("dropped_rows", F.col("raw_rows") - F.col("kept_rows"))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    if not parts:
        raise ValueError("no input frames")
    return reduce(lambda a, b: a.unionByName(b), parts)


__all__ = [
    "UnresolvedColumnWarning",
    "clean_frame",
    "clean_trips",
    "cleaning_rejects",
    "cleaning_report",
    "drop_reason",
    "harmonize",
    "is_clean",
    "resolve_aliases",
    "resolve_schema",
    "schema_resolution",
    "with_hours",
]
