"""Regular-expression matches with their positions, as column expressions.

Spark returns matched strings but not where they lie. The text around the
matches, cut out by the same pattern, gives the positions: offsets are running
lengths of gaps and matches, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,match:string,before:string>"

# Matches that are gathered in one array before arrays are joined.
BLOCK = 128


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str, keep: Callable[[Column], Column], context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``keep``.

    Returns ``array<struct<start,end,match,before>>``; ``end`` is exclusive and
    ``before`` holds up to ``context`` characters between the previous match
    and this one. ``pattern`` must not match the empty string. Text without a
    match gives an empty array, as null text does.

    A growing array is copied at every step, so spans are gathered in blocks:
    the time grows with the number of matches, not with its square.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, pair: Column) -> Column:
        match = pair["found"]
        start = acc["at"] + F.length(pair["gaps"])
        end = start + F.length(match)
        before = F.right(pair["gaps"], F.lit(context)) if context else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), match.alias("match"), before.alias("before"))
        passed = F.coalesce(match.isNotNull() & keep(match), F.lit(False))
        return F.struct(
            F.coalesce(end, acc["at"]).alias("at"),
            F.when(passed, F.concat(acc["out"], F.array(span))).otherwise(acc["out"]).alias("out"),
        )

    def spans_from(at: Column, pairs: Column) -> Column:
        start = F.struct(at.alias("at"), empty.alias("out"))
        return F.aggregate(pairs, start, step, lambda acc: acc["out"])

    def length(pairs: Column) -> Column:
        return F.aggregate(
            pairs, F.lit(0), lambda n, p: n + F.length(p["gaps"]) + F.coalesce(F.length(p["found"]), F.lit(0))
        )

    def in_blocks(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(pairs, first, F.lit(BLOCK)))

    def joined(blocks: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(
            blocks,
            none,
            lambda acc, block: F.struct(
                (acc["at"] + length(block)).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts")
            ),
            lambda acc: acc["starts"],
        )
        return F.flatten(F.zip_with(starts, blocks, spans_from))

    pairs = F.arrays_zip(gaps.alias("gaps"), found.alias("found"))
    spans = _bound(pairs, lambda all_pairs: F.when(F.size(all_pairs) <= BLOCK, spans_from(F.lit(0), all_pairs)).otherwise(
        _bound(in_blocks(all_pairs), joined)
    ))
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), spans).otherwise(empty)


def describe_spans(spans_by_kind: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, by start and then in the given order of kinds, comma-joined."""

    def tag(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        )

    tagged = [F.transform(spans, tag(rank, kind)) for rank, (kind, spans) in enumerate(spans_by_kind.items())]
    ordered = F.array_sort(F.concat(*tagged))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
