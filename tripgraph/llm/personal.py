"""Personal data by fixed formats and by contexts learnt from them.

Addresses, numbers and cards in a known format are seeds. The words before the
seeds are patterns; a pattern is trusted by the share of its instances that are
trusted, an instance by its patterns, and both are scored in turn over the graph
of all patterns and instances. Well-supported patterns then find identifiers
whose own format says nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.components import stored
from tripgraph.llm.spans import find_spans

_LOCAL = "A-Za-z0-9._%+-"

# A run that fails from its start fails from every later place too, so a match
# may only start there or where the last one ended. Possessive repeats keep long
# runs from costing more than their length.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# An identifier of unknown format: a token that holds at least six digits.
CANDIDATE = r"(?<!\S)(?=(?:[^\s0-9]*+[0-9]){6})\S++"
CONTEXT = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right doubled, digit sums divisible by ten."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2))
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike(r"^(\d{0,2}|1\d\d|2[0-4]\d|25[0-5])$"))


KINDS = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, _octets),
    "card": (CARD, lambda m: F.length(_digits(m)).between(14, 19) & _luhn(m)),
    "phone": (PHONE, lambda m: F.length(_digits(m)).between(10, 15)),
}


def find_personal_data(
    documents: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 20
) -> DataFrame:
    """One row per document: ``doc_id``, an array of spans for each of ``KINDS``, and ``learnt`` spans.

    ``learnt`` holds identifiers found by their context alone: the words before
    them precede at least ``support`` different seeds and are trusted to
    ``confidence``. Null and empty texts have no spans; repeated rows are
    repeated in the result, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            *[find_spans(text, pattern, keep, CONTEXT).alias(kind) for kind, (pattern, keep) in KINDS.items()],
            find_spans(text, CANDIDATE, lambda m: F.lit(True), CONTEXT).alias("tokens"),
        ),
        "personal",
    )
    seeds = F.concat(*KINDS)

    def unseen(token: Column) -> Column:
        return ~F.exists(seeds, lambda s: (s["start"] < token["end"]) & (s["end"] > token["start"]))

    def marked(spans: Column, seed: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s.alias("t"), F.lit(seed).alias("seed")))

    both = F.concat(marked(seeds, True), marked(F.filter("tokens", unseen), False))
    occurrences = found.select("doc_id", "version", F.inline(both)).select(
        "doc_id",
        "version",
        F.struct("t.start", "t.end").alias("span"),
        F.xxhash64("t.match").alias("instance"),
        # The pattern: the last two words before it, without case and marks.
        F.regexp_replace(
            F.regexp_extract(F.lower("t.before"), r"(\p{L}+\P{L}+\p{L}+)\P{L}*$", 1), r"\P{L}+", " "
        ).alias("pattern"),
        "seed",
    ).where("pattern != ''")
    graph = stored(
        occurrences.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")), "patterns"
    )
    trust = graph.withColumn("trust", F.col("seed"))
    for _ in range(rounds):
        patterns = trust.groupBy("pattern").agg(
            F.avg("trust").alias("p"), F.sum("seed").alias("seeds"), F.count("*").alias("n")
        )
        # An instance is as trusted as the best of its patterns, those of few seeds counting less.
        weight = F.col("p") * F.least(F.col("seeds") / support, F.lit(1.0))
        instances = graph.join(patterns, "pattern").groupBy("instance").agg(F.max(weight).alias("i"))
        trust = graph.join(instances, "instance").select(
            "pattern", "instance", "seed", F.greatest("seed", "i").alias("trust")
        )
    good = patterns.where((F.col("p") >= confidence) & (F.col("seeds") >= support)).select("pattern")
    learnt = (
        occurrences.where(~F.col("seed"))
        .join(good, "pattern")
        .groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v"))
        .agg(F.sort_array(F.collect_set("span")).alias("learnt"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v"))
    return found.join(learnt, same, "left").select(
        "doc_id", *KINDS, F.coalesce("learnt", F.array().cast("array<struct<start:int,end:int>>")).alias("learnt")
    )
