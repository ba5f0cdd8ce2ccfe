"""Benchmark decontamination by a prefix-filtered join of word windows.

A document contains a window of an item only if it contains the window's
rarest word. That word, chosen by counts over the whole corpus, is the only
one joined: the prefix that a containment of 1.0 requires. Where it matches,
its position fixes where the window would have to lie; the whole window must
fit there and agree word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[a-z0-9\x80-\x{10FFFF}]+"

# A window takes some 200 bytes, so this many stay within about 50 MB when sent
# to every executor. Larger benchmarks join by a shuffle instead.
MAX_BROADCAST_WINDOWS = 250_000


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(F.coalesce(folded, F.lit("")), F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct (item_id, window): runs of ``size`` words; a shorter item is one window, an empty one none."""
    tokens = items.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        tokens.where(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, size))).alias("window"))
        .distinct()
    )


def _tokenised(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), words(F.col(text)).alias("w")
    )


def contaminated(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Only the documents that hold a window of an item, one row per id and text.

    Columns: ``doc_id``, ``version`` (a hash of the text), ``hits`` (positions,
    from 1, of the words inside any occurrence of any window) and ``items``
    (ids of the items with occurring windows). Null and empty texts have no
    words; other columns are ignored.
    """
    docs = _tokenised(documents, doc_id, doc_text)
    windows = item_windows(items, item_id, item_text, window).persist()
    try:
        small = windows.count() <= MAX_BROADCAST_WINDOWS
        bounded = F.broadcast if small else lambda df: df
        # Words are joined by their hashes; whole windows are compared afterwards.
        vocabulary = windows.select(F.explode("window").alias("word")).select(F.xxhash64("word").alias("key"))
        counts = (
            docs.select(F.explode("w").alias("word"))
            .select(F.xxhash64("word").alias("key"))
            .join(bounded(vocabulary.distinct()), "key")
            .groupBy("key")
            .agg(F.count("*").alias("n"))
        )
        rarest = (
            windows.select("item_id", "window", F.explode("window").alias("word"))
            .withColumn("key", F.xxhash64("word"))
            .join(counts, "key", "left")
            .groupBy("item_id", "window")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
            # A word that no document has rules its window out.
            .where(F.col("rarest.n") > 0)
            .select(
                "item_id",
                "window",
                F.xxhash64("rarest.word").alias("anchor"),
                F.array_position("window", F.col("rarest.word")).cast("int").alias("place"),
            )
            .persist()
        )
        rarest.count()
    finally:
        windows.unpersist()
    at = F.col("pos") - F.col("place") + 2
    places = docs.select("doc_id", "version", "w", F.posexplode("w").alias("pos", "word"))
    places = places.withColumn("skipped", F.lit(0))
    if not small:
        # A shuffled word takes along only the words that a window around it can hold.
        skipped = F.greatest(F.col("pos") - window + 1, F.lit(0))
        near = F.slice("w", skipped + 1, F.lit(2 * window - 1))
        places = places.select("doc_id", "version", near.alias("w"), "pos", "word", skipped.alias("skipped"))
    first = at - F.col("skipped")
    fits = (first >= 1) & (first + F.size("window") - 1 <= F.size("w"))
    return (
        places.join(bounded(rarest), F.xxhash64("word") == F.col("anchor"))
        .where(F.when(fits, F.slice("w", first, F.size("window")) == F.col("window")).otherwise(False))
        .groupBy("doc_id", "version")
        .agg(
            F.collect_set(F.struct(at.alias("first"), (at + F.size("window") - 1).alias("last"))).alias("runs"),
            F.collect_set("item_id").alias("items"),
        )
        .select(
            "doc_id",
            "version",
            F.array_distinct(
                F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))
            ).alias("hits"),
            "items",
        )
    )


def contamination(
    documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", **options
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, and ``hits`` and ``items`` as in ``contaminated``.

    Rows repeated in ``documents`` are repeated in the result; documents
    without a hit have empty arrays.
    """
    found = contaminated(documents, items, doc_id, doc_text, **options).toDF("d", "v", "hits", "items")
    docs = _tokenised(documents, doc_id, doc_text).select("doc_id", "version", F.size("w").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v"))
    return docs.join(found, same, "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("hits", "items")],
    )
