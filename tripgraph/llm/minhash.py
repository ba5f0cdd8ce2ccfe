"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Shingles are placed on a ring by one permutation; a second permutation of the
ring, shifted by k places, gives coordinate k of a signature. A shingle's
values for all coordinates thus lie side by side, and a signature is the
minimum over slices of one array. Documents that agree on a band of
coordinates are candidates, and full shingle sets decide every link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.components import connected_components, stored
from tripgraph.llm.hashing import NOT_SPACE, ODD, mixed, run_hasher, texts, word_bounds

# A pair of similarity 0.8 misses all 40 bands of 6 coordinates with
# probability (1 - 0.8**6)**40 = 6e-6; one of 0.4 meets in one with 0.15.
BANDS, ROWS = 40, 6
RING = 1 << 20

# Candidates that the likeliest comparisons leave apart are compared by longer
# sketches first, one byte for each of 1024 coordinates. The share of equal
# bytes strays from the similarity by more than 0.0625 once in two million pairs.
SKETCH, MARGIN = 1024, 0.0625
BLOCK = 1000


def shingle_set(data: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter text is one run, an empty one none."""
    start, end = word_bounds(data, NOT_SPACE)
    w = run_hasher(data)(start, end)
    if not len(w):
        return w
    k = min(words, len(w))
    runs = np.zeros(len(w) - k + 1, np.uint64)
    for i in range(k):
        runs += w[i : i + len(runs)] * ODD[i]
    return np.unique(mixed(runs + np.uint64(k)))


def signature_slices(n: int = BANDS * ROWS) -> np.ndarray:
    """Row p holds the values that a shingle at place p of the ring has in all ``n`` coordinates."""
    order = np.random.default_rng(7).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:n]]), n)


def _lowest(found: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """The signature of a shingle set: per coordinate the lowest value of any shingle."""
    places = (found >> np.uint64(44)).astype(np.intp)
    lowest = np.full(slices.shape[1], RING, np.uint32)
    for i in range(0, len(places), 512):
        np.minimum(lowest, slices[places[i : i + 512]].min(axis=0), out=lowest)
    return lowest


def _band_keys(rows: np.ndarray) -> np.ndarray:
    """The bucket of every band, one row per signature; coordinates beyond the bands are ignored."""
    bands = rows[:, : BANDS * ROWS].astype(np.uint64).reshape(-1, BANDS, ROWS)
    return mixed((bands * ODD[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = signature_slices()
        for batch in batches:
            sizes, digests, rows = [], [], []
            for data in texts(batch.column(1)):
                found = shingle_set(data, shingle)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows.append(_lowest(found, slices))
            keys = _band_keys(np.array(rows, np.uint32).reshape(-1, BANDS * ROWS))
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS)
            flat = pa.array(keys.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(offsets, flat),
                ],
                ["id", "n", "digest", "bands"],
            )

    return run


def _similar(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, theirs = b"", shingle_set(np.zeros(0, np.uint8), shingle)
        for batch in batches:
            linked = []
            for a, b in zip(texts(batch.column(2)), texts(batch.column(3))):
                # Pairs come grouped by their second text, which may have many partners.
                if b.tobytes() != text:
                    text, theirs = b.tobytes(), shingle_set(b, shingle)
                mine = shingle_set(a, shingle)
                union = len(np.union1d(mine, theirs))
                linked.append(100 * (len(mine) + len(theirs) - union) >= percent * union)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"]
            )

    return run


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = signature_slices(SKETCH)
        for batch in batches:
            rows = [_lowest(shingle_set(data, shingle), slices) for data in texts(batch.column(1))]
            rows = np.array(rows, np.uint32).reshape(-1, SKETCH)
            sketches = pa.array([row.tobytes() for row in rows.astype(np.uint8)], pa.binary())
            # The sketch starts with the signature, cut to bytes; only whole values tell the buckets.
            bands = pa.array([row.tobytes() for row in _band_keys(rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sketches, bands], ["id", "sketch", "bands"])

    return run


def _promising(percent: int):
    """Pairs of one bucket, between components, whose sketches allow the asked similarity."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        band = table["band"][0].as_py()
        component, n = table["c"].to_numpy(), table["n"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        bands = np.frombuffer(b"".join(table["bands"].to_pylist()), np.int64).reshape(-1, BANDS)
        names, sizes = np.unique(component, return_counts=True)
        # Each pair across components has a member outside the largest one.
        outside = component != names[sizes.argmax()]
        left, right = [ids[:0]], [ids[:0]]
        for i in np.flatnonzero(outside):
            other = (component != component[i]) & (~outside | (ids > ids[i]))
            other &= np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * percent
            other = np.flatnonzero(other)
            equal = np.count_nonzero(sketches[other] == sketches[i], axis=1)
            near = other[equal >= (percent / 100 - MARGIN) * SKETCH]
            # A pair leaves only the first bucket it shares.
            near = near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]
            left.append(np.minimum(ids[near], ids[i]))
            right.append(np.maximum(ids[near], ids[i]))
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})

    return run


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``), one row per document.

    Documents link if their sets of ``shingle``-word runs share at least
    ``percent`` of the union; a component is named by its smallest id. Texts
    that are null or without words link with nothing. Rows sharing an id count
    as one document, rows without an id stay alone with a null component. Ids
    are integers; other columns are ignored.

    Equal sets are one node from the start. Every node is compared with its
    likeliest partners, which joins groups of any size by few comparisons.
    Then all candidate pairs that are still in different components are
    compared too, so that no link is missed; buckets are cut into blocks, and
    only pairs whose sketches are close enough leave their task.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(
        docs.mapInArrow(_signatures(shingle), "id long, n long, digest binary, bands array<long>"), "signatures"
    )
    usable = signed.where((F.col("n") > 0) & F.col("id").isNotNull())
    first = usable.groupBy("digest").agg(F.min("id").alias("first"))
    copies = usable.join(first, "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    nodes = usable.join(first.select(F.col("first").alias("id"), "digest"), ["id", "digest"]).select(
        "id", "n", F.posexplode("bands").alias("band", "bucket")
    )
    end = F.struct(F.xxhash64("id", "bucket"), "id", "n")
    shared = (
        nodes.groupBy("bucket")
        .agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.min(end).alias("p"), F.max(end).alias("q"))
        .where("lo != hi")
        .select("bucket", F.array("lo", "hi", "p.id", "q.id").alias("partners"))
    )
    members = stored(nodes.join(shared, "bucket").distinct(), "members")
    crowded = stored(docs.join(members.select("id").distinct(), "id", "left_semi"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        both = (
            pairs.join(crowded.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a")
            .join(crowded.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b")
            .select("a", "b", "ta", "tb")
        )
        return both.mapInArrow(_similar(shingle, percent), "a long, b long, linked boolean").where("linked")

    likeliest = (
        members.select(F.col("id").alias("a"), F.explode(F.array_distinct("partners")).alias("b"))
        .where("a != b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("bands"))
        .groupBy("a")
        .agg(F.max_by("b", F.struct("bands", "b")).alias("x"), F.min("b").alias("y"), F.max("b").alias("z"))
        .select(F.explode(F.array_distinct(F.array("x", "y", "z"))).alias("b"), "a")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    links = stored(connected_components(linked(likeliest).select("a", "b")), "components")

    labelled = members.join(links.toDF("id", "c"), "id", "left").select(
        "bucket", "band", "id", "n", F.coalesce("c", "id").alias("c")
    )
    apart = (
        labelled.groupBy("bucket")
        .agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
        .where("lo != hi")
        .select("bucket", "blocks")
    )
    sketches = stored(crowded.mapInArrow(_sketches(shingle), "id long, sketch binary, bands binary"), "sketches")
    block = F.pmod(F.xxhash64("id"), "blocks")
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")),
    )
    promising = (
        labelled.join(apart, "bucket")
        .join(sketches, "id")
        .select("bucket", F.explode(meetings).alias("m"), "band", "id", "n", "c", "sketch", "bands")
        .groupBy("bucket", "m")
        .applyInArrow(_promising(percent), "a long, b long")
        .distinct()
    )
    found = linked(promising).select("a", "b")
    whole = connected_components(copies.union(links).union(found)).toDF("id", "component")
    return (
        signed.select("id", "n")
        .join(whole, "id", "left")
        .select(
            F.col("id").alias(doc_id),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
