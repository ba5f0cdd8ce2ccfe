"""Near-duplicate embeddings by products of int8 tiles with error bounds.

Vectors are packed into tiles. Each unit vector is stored as 8-bit integers
times a scale, with the exact length of what rounding took away, so a product
of two tiles of integers bounds every cosine from both sides. Only pairs whose
bounds leave the threshold open are computed in double precision; no other
pair needs the vectors themselves, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.components import connected_components, stored

TILE = 1024

# Rounding in single and double precision itself, far above what it can add up to.
SLACK = 1e-5

LINK = "id long, n long, root long"


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers of up to 127, scales and lengths of the rounding errors of unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def units(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` at length 1, however large or small their components are."""
    _, power = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -power)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bounded_pairs(a: tuple, b: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of all pairs of two quantised tiles, those surely at ``threshold`` or above, and those that may be.

    Both are masks with one row per vector of ``a`` and one column per vector of ``b``.
    """
    (qa, sa, ea), (qb, sb, eb) = a, b
    # Products of small integers are exact in single precision, which has the fast routine.
    rough = (qa.astype(np.float32) @ qb.astype(np.float32).T) * sa[:, None] * sb
    error = ea[:, None] + (1 + ea[:, None]) * eb + SLACK
    sure = rough - error >= threshold
    return sure, (rough + error >= threshold) & ~sure


def _summed(a: np.ndarray, b: np.ndarray) -> pa.StructArray:
    """Per id of the links ``a`` to ``b``: how many it has, and the smallest id reachable by them."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while True:
        # The smallest root of either end spreads along the links.
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    count = np.bincount(place, minlength=len(nodes)).astype(np.int64)
    return pa.StructArray.from_arrays([pa.array(nodes), pa.array(count), pa.array(nodes[root])], ["id", "n", "root"])


def _compared(threshold: float):
    """Per pair of tiles: the sure links, summed, and the places of the pairs left open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.select(range(4, batch.num_columns)).to_pylist()):
                ids, tiles = [], []
                for end in ("", "2"):
                    ids.append(np.frombuffer(row["ids" + end], np.int64))
                    codes = np.frombuffer(row["codes" + end], np.int8).reshape(len(ids[-1]), -1)
                    tiles.append((codes, *np.frombuffer(row["bounds" + end], np.float64).reshape(2, -1)))
                sure, unsure = bounded_pairs(*tiles, threshold)
                same = batch["tile"][k] == batch["tile2"][k]
                asked = np.less.outer(*ids) if same else np.not_equal.outer(*ids)
                i, j = np.nonzero(sure & asked)
                links = _summed(ids[0][i], ids[1][j])
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(k, 1).columns[:4],
                        pa.ListArray.from_arrays(pa.array([0, len(links)], pa.int32()), links),
                        pa.array([np.flatnonzero(unsure & asked).tobytes()], pa.binary()),
                    ],
                    ["label", "dim", "tile", "tile2", "links", "unsure"],
                )

    return run


def _recomputed(threshold: float):
    """The links among the pairs left open, summed per pair of tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = [np.frombuffer(row[k], np.int64) for k in ("ids", "ids2")]
                a, b = (units(np.frombuffer(row[k], np.float64).reshape(len(i), -1)) for k, i in zip(("v", "v2"), ids))
                i, j = np.divmod(np.frombuffer(row["unsure"], np.int64), len(b))
                keep = [np.zeros(0, bool)]
                for k in range(0, len(i), 100_000):
                    part = slice(k, k + 100_000)
                    keep.append(np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold)
                kept = np.concatenate(keep)
                yield pa.RecordBatch.from_struct_array(_summed(ids[0][i[kept]], ids[1][j[kept]]))

    return run


def _packed(table: pa.Table) -> pa.Table:
    """One tile as one row, so that pairing tiles copies no single vectors."""
    vectors = np.array(table["v"].to_pylist(), np.float64)
    codes, scale, error = quantise(units(vectors))
    packed = {
        "ids": table["id"].to_numpy().astype(np.int64),
        "codes": codes,
        "bounds": np.concatenate([scale, error]),
        "v": vectors,
    }
    return pa.table(
        {
            **{key: table[key][:1] for key in ("label", "dim", "tile", "tiles")},
            **{name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()},
        }
    )


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``), one row per row of ``vectors``.

    Vectors (``embedding``) of the same ``label`` and length link at a cosine of
    at least ``threshold``. Vectors that are null, zero or hold null or
    non-finite components link with nothing, nor do those without a label or
    id. Repeated rows count once; rows sharing an id do not link with each
    other. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label"), F.col("embedding").cast("array<double>").alias("v")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    ).distinct()
    usable = usable.withColumn("dim", F.size("v"))
    tiles = usable.groupBy("label", "dim").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    label = rows.schema["label"].dataType.simpleString()
    packed = stored(
        usable.join(tiles, ["label", "dim"])
        .withColumn("tile", F.pmod(F.xxhash64("id", "v"), "tiles"))
        .groupBy("label", "dim", "tile")
        .applyInArrow(
            _packed,
            f"label {label}, dim int, tile long, tiles long, ids binary, codes binary, bounds binary, v binary",
        ),
        "tiles",
    )
    # On a ring of tiles each meets itself and the half of the ring ahead of it:
    # every pair meets once, and no tile has more partners than another.
    codes = packed.select("label", "dim", "tile", "ids", "codes", "bounds")
    pairs = (
        packed.select("label", "dim", "tile", "tiles", F.explode(F.expr("sequence(0L, tiles div 2)")).alias("ahead"))
        .where("2 * ahead < tiles OR tile < ahead")
        .select("label", "dim", "tile", F.expr("(tile + ahead) % tiles").alias("tile2"))
    )

    def joined(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
        other = tiles.toDF(*[c if c in ("label", "dim") else f"{c}2" for c in tiles.columns])
        return pairs.join(tiles, ["label", "dim", "tile"]).join(other, ["label", "dim", "tile2"])

    order = ("label", "dim", "tile", "tile2")
    compared = stored(
        joined(pairs, codes)
        .select(*order, "ids", "codes", "bounds", "ids2", "codes2", "bounds2")
        .repartition(*order)
        .mapInArrow(
            _compared(threshold),
            f"label {label}, dim int, tile long, tile2 long, links array<struct<id:long,n:long,root:long>>, unsure binary",
        ),
        "compared",
    )
    unsure = compared.where("length(unsure) > 0").select(*order, "unsure")
    vectors_of = packed.select("label", "dim", "tile", "ids", "v")
    exact = joined(unsure, vectors_of).repartition(*order).select("ids", "v", "ids2", "v2", "unsure")
    found = stored(
        compared.select(F.inline("links")).union(exact.mapInArrow(_recomputed(threshold), LINK)), "found"
    )
    degrees = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select("id", "root")).toDF("id", "component")
    return (
        rows.select("id")
        .join(degrees, "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
