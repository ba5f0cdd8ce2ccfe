"""Near-duplicate vectors against all pairs; the vectors are made up."""

import numpy as np
import pytest

from tripgraph.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id long, tile string"


def expected(rows):
    """Links and components by comparing every pair in double precision."""
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    pairs = [(i, j) for i in units for j in units if i != j and labels[i] == labels[j] and units[i] @ units[j] >= 0.93]
    root = {i: i for i in units}
    for _ in units:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (sum(i == a for a, _ in pairs), root[i]) for i in units}


@pytest.mark.parametrize("tile", [1024, 20])
def test_vectors_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 16))
    data = centres[rng.integers(0, 5, 160)] + 0.25 * rng.standard_normal((160, 16))
    # Lengths don't matter, not even extreme ones.
    data[:3] = data[3] * np.array([[1e200], [1e-200], [1.0]])
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(data)]
    wanted = expected([(i, (np.array(v) / np.abs(v).max()).tolist(), label) for i, v, label in rows])
    assert 0 < sum(n for n, _ in wanted.values()) and any(n == 0 for n, _ in wanted.values())
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, data[5].tolist(), None)]
    odd += [(204, [None] + [1.0] * 15, 0), (205, [], 0), (206, data[5][:8].tolist(), 0)]
    table = spark.createDataFrame([(*row, 7, "x") for row in rows + odd], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    assert got == {**wanted, **{i: (0, i) for i in range(200, 207)}}


def test_repeated_rows_shared_ids_and_empty_tables(spark):
    one, other = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, one, 0), (1, one, 0), (2, one, 0), (3, one, 0), (3, other, 0), (4, other, 0), (None, one, 0)]
    table = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)
    got = sorted(tuple(r) for r in vectors.near_duplicate_vectors(table.where("vec_id IS NOT NULL")).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 3, 1), (3, 3, 1), (4, 1, 1)]
    assert vectors.near_duplicate_vectors(table).count() == len(rows)
    assert vectors.near_duplicate_vectors(table.limit(0)).isEmpty()


def test_bounds_hold_the_cosine():
    rng = np.random.default_rng(2)
    a, b = (vectors.units(rng.standard_normal((200, 3))) for _ in range(2))
    sure, unsure = vectors.bounded_pairs(vectors.quantise(a), vectors.quantise(b), 0.93)
    linked = a @ b.T >= 0.93
    assert (sure <= linked).all() and (linked <= (sure | unsure)).all()
    assert 0 < unsure.sum() < linked.sum() / 4
