"""Band and ranking jobs against a row-by-row reference computation."""

from collections import Counter

import numpy as np
import pytest

from tests.brute import BandReference, power_iteration
from tests.helpers import assert_same_rows, run_sql, spark_rows
from tripgraph import jobs
from tripgraph.reference_sql import CLEAN_TRIPS_SQL


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, BandReference(data_dir)


def test_deterministic_bands(spark, case):
    data_dir, ref = case
    got = {r["cluster"]: r for r in jobs.deterministic_bands(spark, data_dir).collect()}
    assert sorted(got) == sorted(set(int(b) for b in ref.band))
    for j, row in got.items():
        sel = ref.band == j
        assert row["centre"] == pytest.approx(ref.centres[j], abs=1e-12)
        assert row["first_minute"] == int(ref.minutes[sel].min())
        assert row["last_minute"] == int(ref.minutes[sel].max())
        assert row["trips"] == int(sel.sum())
    # bands are disjoint minute intervals in cluster order
    ordered = [got[j] for j in sorted(got)]
    for a, b in zip(ordered, ordered[1:]):
        assert a["last_minute"] < b["first_minute"]


def test_assign_and_filter_bands(spark, case):
    data_dir, ref = case
    expected = [tuple(r) + (int(b),) for r, b in zip(ref.rows, ref.band)]
    assert_same_rows(spark_rows(jobs.assign_bands(spark, data_dir)), expected)
    assert_same_rows(spark_rows(jobs.filter_band(spark, data_dir)), [r for r in expected if r[-1] == 3])


def test_band_summary_and_distinct_bands(spark, case):
    data_dir, ref = case
    expected = []
    for j in sorted(set(int(b) for b in ref.band)):
        hours = np.array([r[5] for r, b in zip(ref.rows, ref.band) if b == j])
        expected.append((j, float(hours.max()), float(hours.min())))
    assert_same_rows(spark_rows(jobs.band_summary(spark, data_dir)), expected, digits=12)
    assert_same_rows(spark_rows(jobs.distinct_bands(spark, data_dir)), [(j,) for j, _, _ in expected])
    csv_rows = spark_rows(jobs.band_summary_csv(spark, data_dir))
    assert_same_rows(csv_rows, expected, digits=12)


def test_band_graphs(spark, case):
    data_dir, ref = case
    edges = [(b, u, v, w) for b, e in ref.edges.items() for (u, v), w in e.items()]
    assert_same_rows(spark_rows(jobs.od_edge_counts(spark, data_dir)), edges)
    assert_same_rows(spark_rows(jobs.unweighted_edges(spark, data_dir)), [e[:3] for e in edges])
    vertices = [(b, v) for b, vs in ref.vertices.items() for v in vs]
    assert_same_rows(spark_rows(jobs.vertex_union(spark, data_dir)), vertices)
    sources = {(b, u) for b, e in ref.edges.items() for (u, _v) in e}
    assert_same_rows(
        spark_rows(jobs.dangling_vertices(spark, data_dir)), [bv for bv in vertices if bv not in sources]
    )
    sizes = Counter(b for b, _ in vertices)
    assert_same_rows(
        spark_rows(jobs.uniform_vector(spark, data_dir)), [(b, n, 1.0 / n) for b, n in sizes.items()]
    )
    out = Counter()
    for b, u, _v, w in edges:
        out[(b, u)] += w
    assert_same_rows(
        spark_rows(jobs.transition_probabilities(spark, data_dir)),
        [(b, u, v, w / out[(b, u)]) for b, u, v, w in edges],
    )
    summary = []
    for b in sizes:
        e = ref.edges[b]
        summary.append(
            (
                b,
                int((ref.band == b).sum()),
                sizes[b],
                len(e),
                sum(1 for (u, v) in e if u == v),
                sum(1 for v in ref.vertices[b] if (b, v) not in sources),
            )
        )
    assert_same_rows(spark_rows(jobs.band_graph_summary(spark, data_dir)), summary)


def _rank_rows(ranks):
    return [(b, v, r) for (b, v), r in ranks.items()]


def test_zone_ranks_by_band_and_convergence(spark, case):
    data_dir, ref = case
    ranks, steps = ref.ranks()
    assert_same_rows(spark_rows(jobs.zone_ranks_by_band(spark, data_dir)), _rank_rows(ranks))
    conv = {r["cluster"]: r for r in jobs.pagerank_convergence(spark, data_dir).collect()}
    for b, (step, err) in steps.items():
        assert conv[b]["steps"] == step
        assert conv[b]["converged"]
        assert conv[b]["l1_change"] == pytest.approx(err, rel=1e-9)


def test_rank_variants_by_band(spark, case):
    data_dir, ref = case
    weighted, _ = ref.ranks(weighted=True)
    assert_same_rows(spark_rows(jobs.weighted_zone_ranks_by_band(spark, data_dir)), _rank_rows(weighted))
    undirected, _ = ref.ranks(undirected=True)
    assert_same_rows(
        spark_rows(jobs.undirected_zone_ranks_by_band(spark, data_dir)), _rank_rows(undirected)
    )
    residents = dict(
        run_sql(data_dir, "SELECT zone_id, max(value) FROM zone_vectors WHERE vector_name = 'residents' GROUP BY 1")[1]
    )
    personalized, _ = ref.ranks(p=residents)
    assert_same_rows(
        spark_rows(jobs.personalized_zone_ranks_by_band(spark, data_dir)), _rank_rows(personalized)
    )


def test_fixed_point_and_top_zones(spark, case):
    data_dir, ref = case
    exact, _ = ref.ranks(abs_tol=1e-14, max_iter=2000)
    got = {(r["cluster"], r["id"]): r["rank"] for r in jobs.pagerank_fixed_point(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for b in {b for b, _ in exact}:
        l1 = sum(abs(got[k] - exact[k]) for k in exact if k[0] == b)
        assert l1 <= 1e-5
        assert sum(v for k, v in got.items() if k[0] == b) == pytest.approx(1.0, abs=1e-9)
    ranks, _ = ref.ranks()
    top = spark_rows(jobs.top_zones_by_band(spark, data_dir))
    for b in {b for b, _ in ranks}:
        ordered = sorted(((-r, v) for (bb, v), r in ranks.items() if bb == b))[:10]
        mine = sorted((row for row in top if row[0] == b), key=lambda row: row[1])
        assert [row[1] for row in mine] == list(range(1, len(ordered) + 1))
        for row, (neg, _v) in zip(mine, ordered):
            assert row[3] == pytest.approx(-neg, rel=1e-12)


def _whole_history(data_dir):
    rows = run_sql(data_dir, CLEAN_TRIPS_SQL)[1]
    zones = [r[0] for r in run_sql(data_dir, "SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL")[1]]
    counts = Counter((r[0], r[1]) for r in rows)
    vertices = set(zones) | {u for u, _ in counts} | {v for _, v in counts}
    return rows, vertices, counts


def _vector(data_dir, name):
    return dict(
        run_sql(data_dir, f"SELECT zone_id, max(value) FROM zone_vectors WHERE vector_name = '{name}' GROUP BY 1")[1]
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_history_ranks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _rows, vertices, counts = _whole_history(data_dir)
    plain = {k: 1.0 for k in counts}

    def check(job, **options):
        x, step, _ = power_iteration(vertices, options.pop("edges", plain), **options)
        assert step is not None or options.get("max_iter") == 1
        assert_same_rows(spark_rows(getattr(jobs, job)(spark, data_dir)), list(x.items()))

    check("pagerank")
    check("pagerank_step", max_iter=1)
    check("pagerank_weighted", edges={k: float(w) for k, w in counts.items()})
    undirected = {}
    for u, v in counts:
        undirected[(u, v)] = undirected[(v, u)] = 1.0
    check("pagerank_undirected", edges=undirected)
    check("pagerank_personalized", p=_vector(data_dir, "residents"))
    check("pagerank_dangling", d=_vector(data_dir, "airport_focus"))
    prior = {k: v for k, v in _vector(data_dir, "prior_ranks").items() if k in vertices}
    check("pagerank_warm_start", x0=prior)


def test_pagerank_by_weekday(spark, sf001):
    rows, _, _ = _whole_history(sf001)
    zones = [r[0] for r in run_sql(sf001, "SELECT zone_id FROM zones")[1]]
    expected = []
    for day in range(7):
        counts = Counter((r[0], r[1]) for r in rows if r[3].weekday() == day)
        if not counts:
            continue
        vertices = set(zones) | {u for u, _ in counts} | {v for _, v in counts}
        x, step, _ = power_iteration(vertices, {k: 1.0 for k in counts})
        expected += [(day, v, r) for v, r in x.items()]
    assert_same_rows(spark_rows(jobs.pagerank_by_weekday(spark, sf001)), expected)


def test_missing_vertices_and_vector_validation(spark, case):
    data_dir, ref = case
    entries = run_sql(data_dir, "SELECT DISTINCT vector_name, zone_id FROM zone_vectors")[1]
    names = {n for n, _ in entries}
    have = {(n, z) for n, z in entries}
    expected = [
        (b, n, v) for b, vs in ref.vertices.items() for n in names for v in vs if (n, v) not in have
    ]
    assert_same_rows(spark_rows(jobs.missing_vertices(spark, data_dir)), expected)

    _rows, vertices, _ = _whole_history(data_dir)
    values = run_sql(data_dir, "SELECT vector_name, zone_id, max(value) FROM zone_vectors GROUP BY 1, 2")[1]
    expected = []
    for n in names:
        on = {z: v for name, z, v in values if name == n and z in vertices}
        missing = len(vertices) - len(on)
        negative = sum(1 for v in on.values() if v < 0)
        total = float(sum(on.values()))
        start_ok = negative == 0 and total > 0
        expected.append((n, missing, negative, total, start_ok, start_ok and missing == 0))
    assert_same_rows(spark_rows(jobs.vector_validation(spark, data_dir)), expected)


def test_top_zone_names_follow_top_zones(spark, sf0001):
    ids = {(r["cluster"], r["position"]): r["id"] for r in jobs.top_zones_by_band(spark, sf0001).collect()}
    named = jobs.top_zone_names_by_band(spark, sf0001).collect()
    assert {(r["cluster"], r["position"]): r["id"] for r in named} == ids
    zones = {
        r[0]: (r[1], r[2])
        for r in run_sql(sf0001, "SELECT zone_id, trim(borough), trim(zone_name) FROM zones")[1]
    }
    for r in named:
        assert (r["borough"], r["zone_name"]) == zones.get(r["id"], (None, None))


def test_seeded_kmeans_bands_and_ranks(spark, sf0001):
    rows = run_sql(sf0001, CLEAN_TRIPS_SQL)[1]
    bands = sorted(jobs.kmeans_fit(spark, sf0001).collect(), key=lambda r: r["cluster"])
    assert 1 <= len(bands) <= 7
    assert sum(r["trips"] for r in bands) == len(rows)
    assert [r["cluster"] for r in bands] == sorted(r["cluster"] for r in bands)
    for a, b in zip(bands, bands[1:]):
        assert a["centre"] < b["centre"]
        assert a["last_minute"] < b["first_minute"]
    ranks = jobs.seeded_kmeans_zone_ranks_by_band(spark, sf0001).collect()
    totals = Counter()
    for r in ranks:
        assert r["rank"] > 0
        totals[r["cluster"]] += r["rank"]
    assert set(totals) == {r["cluster"] for r in bands}
    for total in totals.values():
        assert total == pytest.approx(1.0, abs=1e-9)
