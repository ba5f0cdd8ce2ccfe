"""Communities can't be improved by moving a vertex or merging two groups, checked with exact integers."""

from collections import defaultdict

import numpy as np
import pytest

from tests.brute import BandReference
from tests.helpers import spark_rows
from tripgraph import jobs
from tripgraph.operators.communities import communities


def best_gain(counts: dict[tuple[int, int], int], group: dict[int, int]) -> float:
    """The most that moving one vertex or merging two groups adds to the quality."""
    ids, names = sorted(group), sorted(set(group.values()))
    at, total = {v: i for i, v in enumerate(ids)}, sum(counts.values())
    trips = np.zeros((len(ids), len(ids)), object)
    for (u, v), n in counts.items():
        trips[at[u], at[v]] += n
    held = np.array([[int(group[v] == g) for g in [*names, None]] for v in ids], object)
    out, into = trips.sum(axis=1), trips.sum(axis=0)
    # Trips between the parts less what chance lets expect, both times the square of all trips.
    between = (trips + trips.T) * total - np.outer(out, into) - np.outer(into, out)
    to_group = between @ held
    own = [names.index(group[v]) for v in ids]
    rows = range(len(ids))
    moves = to_group - (to_group[rows, own] - between[rows, rows])[:, None]
    moves[rows, own] = 0
    merges = held.T @ to_group
    np.fill_diagonal(merges, 0)
    return max(moves.max(), merges.max()) / total**2


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_zone_communities_by_band(spark, request, name):
    folder = request.getfixturevalue(name)
    bands = defaultdict(dict)
    for cluster, zone, community in spark_rows(jobs.zone_communities_by_band(spark, folder)):
        assert zone not in bands[cluster]
        bands[cluster][zone] = community
    edges = BandReference(folder).edges
    assert bands.keys() == edges.keys()
    for band, counts in edges.items():
        group = bands[band]
        assert group.keys() == {v for pair in counts for v in pair}
        assert all(group[c] == c and c <= v for v, c in group.items())
        assert best_gain(counts, group) <= 1e-9


def test_two_circles_of_friends(spark):
    # Two dense groups with a single link between them, a vertex that only links with itself, and odd rows.
    left, right = [1, 2, 3, 4], [7, 8, 9]
    pairs = [(a, b) for part in (left, right) for a in part for b in part if a != b] + [(4, 7), (20, 20)]
    rows = [(g, a, b, "x") for g in ("a", None) for a, b in pairs] + [("a", None, 5, "x"), ("a", 6, None, "x")]
    edges = spark.createDataFrame(rows, "g string, src int, dst int, community string")
    expected = {(v, min(part)) for part in (left, right, [20]) for v in part}
    once = spark_rows(communities(edges, ["g"]))
    assert len(once) == 16 and {r[1:] for r in once} == expected
    assert sorted(spark_rows(communities(edges.union(edges), ["g"])), key=str) == sorted(once, key=str)
    assert {tuple(r) for r in spark_rows(communities(edges))} == expected
    assert communities(edges.limit(0), ["g"]).count() == 0
