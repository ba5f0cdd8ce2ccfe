"""Groups of vertices that mostly exchange trips among themselves, by modularity.

The quality of a grouping is the share of trips that stay inside a group, less
the share that would stay if every vertex kept its numbers of trips out and in
but picked partners at random.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A change counts as an improvement if it raises the quality by more than this.
LEAST_GAIN = 5e-10


def _move_vertices(src: np.ndarray, dst: np.ndarray, weight: np.ndarray, group: np.ndarray) -> bool:
    """Move single vertices, in place, to the group that gains most until none gains; whether any moved.

    ``group`` gives each vertex a number below the number of vertices.
    ``weight`` holds each edge's share of all trips.
    """
    n = len(group)
    out, into = np.bincount(src, weight, n), np.bincount(dst, weight, n)
    group_out, group_into = np.bincount(group, out, n), np.bincount(group, into, n)
    members = np.bincount(group, minlength=n)
    other = src != dst
    ends = np.concatenate([src[other], dst[other]])
    order = np.argsort(ends, kind="stable")
    partners = np.concatenate([dst[other], src[other]])[order]
    weights = np.concatenate([weight[other], weight[other]])[order]
    first = np.searchsorted(ends[order], np.arange(n + 1))
    moved, waiting = False, True
    while waiting:
        waiting = False
        for v in range(n):
            own, near = group[v], slice(first[v], first[v + 1])
            group_out[own] -= out[v]
            group_into[own] -= into[v]
            members[own] -= 1
            gain = np.bincount(group[partners[near]], weights[near], n) - group_out * into[v] - group_into * out[v]
            # All empty groups are alike, and rounding must not tell them apart.
            gain[members == 0] = 0
            best = int(gain.argmax())
            if gain[best] > gain[own] + LEAST_GAIN:
                group[v], moved, waiting = best, True, True
            group_out[group[v]] += out[v]
            group_into[group[v]] += into[v]
            members[group[v]] += 1
    return moved


def group_vertices(src: np.ndarray, dst: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The group of each of ``n`` vertices; neither moving one nor merging two groups improves the grouping."""
    weight = weight / weight.sum()
    group = np.arange(n)
    while True:
        _move_vertices(src, dst, weight, group)
        names, group = np.unique(group, return_inverse=True)
        # Groups are the vertices of a smaller graph, where a move merges them.
        merged = np.arange(len(names))
        if not _move_vertices(group[src], group[dst], weight, merged):
            return group
        group = merged[group]


def communities(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., id, community)``: each vertex with the smallest id of its community.

    ``edges`` has one row per trip or other link, ``(group..., src, dst)``;
    each combination of ``group_cols`` is a graph of its own. Rows without one
    of the ends are ignored. The links are counted per pair of ends first. Only
    these counts of a graph meet in one task, so its memory grows with the
    number of linked pairs, never with the number of links.
    """
    group_cols = list(group_cols)
    ends = [F.col(c).cast("long").alias(c) for c in ("src", "dst")]
    pairs = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy(*group_cols, *ends)
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def run(graph: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that the same counts always give the same groups.
        graph = graph.sort_values(["src", "dst"])
        ids, place = np.unique(np.concatenate([graph["src"], graph["dst"]]), return_inverse=True)
        src, dst = place[: len(graph)], place[len(graph) :]
        group = group_vertices(src, dst, graph["n"].to_numpy(float), len(ids))
        _, first = np.unique(group, return_index=True)
        keys = {c: [graph[c].iloc[0]] * len(ids) for c in group_cols}
        return pd.DataFrame({**keys, "id": ids, "community": ids[first][group]})

    keys = "".join(f"`{c}` {pairs.schema[c].dataType.simpleString()}, " for c in group_cols)
    return pairs.groupBy(*group_cols).applyInPandas(run, f"{keys}id long, community long")
