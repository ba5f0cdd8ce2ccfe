"""Independent, single-machine reference computations for small test inputs.

Cleaned rows come from the DuckDB reference SQL; bands, graphs and ranks are
then computed directly from every row with numpy, without histograms,
DataFrames or grouping tricks, so the Spark jobs can be checked against them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.helpers import run_sql
from tripgraph.reference_sql import CLEAN_COLUMNS_SQL, CLEANED_ROWS, HARMONISED_ROWS

CLEANED_WITH_FILES = f"WITH {HARMONISED_ROWS}, {CLEANED_ROWS} SELECT {CLEAN_COLUMNS_SQL}, source_file FROM clean"


def cleaned_rows(data_dir: str, files: set[str] | None = None) -> list[tuple]:
    """Cleaned rows (seven columns), optionally only those of the given source files."""
    rows = run_sql(data_dir, CLEANED_WITH_FILES)[1]
    return [r[:7] for r in rows if files is None or r[7] in files]


def declared(data_dir: str) -> list[int]:
    return [r[0] for r in run_sql(data_dir, "SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL")[1]]


def minute_of(ts) -> int:
    return ts.weekday() * 1440 + ts.hour * 60 + ts.minute


def lloyd_rows(minutes: list[int], k: int = 7, max_steps: int = 20, tol: float = 1e-4):
    """Lloyd's k-means over every point (one per trip); returns final centres and steps."""
    m = np.asarray(minutes, dtype=np.int64)
    h = (m // 60).astype(float) + (m % 60) / 60.0
    c = [(j + 0.5) * 24.0 for j in range(k)]
    steps = 0
    for steps in range(1, max_steps + 1):
        band = np.argmin(np.abs(h[:, None] - np.array(c)[None, :]), axis=1)
        new = list(c)
        for j in range(k):
            sel = band == j
            if sel.any():
                new[j] = int(m[sel].sum()) / (60 * int(sel.sum()))
        shift = max(abs(a - b) for a, b in zip(new, c))
        c = new
        if shift <= tol:
            break
    return c, steps


def band_of(hours: np.ndarray, centres: list[float]) -> np.ndarray:
    return np.argmin(np.abs(hours[:, None] - np.array(centres)[None, :]), axis=1)


def power_iteration(
    vertices, edges, alpha=0.85, tol=1e-6, max_iter=100, p=None, d=None, x0=None, abs_tol=None
):
    """Ranks by the stated recurrence; ``edges`` maps (u, v) -> weight."""
    ids = sorted(vertices)
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = defaultdict(float)
    for (u, _v), w in edges.items():
        out[u] += w
    src = np.array([pos[u] for (u, _v) in edges], dtype=np.int64)
    dst = np.array([pos[v] for (_u, v) in edges], dtype=np.int64)
    prob = np.array([w / out[u] for (u, _v), w in edges.items()], dtype=float)
    dangling = np.array([out.get(v, 0.0) == 0 for v in ids])

    def vec(values):
        if values is None:
            return np.full(n, 1.0 / n)
        arr = np.array([values.get(v, 0.0) for v in ids], dtype=float)
        return arr / arr.sum()

    pv = vec(p)
    dv = pv if d is None else vec(d)
    x = vec(x0)
    for step in range(1, max_iter + 1):
        new = np.zeros(n)
        np.add.at(new, dst, alpha * x[src] * prob)
        new += alpha * x[dangling].sum() * dv + (1 - alpha) * pv
        err = np.abs(new - x).sum()
        x = new
        if err < (abs_tol if abs_tol is not None else n * tol):
            return dict(zip(ids, x)), step, err
    return dict(zip(ids, x)), None, err


class BandReference:
    """Bands, band graphs and ranks of one data folder, computed row by row."""

    def __init__(self, data_dir: str, files: set[str] | None = None):
        rows = cleaned_rows(data_dir, files)
        self.rows = rows
        self.declared = declared(data_dir)
        minutes = [minute_of(r[3]) for r in rows]
        self.centres, self.steps = lloyd_rows(minutes)
        hours = np.array([r[5] for r in rows], dtype=float)
        self.band = band_of(hours, self.centres) if rows else np.array([], dtype=int)
        self.minutes = np.array(minutes, dtype=np.int64)
        self.edges = defaultdict(lambda: defaultdict(int))
        for r, b in zip(rows, self.band):
            self.edges[int(b)][(r[0], r[1])] += 1
        self.vertices = {
            b: set(self.declared) | {u for u, _ in e} | {v for _, v in e} for b, e in self.edges.items()
        }

    def ranks(self, weighted=False, undirected=False, **options):
        out, steps = {}, {}
        for b, e in self.edges.items():
            edges = self.graph_edges(e, weighted, undirected)
            x, step, err = power_iteration(self.vertices[b], edges, **options)
            steps[b] = (step, err)
            for v, r in x.items():
                out[(b, v)] = r
        return out, steps

    @staticmethod
    def graph_edges(e, weighted=False, undirected=False):
        if undirected:
            pairs = {(min(u, v), max(u, v)) for (u, v) in e}
            arcs = {}
            for a, b in pairs:
                arcs[(a, b)] = 1.0
                arcs[(b, a)] = 1.0
            return arcs
        return {k: (float(w) if weighted else 1.0) for k, w in e.items()}
