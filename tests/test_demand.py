"""Zone profiles, flows, balance, forecast and splits of the week against plain computations over every row."""

import datetime as dt
import itertools
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute import BandReference, cleaned_rows, declared
from tests.helpers import assert_same_rows, run_sql, spark_rows
from tripgraph import jobs
from tripgraph.operators.bands import best_splits
from tripgraph.operators.clustering import fit_centres
from tripgraph.operators.medians import grouped_medians


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_groups(features, start, max_steps=20, tol=1e-4):
    centres = np.array(start, float)
    for _ in range(max_steps):
        near = np.argmin(((features[:, None] - centres) ** 2).sum(axis=2), axis=1)
        moved = centres.copy()
        for g in set(near):
            moved[g] = features[near == g].mean(axis=0)
        way = np.sqrt(((moved - centres) ** 2).sum(axis=1)).max()
        centres = moved
        if way <= tol:
            break
    return np.argmin(((features[:, None] - centres) ** 2).sum(axis=2), axis=1)


def test_zone_demand_groups(spark, folder):
    ref = BandReference(folder)
    counts = defaultdict(Counter)
    for row, band in zip(ref.rows, ref.band):
        counts[row[0]][int(band)] += 1
    ids = sorted(counts, key=lambda z: (-counts[z].total(), z))
    features = np.array([[counts[z][j] / counts[z].total() for j in range(7)] for z in ids])
    groups = plain_groups(features, features[:7])
    expected = [(z, counts[z].total(), int(g)) for z, g in zip(ids, groups)]
    assert_same_rows(spark_rows(jobs.zone_demand_groups(spark, folder)), expected)


def test_centres_over_chosen_columns(spark):
    rows = [(0, 0.0, 5, "a"), (1, 0.0, 7, "b"), (10, 1.0, 6, "c"), (11, 1.0, 6, "d"), (5, None, 6, "e"), (5, float("nan"), 6, "f")]
    points = spark.createDataFrame(rows, "x int, y double, z int, _here string")
    fitted = fit_centres(points, ["x", "y"], [[0, 0], [9, 9], [100, 100]])
    assert fitted.converged and fitted.centres == [[0.5, 0.0], [10.5, 1.0], [100, 100]]
    points = points.withColumnRenamed("_here", "name")
    got = {r.name: r.g for r in fitted.assign(points, "g").collect()}
    assert got == {"a": 0, "b": 0, "c": 1, "d": 1, "e": None, "f": None}
    tie = spark.createDataFrame([(5.5, 0.5)], "x double, y double")
    assert fitted.assign(tie, "g").first().g == 0
    assert fit_centres(points.limit(0), ["x"], []).assign(points, "g").where("g IS NOT NULL").isEmpty()
    assert fit_centres(points.limit(0), ["x"], [[3]]).centres == [[3]]


def test_borough_flows_by_band(spark, folder):
    ref = BandReference(folder)
    borough = dict(run_sql(folder, "SELECT zone_id, borough FROM zones")[1])
    fares = defaultdict(list)
    for row, band in zip(ref.rows, ref.band):
        fares[int(band), borough.get(row[0]), borough.get(row[1])].append(row[2])
    expected = [(*key, len(f), round(sum(f), 4), statistics.median(f)) for key, f in fares.items()]
    got = [(*r[:4], round(r[4], 4), r[5]) for r in jobs.borough_flows_by_band(spark, folder).collect()]
    assert_same_rows(got, expected, digits=3)


def test_medians_of_large_and_null_groups(spark):
    rng = np.random.default_rng(1)
    rows = [("a", float(x)) for x in rng.integers(-50, 50, 3001)] + [(None, float(x)) for x in rng.normal(size=400)]
    rows += [("b", 1.0), ("b", 2.0), ("c", -0.0)]
    expected = defaultdict(list)
    for group, value in rows:
        expected[group].append(value)
    table = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.rows, r.median) for r in grouped_medians(table, ["g"], "v").collect()}
    assert got == {g: (len(v), statistics.median(v)) for g, v in expected.items()}
    assert grouped_medians(table.limit(0), ["g"], "v").isEmpty()


def test_zone_vehicle_balance(spark, folder):
    departures, arrivals = Counter(), Counter()
    rows = cleaned_rows(folder)
    for r in rows:
        departures[r[0], int(r[5])] += 1
        arrivals[r[1], int(r[6])] += 1
    expected = []
    for zone in {*declared(folder), *(r[0] for r in rows), *(r[1] for r in rows)}:
        balance = 0
        for hour in range(168):
            d, a = departures[zone, hour], arrivals[zone, hour]
            balance += a - d
            expected.append((zone, hour, d, a, balance))
    assert_same_rows(spark_rows(jobs.zone_vehicle_balance(spark, folder)), expected)


def test_pickup_forecast(spark, folder):
    start, week = dt.datetime(2024, 7, 25), dt.timedelta(weeks=1)
    rows = cleaned_rows(folder)
    cells = Counter((r[0], int(r[5])) for r in rows if start <= r[3] < start + week)
    recent = Counter((r[0], int(r[5])) for r in rows if start - 3 * week <= r[3] < start)
    zones = {*declared(folder), *(r[0] for r in rows if r[3] < start)}
    got = {(r.id, r.hour_of_week): (r.forecast, r.actual) for r in jobs.pickup_forecast(spark, folder).collect()}
    assert set(got) == set(itertools.product(zones, range(168)))
    assert all(forecast >= 0 and actual == cells[key] for key, (forecast, actual) in got.items())
    error = sum((forecast - actual) ** 2 for forecast, actual in got.values())
    plain = sum((recent[key] / 3 - cells[key]) ** 2 for key in got)
    assert error < 0.9 * plain
    total = sum(cells[key] for key in got)
    assert abs(sum(forecast for forecast, _ in got.values()) - total) < 0.25 * total


def test_best_splits_equal_all_splits():
    rng = np.random.default_rng(0)
    minutes = np.sort(rng.choice(10_080, 9, replace=False))
    counts = rng.integers(1, 50, 9)

    def cost(a, b):
        m, w = minutes[a:b] / 60, counts[a:b]
        return float((w * (m - np.average(m, weights=w)) ** 2).sum())

    found = best_splits(minutes, counts, 12)
    for k, (least, first) in enumerate(found, start=1):
        tries = [[0, *cut, 9] for cut in itertools.combinations(range(1, 9), min(k, 9) - 1)]
        assert least == pytest.approx(min(sum(cost(a, b) for a, b in zip(t, t[1:])) for t in tries), rel=1e-9, abs=1e-9)
        bounds = [*np.searchsorted(minutes, first), 9]
        assert sum(cost(a, b) for a, b in zip(bounds, bounds[1:])) == pytest.approx(least, abs=1e-6)
    assert [least for least, _ in found[8:]] == [0] * 4


def test_band_fit_is_no_worse_than_the_bands(spark, folder):
    fits = {r.k: r.cost for r in jobs.band_fit_by_count(spark, folder).collect()}
    ref = BandReference(folder)
    hours = np.array([r[5] for r in ref.rows])
    assert sorted(fits.values(), reverse=True) == [fits[k] for k in range(1, 13)]
    assert fits[1] == pytest.approx(((hours - hours.mean()) ** 2).sum())
    assert fits[7] <= sum(((hours[ref.band == b] - hours[ref.band == b].mean()) ** 2).sum() for b in set(ref.band)) + 1e-6


def test_create_table_reports_columns(spark, folder):
    rows = jobs.create_table(spark, folder).collect()
    assert [r.position for r in rows] == list(range(1, 8))
    assert {(r.rows_created, r.rows_kept) for r in rows} == {(0, len(cleaned_rows(folder)))}
    assert [r.data_type for r in rows] == ["bigint"] * 2 + ["double"] + ["timestamp_ntz"] * 2 + ["double"] * 2
