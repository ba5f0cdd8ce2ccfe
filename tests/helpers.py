"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "yellow_trips",
    "green_trips",
    "fhvhv_trips",
    "feed_files",
    "processed_files",
    "zones",
    "zone_vectors",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    return value


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9) -> None:
    a, e = multiset(actual, digits), multiset(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(actual)} actual vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )
