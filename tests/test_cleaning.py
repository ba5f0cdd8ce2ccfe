import datetime as dt
import warnings

from pyspark.sql import types as T

from tripgraph.operators.cleaning import (
    UnresolvedColumnWarning,
    clean_trips,
    cleaning_rejects,
    resolve_aliases,
    schema_resolution,
)

TS = dt.datetime(2024, 1, 3, 13, 30)
TS2 = dt.datetime(2024, 1, 3, 14, 0)


def yellow_like(spark, rows):
    schema = (
        "PULocationID int, DOLocationID int, fare_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, extra string, source_file string"
    )
    return spark.createDataFrame(rows, schema)


def test_drops_only_incomplete_rows(spark):
    rows = [
        (1, 2, 5.0, TS, TS2, None, "f"),  # null extra column: kept
        (None, 2, 5.0, TS, TS2, "x", "f"),
        (1, None, 5.0, TS, TS2, "x", "f"),
        (1, 2, None, TS, TS2, "x", "f"),
        (1, 2, float("nan"), TS, TS2, "x", "f"),
        (1, 2, 5.0, None, TS2, "x", "f"),
        (1, 2, 5.0, TS, None, "x", "f"),
        (1, 2, -3.0, TS2, TS, "x", "f"),  # negative fare, reversed times: kept
        (1, 2, -3.0, TS2, TS, "x", "f"),  # duplicate: kept
        (264, 265, 0.0, TS, TS, "x", "f"),  # undeclared zones: kept
    ]
    out = clean_trips([("yellow", yellow_like(spark, rows))]).collect()
    assert len(out) == 4
    assert out[0]["pickup_hour_of_week"] == 61.5 and out[0]["dropoff_hour_of_week"] == 62.0
    reasons = sorted(r["reason"] for r in cleaning_rejects([("yellow", yellow_like(spark, rows))]).collect())
    assert reasons == sorted(
        [
            "PULocationID null",
            "DOLocationID null",
            "base_passenger_fare null",
            "base_passenger_fare NaN",
            "pickup_datetime null",
            "dropoff_datetime null",
        ]
    )


def test_first_alias_wins_without_fallback(spark):
    df = spark.createDataFrame(
        [(1, 2, None, 7.0, TS, TS2), (1, 2, 4.0, 7.0, TS, TS2)],
        "PULocationID long, DOLocationID long, base_passenger_fare double, fare_amount double, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    out = clean_trips([("fhvhv", df)]).collect()
    assert [r["base_passenger_fare"] for r in out] == [4.0]


def test_missing_alias_warns_and_drops_everything(spark):
    df = spark.createDataFrame(
        [(1, 2, TS, TS2)],
        "PULocationID long, DOLocationID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = clean_trips([("fhvhv", df)]).collect()
    assert out == []
    assert any(issubclass(w.category, UnresolvedColumnWarning) for w in caught)
    res = {r["target_column"]: r for r in schema_resolution(spark, [("fhvhv", df)]).collect()}
    assert res["base_passenger_fare"]["source_column"] is None
    assert res["PULocationID"]["source_type"] == "bigint"


def test_case_insensitive_names_unless_strict(spark):
    df = spark.createDataFrame(
        [(1, 2, 3.0, TS, TS2)],
        "PUlocationID long, DOLocationID long, fare_amount double, "
        "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz",
    )
    assert len(clean_trips([("green", df)]).collect()) == 1
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert clean_trips([("green", df)], strict=True).collect() == []
    res = {r["target_column"]: r["source_column"] for r in schema_resolution(spark, [("green", df)]).collect()}
    assert res["PULocationID"] == "PUlocationID"


def test_bad_ids_become_null_and_doubles_truncate(spark):
    df = spark.createDataFrame(
        [("x", 2.7, 1.0, TS, TS2), ("3", -2.7, 1.0, TS, TS2), ("4", float("nan"), 1.0, TS, TS2),
         ("5", float("inf"), 1.0, TS, TS2), ("6", 1e30, 1.0, TS, TS2)],
        "PULocationID string, DOLocationID double, fare_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    got = [(r["PULocationID"], r["DOLocationID"]) for r in resolve_aliases([("yellow", df)]).collect()]
    assert got == [(None, 2), (3, -2), (4, None), (5, None), (6, None)]
    assert [(r["PULocationID"], r["DOLocationID"]) for r in clean_trips([("yellow", df)]).collect()] == [(3, -2)]


def test_zoned_timestamps_keep_session_wall_clock(spark):
    df = spark.createDataFrame(
        [(1, 2, 3.0, TS, TS2)],
        T.StructType(
            [
                T.StructField("PULocationID", T.LongType()),
                T.StructField("DOLocationID", T.LongType()),
                T.StructField("fare_amount", T.DoubleType()),
                T.StructField("tpep_pickup_datetime", T.TimestampType()),
                T.StructField("tpep_dropoff_datetime", T.TimestampType()),
            ]
        ),
    )
    row = clean_trips([("yellow", df)]).first()
    assert row["pickup_datetime"] == TS
    assert row["pickup_hour_of_week"] == 61.5
