import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripgraph.functions.timeaxis import hour_from_minute, hour_of_week, minute_of_week, monday_weekday

CASES = [
    (dt.datetime(2024, 1, 1, 0, 0, 0), 0, 0.0),
    (dt.datetime(2024, 1, 1, 0, 0, 59), 0, 0.0),
    (dt.datetime(2024, 1, 3, 13, 30, 0), 2, 61.5),
    (dt.datetime(2024, 1, 6, 8, 20, 0), 5, 128.33333333333334),
    (dt.datetime(2024, 1, 7, 23, 59, 59), 6, 167.98333333333332),
]


def test_hour_of_week_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ts timestamp_ntz")
    rows = df.select(
        monday_weekday("ts").alias("wd"),
        hour_of_week("ts").alias("h"),
        minute_of_week("ts").alias("m"),
    ).collect()
    for (ts, wd, h), row in zip(CASES, rows):
        assert row["wd"] == wd
        assert row["h"] == h  # exact, bit for bit
        assert row["m"] == ts.weekday() * 1440 + ts.hour * 60 + ts.minute


def test_wall_clock_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        assert df.select(hour_of_week("ts")).first()[0] == 146.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_hour_from_minute_equals_hour_of_week(spark):
    df = spark.range(0, 10080).select(
        (F.lit(dt.datetime(2024, 1, 1)) + F.make_dt_interval(mins=F.col("id"))).cast("timestamp_ntz").alias("ts")
    )
    bad = df.where(hour_from_minute(minute_of_week("ts")) != hour_of_week("ts")).count()
    assert bad == 0
    assert df.select(F.min(hour_of_week("ts")), F.max(hour_of_week("ts"))).first()[1] < 168


@pytest.mark.parametrize("day,expected", [(dt.date(2024, 1, 1), 0), (dt.date(2024, 1, 7), 6), (dt.date(2023, 3, 1), 2)])
def test_monday_weekday_of_dates(spark, day, expected):
    assert spark.createDataFrame([(day,)], "d date").select(monday_weekday("d")).first()[0] == expected
