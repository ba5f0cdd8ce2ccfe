import datetime as dt
import uuid

from tests.helpers import assert_same_rows
from tripgraph import jobs
from tripgraph.operators.cleaning import clean_trips

T0 = dt.datetime(2024, 1, 2, 9, 15)
SCHEMA = (
    "PULocationID int, DOLocationID int, fare_amount double, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz"
)


def part(spark, i):
    # Made-up trip rows: a repeat, a late 2002 clock-fault pickup and a null zone.
    rows = [
        (i % 5 + 1, 7, 12.5, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, minutes=20)),
        (i % 5 + 1, 7, 12.5, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, minutes=20)),
        (3, 3, -1.0, dt.datetime(2002, 5, 1, 0, 1), dt.datetime(2002, 5, 1, 0, 2)),
        (None, 4, 1.0, T0, T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def write_parts(spark, folder, indices):
    for i in indices:
        part(spark, i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/yellow_part{i:03d}")


def expected(spark, indices):
    rows = []
    for i in indices:
        rows += [tuple(r) for r in clean_trips([("yellow", part(spark, i))]).collect()]
    return rows


def test_streams_read_tables_stored_as_folders(spark, tmp_path, sf0001):
    for name in ("yellow_trips", "green_trips", "fhvhv_trips"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.streaming_od_counts(spark, str(tmp_path)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in jobs.od_trip_matrix(spark, sf0001).collect()])
