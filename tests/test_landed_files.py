"""Landed files count whatever their names and folders are."""

import pytest

from tripgraph import jobs
from tripgraph.sources.trips import ParquetFileTripSource

TRIP = (
    "timestamp_ntz'2023-01-02 00:00:00' AS {p}pickup_datetime, timestamp_ntz'2023-01-02 01:00:00' AS {p}dropoff_datetime, "
    "CAST(id % 7 AS {t}) AS PULocationID, CAST(2 AS {t}) AS DOLocationID"
)


def land(spark, tmp_path, target, select, rows=3):
    """Write one Parquet file under exactly this name."""
    made = tmp_path / "made" / str(abs(hash(str(target))))
    spark.range(rows).selectExpr(*select.split("; ")).coalesce(1).write.parquet(str(made))
    target.parent.mkdir(parents=True, exist_ok=True)
    next(p for p in made.iterdir() if p.name.startswith("part-")).rename(target)


def test_other_names_and_spaces_are_read(spark, tmp_path):
    folder = tmp_path / "new files+1"
    row = "SELECT timestamp_ntz'2023-01-02 00:00:00' AS lpep_pickup_datetime, 1D AS PULocationID"
    spark.sql(row).write.parquet(str(folder))
    path = next(p for p in folder.iterdir() if p.name.startswith("part-"))
    [(provider, rows)] = ParquetFileTripSource(spark).frames_of_files([f"file:{path}"])
    assert provider == "green"
    assert [r.source_file for r in rows.collect()] == [f"file:{path}"]


def columns(prefix, kind="bigint", fare="fare_amount"):
    return TRIP.format(p=prefix, t=kind).replace(", ", "; ") + f"; 9D AS {fare}"


def test_followed_folder_takes_each_file_once(spark, sf0001, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    for month in (1, 2):
        rows = (
            f"SELECT timestamp_ntz'2023-0{month}-02 00:00:00' + make_dt_interval(0, id) AS lpep_pickup_datetime, "
            f"timestamp_ntz'2023-0{month}-02 01:00:00' + make_dt_interval(0, id) AS lpep_dropoff_datetime, "
            "id % 7 + 1 AS PULocationID, id % 5 + 1 AS DOLocationID, 1D AS trip_distance, 9D AS fare_amount FROM range(150)"
        )
        spark.sql(rows).coalesce(1).write.mode("append").parquet(str(landing))
        for _ in range(2):
            ranks = jobs.follow_folder(spark, sf0001, str(landing), state)
            totals = ranks.groupBy("cluster").sum("rank").collect()
            assert totals and all(abs(r[1] - 1) < 1e-6 for r in totals)
            # The second time a new catalog finds the stored trips by their folder alone.
            stored = spark.read.parquet(f"{state}/trips").count()
            assert stored == 150 * month
            for table in spark.catalog.listTables():
                if table.name.startswith("followed_"):
                    spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {table.name}")
