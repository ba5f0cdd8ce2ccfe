"""Constants that define the data model and the default job settings."""

from __future__ import annotations

from pyspark.sql import types as T

# The three trip providers and the catalog name of each provider's raw table.
PROVIDERS: tuple[str, ...] = ("yellow", "green", "fhvhv")


def provider_table(provider: str) -> str:
    """Name of the raw trip table of one provider."""
    return f"{provider}_trips"


# Raw column names accepted for each cleaned column, in order of preference:
# the first name present in a provider's schema supplies the column.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "PULocationID": ("PULocationID",),
    "DOLocationID": ("DOLocationID",),
    "base_passenger_fare": ("base_passenger_fare", "fare_amount"),
    "pickup_datetime": ("pickup_datetime", "lpep_pickup_datetime", "tpep_pickup_datetime"),
    "dropoff_datetime": ("dropoff_datetime", "lpep_dropoff_datetime", "tpep_dropoff_datetime"),
}

# Target type of each cleaned column.
TARGET_TYPES: dict[str, T.DataType] = {
    "PULocationID": T.LongType(),
    "DOLocationID": T.LongType(),
    "base_passenger_fare": T.DoubleType(),
    "pickup_datetime": T.TimestampNTZType(),
    "dropoff_datetime": T.TimestampNTZType(),
}

BASE_COLUMNS: tuple[str, ...] = tuple(COLUMN_ALIASES)

# Column order of the cleaned trip table.
CLEAN_COLUMNS: tuple[str, ...] = BASE_COLUMNS + ("pickup_hour_of_week", "dropoff_hour_of_week")

CLEAN_SCHEMA = T.StructType(
    [T.StructField(name, TARGET_TYPES[name]) for name in BASE_COLUMNS]
    + [
        T.StructField("pickup_hour_of_week", T.DoubleType()),
        T.StructField("dropoff_hour_of_week", T.DoubleType()),
    ]
)

# Feed rules.
MIN_FILE_BYTES = 1000  # smaller downloads are error pages, not data files
BATCH_BUDGET_MIB = 1000.0  # an ingest batch stays strictly below this total
BYTES_PER_MIB = 1048576

# Analysis defaults.
NUM_BANDS = 7
MINUTES_PER_WEEK = 7 * 24 * 60
BAND_MAX_STEPS = 20
BAND_TOLERANCE_HOURS = 1e-4
PAGERANK_ALPHA = 0.85
PAGERANK_TOL = 1e-6
PAGERANK_MAX_ITER = 100

# Output file headers.
BAND_SUMMARY_HEADER = ("Cluster", "Max Pickup Hour of Week", "Min Pickup Hour of Week")
RANK_FILE_HEADER = ("Key", "Value")
