"""Reading the project's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgraph.config import PROVIDERS, provider_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_provider_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw trip table of each provider, each with its own schema."""
    return {p: read_table(spark, data_dir, provider_table(p)) for p in PROVIDERS}


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def read_zone_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_vectors")


def read_feed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of the landing folders: path, modification_time, length."""
    return read_table(spark, data_dir, "feed_files")


def read_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths that an earlier ingest already took."""
    return read_table(spark, data_dir, "processed_files")
