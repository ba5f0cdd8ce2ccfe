"""The landing-folder listing and the rules that decide which files to ingest.

A listing is a DataFrame with one row per folder entry:
``path string, modification_time timestamp_ntz, length bigint``. In production
it comes from :func:`list_folder`; a saved listing table works the same way.
Every rule is a column expression or a join, so a listing of any size stays
distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.config import BYTES_PER_MIB, MIN_FILE_BYTES, PROVIDERS
from tripgraph.folders import file_system

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
    ]
)


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder, with ``recursive`` also the folders below it, through the Hadoop file system.

    Unlike Spark's file sources this keeps every entry, hidden and empty ones
    included, so the admission rules below see what actually landed. Listing
    is one metadata call per folder, made by the Spark driver.
    """
    fs, path = file_system(spark, folder)
    folders, rows = [path], []
    while folders:
        # Hadoop's own recursive listing also asks for owners and block places, which costs more than all else.
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                if recursive:
                    folders.append(status.getPath())
                continue
            rows.append(
                (
                    status.getPath().toString(),
                    _millis_to_ntz(status.getModificationTime()),
                    int(status.getLen()),
                )
            )
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _millis_to_ntz(millis: int) -> dt.datetime:
    """File-system modification time (epoch milliseconds) as a wall-clock UTC time."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(millis))


def base_name(path: Column | str = "path") -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def size_mib(length: Column | str = "length") -> Column:
    """Bytes expressed in MiB as a double."""
    n = F.col(length) if isinstance(length, str) else length
    return n / F.lit(float(BYTES_PER_MIB))


def folder_entries(listing: DataFrame, folder: str) -> DataFrame:
    """Entries directly inside ``folder`` (exact, case-sensitive), with size in MiB.

    Hidden, empty, tiny and non-Parquet entries are all kept: this is the raw
    inventory, before any admission rule.
    """
    prefix = folder.rstrip("/") + "/"
    in_folder = F.concat(F.lit(prefix), base_name()) == F.col("path")
    return listing.where(in_folder).select("path", size_mib().alias("size_mib"))


def parquet_named() -> Column:
    """Ends in '.parquet' (lower case) and the base name does not start with '.'."""
    return F.col("path").endswith(".parquet") & ~base_name().startswith(".")


def large_enough(min_bytes: int = MIN_FILE_BYTES) -> Column:
    """At least ``min_bytes`` long; smaller downloads are error pages."""
    return F.col("length") >= F.lit(min_bytes)


def name_filtered(listing: DataFrame) -> DataFrame:
    return listing.where(parquet_named()).select("path")


def size_filtered(listing: DataFrame, min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    return listing.where(large_enough(min_bytes)).select("path", "length")


def period_pattern(year: int, month: int | None = None, providers=PROVIDERS) -> str:
    """Regular expression for the standard base name of provider files of a period."""
    months = f"{month:02d}" if month is not None else "0[1-9]|1[0-2]"
    return rf"^({'|'.join(providers)})_tripdata_{year:04d}-({months})\.parquet$"


def select_period(
    listing: DataFrame, year: int, month: int | None = None, providers=PROVIDERS
) -> DataFrame:
    """Entries named ``{provider}_tripdata_{YYYY}-{MM}.parquet`` for one year or month.

    Matching is exact and case-sensitive on the base name, in any folder, so
    hidden copies, '.PARQUET', '.crc' and '.tmp' entries never match. Sizes are
    not checked here. Adds ``provider`` and ``month`` columns.
    """
    pattern = period_pattern(year, month, providers)
    name = base_name()
    return (
        listing.where(name.rlike(pattern))
        .withColumn("provider", F.regexp_extract(name, pattern, 1))
        .withColumn("month", F.regexp_extract(name, pattern, 2).cast("int"))
    )


def unprocessed(listing: DataFrame, processed: DataFrame) -> DataFrame:
    """Parquet-named entries whose exact path no earlier ingest has taken.

    Identity is the full path string, so a file changed in place stays
    processed. Processed paths that are no longer listed are ignored.
    """
    return listing.where(parquet_named()).join(
        processed.select("path").where(F.col("path").isNotNull()), "path", "left_anti"
    )


def admitted_entries(
    listing: DataFrame, processed: DataFrame, min_bytes: int = MIN_FILE_BYTES
) -> DataFrame:
    """Listing rows the next ingest may read: new, Parquet-named, not hidden, not an error page."""
    return unprocessed(listing, processed).where(large_enough(min_bytes))


def admitted(
    listing: DataFrame, processed: DataFrame, min_bytes: int = MIN_FILE_BYTES
) -> DataFrame:
    """Admitted files as ``path, size_mib, modification_time``."""
    return admitted_entries(listing, processed, min_bytes).select(
        "path", size_mib().alias("size_mib"), "modification_time"
    )


def provider_of(path: Column | str = "path", providers=PROVIDERS) -> Column:
    """Provider named by a file's standard base name, or null."""
    pattern = rf"^({'|'.join(providers)})_tripdata_"
    extracted = F.regexp_extract(base_name(path), pattern, 1)
    return F.when(extracted != "", extracted)
