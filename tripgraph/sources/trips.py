"""Raw trip rows of the three providers, as stored or as landed files.

Both sources yield ``(provider, DataFrame)`` pairs: raw rows with the
provider's own column names and types plus a ``source_file`` column naming the
file each row came from. Nothing forces a common schema on the providers: cleaning resolves each
provider's columns from its own schema.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.config import COLUMN_ALIASES
from tripgraph.session import new_work_path
from tripgraph.folders import file_system

# A list of up to so many files is a filter that the Parquet reader uses to skip
# row groups of other files; a longer one is joined.
LISTED_FILES = 1000


class UnreadableFileWarning(UserWarning):
    """A landed file has the name of a Parquet file but can't be read as one."""


def rows_of_file_table(df: DataFrame, files: DataFrame, file_col: str = "path") -> DataFrame:
    """Rows of ``df`` whose ``source_file`` is in the ``files`` table, of any length.

    Adaptive execution sends the list to every task if it is small when it runs.
    """
    chosen = files.select(F.col(file_col).alias("source_file"))
    return df.join(chosen, "source_file", "left_semi")


def rows_of_files(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Rows of ``df`` whose ``source_file`` is one of ``paths``."""
    wanted = sorted(set(paths))
    if len(wanted) <= LISTED_FILES:
        return df.where(F.col("source_file").isin(wanted))
    return rows_of_file_table(df, df.sparkSession.createDataFrame([(p,) for p in wanted], "path string"))


class TableTripSource:
    """Raw rows already landed as one table per provider with a ``source_file`` column."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)

    def providers(self) -> list[str]:
        return list(self.tables)

    def all_frames(self) -> list[tuple[str, DataFrame]]:
        return list(self.tables.items())

    def frames_of_files(self, paths: Iterable[str]) -> list[tuple[str, DataFrame]]:
        """Rows whose ``source_file`` is one of ``paths``."""
        return [(p, rows_of_files(df, paths)) for p, df in self.tables.items()]

    def frames_of_file_table(self, files: DataFrame, file_col: str = "path") -> list[tuple[str, DataFrame]]:
        """Rows of the files listed in a DataFrame, which may be long."""
        return [(p, rows_of_file_table(df, files, file_col)) for p, df in self.tables.items()]


def as_pattern(path: str) -> str:
    """``path`` for Spark's readers, which take brackets, braces, stars and question marks for patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def provider_of_columns(names: Iterable[str]) -> str:
    """The provider whose pickup column is among ``names``; high-volume trips carry no prefix."""
    lower = {name.lower() for name in names}
    if "tpep_pickup_datetime" in lower:
        return "yellow"
    return "green" if "lpep_pickup_datetime" in lower else "fhvhv"


class ParquetFileTripSource:
    """Raw rows read straight from landed Parquet files, whatever they are called.

    Files are grouped by schema and each group is scanned once. Spark merges the
    schemas of a whole group in one job whose tasks read the footers. A group
    whose types conflict, or in which one cleaned column has several sources,
    is halved until its parts agree, so the number of such jobs follows the
    number of schemas and not that of files. A column that only some files of a
    group lack reads as null there, which drops their rows as its absence does.

    Files that can't be read are left out with an :class:`UnreadableFileWarning`
    and listed in ``unreadable``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.unreadable: set[str] = set()
        self._copies = ""

    def frames_of_files(self, paths: Iterable[str]) -> list[tuple[str, DataFrame]]:
        self.unreadable = set()
        # Names only suggest which files may be alike; neighbours by name mostly are.
        ordered = sorted(set(paths), key=lambda p: (p.rsplit("/", 1)[-1], p))
        guess: dict[str, list[str]] = {}
        for path in ordered:
            guess.setdefault(path.rsplit("/", 1)[-1].split("_")[0] if "_tripdata_" in path else "", []).append(path)
        frames = [frame for group in guess.values() for frame in self._frames(group)]
        return [(provider_of_columns(df.columns), df.withColumn("source_file", self._source_file())) for df in frames]

    def _frames(self, paths: list[str]) -> list[DataFrame]:
        try:
            merged = self.spark.read.option("mergeSchema", "true").parquet(*map(as_pattern, map(self._visible, paths)))
            if len(paths) == 1 or self._agree(merged.columns):
                return [merged]
        except (PySparkException, Py4JJavaError) as error:
            if len(paths) == 1:
                warnings.warn(f"{paths[0]} is left out: {str(error)[:200]}", UnreadableFileWarning, stacklevel=2)
                self.unreadable.add(paths[0])
                return []
        half = len(paths) // 2
        return self._frames(paths[:half]) + self._frames(paths[half:])

    @staticmethod
    def _agree(columns: list[str]) -> bool:
        names = {c.lower() for c in columns}
        return all(sum(alias.lower() in names for alias in aliases) <= 1 for aliases in COLUMN_ALIASES.values())

    def _visible(self, path: str) -> str:
        """``path``, or a copy of the file if its name starts with an underscore: Spark's readers hide such files."""
        folder, _, name = path.rpartition("/")
        if not name.startswith("_"):
            return path
        if not self._copies:
            _, work = file_system(self.spark, new_work_path(self.spark, "landed-copies"))
            self._copies = work.toString()
        fs, start = file_system(self.spark, path)
        target = f"{self._copies}{re.sub('^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?', '', folder)}/copy{name}"
        fs_to, end = file_system(self.spark, target)
        if not fs_to.exists(end):
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, start, fs_to, end, False, conf)
            self._scheme = start.toString()[: -len(start.toUri().getPath())]
        return target

    def _source_file(self) -> Column:
        """The file's path as listed."""
        # Spark percent-encodes this path; the listing does not.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        if not self._copies:
            return path
        original = F.regexp_replace(F.substr(path, F.lit(len(self._copies) + 1)), "/copy([^/]*)$", "/$1")
        return F.when(path.startswith(self._copies + "/"), F.concat(F.lit(self._scheme), original)).otherwise(path)


def file_row_counts(frames: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Raw rows per provider and source file, every row counted.

    Each provider is scanned with its own schema; only ``source_file`` is read.
    """
    parts = [
        df.groupBy("source_file").count().select(
            F.lit(provider).alias("provider"),
            "source_file",
            F.col("count").alias("rows"),
        )
        for provider, df in frames
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
