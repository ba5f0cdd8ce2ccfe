"""Folders of results on any file system that Spark reaches.

A result is written beside its folder and then takes the folder's name, so a
reader finds one whole result there and nothing of earlier ones. Only folders
written in this process are ever removed. What earlier runs left is moved
aside under a name that says when, for its owner to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it names it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, target.makeQualified(fs.getUri(), fs.getWorkingDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return fs.exists(target)


def beside(folder: str) -> str:
    """A new name next to ``folder`` for a result that will replace it."""
    return f"{folder.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"


def written_here(path: str) -> None:
    """Note that this process wrote the folder ``path``, so that it may remove it again."""
    _written.add(path.rstrip("/"))


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process wrote it; others stay. Returns whether it is gone."""
    if path.rstrip("/") not in _written:
        return False
    fs, target = file_system(spark, path)
    fs.delete(target, True)
    _written.discard(path.rstrip("/"))
    return True


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, start = file_system(spark, source)
    if not fs.rename(start, file_system(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
    if source.rstrip("/") in _written:
        _written.discard(source.rstrip("/"))
        _written.add(target.rstrip("/"))


def put_in_place(spark: SparkSession, new: str, folder: str) -> None:
    """Give the folder ``new``, written by this process, the name ``folder`` in place of what stands there."""
    folder = folder.rstrip("/")
    written_here(new)
    if exists(spark, folder):
        aside = f"{folder}.until-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        _rename(spark, folder, aside)
        _rename(spark, new, folder)
        remove_own(spark, aside)
    else:
        _rename(spark, new, folder)
