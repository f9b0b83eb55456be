"""Stored tables that know which inputs they came from, and outputs that replace each other whole.

A *build* is a table computed once from some inputs and kept for every job that needs it. It is found
again by a key over the files it was read from, so unchanged inputs are never read twice and changed
inputs give a new build. A *place* is a folder that a caller names for one output. Each new version is
written beside the earlier one and then named the current one, so readers see one or the other whole,
and a run that stops part way leaves the earlier one current.

Nothing here deletes files: :func:`superseded_versions` lists what may be removed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from trailhead.plans.lineage import shared_folder

#: Part of every key. Raise it when a change of code changes what a build holds.
LAYOUT = "1"


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``, sorted; none if it does not exist."""
    fs, where = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(where)) if fs.exists(where) else []


def _exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def _mark(spark: SparkSession, path: str) -> None:
    """Makes an empty file."""
    fs, where = _file_system(spark, path)
    fs.create(where, False).close()


def input_key(spark: SparkSession, paths: Iterable[str], *options: object) -> str:
    """A key over all files at ``paths``: their names, lengths and times of change, and any ``options``.

    Only file-system metadata is read.
    """
    seen = hashlib.sha256(repr((LAYOUT, options)).encode())
    for path in sorted(paths):
        fs, where = _file_system(spark, path)
        files, found = fs.listFiles(where, True), []
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        seen.update(repr((path, sorted(found))).encode())
    return seen.hexdigest()[:32]


def table_paths(folder: str, tables: Iterable[str]) -> list[str]:
    """Where the Parquet ``tables`` of ``folder`` lie."""
    return [f"{folder.rstrip('/')}/{table}.parquet" for table in tables]


def stored_build(spark: SparkSession, name: str, key: str, write: Callable[[str], object]) -> str:
    """Path of the build ``name`` of the inputs with this ``key``; ``write`` makes it if there is none yet.

    Builds lie under the session's checkpoint folder. One that was not finished has no ``_SUCCESS``
    file and is never used. Two jobs that start at once may both write; both results are the same.
    """
    shelf = f"{shared_folder(spark)}/builds/{name}/{key}"
    for attempt in _names(spark, shelf):
        if _exists(spark, f"{shelf}/{attempt}/_SUCCESS"):
            return f"{shelf}/{attempt}"
    path = f"{shelf}/{uuid.uuid4().hex}"
    write(path)
    if not _exists(spark, f"{path}/_SUCCESS"):
        _mark(spark, f"{path}/_SUCCESS")
    return path


def current_version(spark: SparkSession, place: str) -> tuple[str, str] | None:
    """Path of the current version at ``place`` and the key of the inputs it came from; None before the first."""
    names = _names(spark, f"{place}/current")
    return (f"{place}/versions/{names[-1]}", names[-1].split("-")[1]) if names else None


def superseded_versions(spark: SparkSession, place: str) -> list[str]:
    """Paths of all versions at ``place`` but the current one, finished or not."""
    names = _names(spark, f"{place}/current")
    return [f"{place}/versions/{name}" for name in _names(spark, f"{place}/versions") if name not in names[-1:]]


def replace_version(spark: SparkSession, place: str, key: str, write: Callable[[str], object]) -> str:
    """Writes a new version at ``place`` and then makes it the current one; returns its path.

    Versions are numbered. An empty file that bears a version's name, made in one step, declares it
    finished; the greatest such name is current.
    """
    names = _names(spark, f"{place}/current")
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    name = f"{number:08d}-{key}-{uuid.uuid4().hex[:8]}"
    write(f"{place}/versions/{name}")
    _mark(spark, f"{place}/current/{name}")
    return f"{place}/versions/{name}"


def refreshed(spark: SparkSession, place: str, key: str, write: Callable[[str], object]) -> tuple[str, bool]:
    """The current version at ``place`` if it came from the inputs with this ``key``, else a new one; and whether it is new."""
    current = current_version(spark, place)
    if current and current[1] == key:
        return current[0], False
    return replace_version(spark, place, key, write), True
