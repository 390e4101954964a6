"""Tables that a repeated job keeps current, written as numbered versions.

A streaming job that recomputes a table (or part of one) on every
micro-batch never replaces files in place: each batch writes a new folder
``<table>/batch-<number>-<token>``, where ``number`` is the micro-batch id
and ``token`` is fresh per attempt.  Spark writes ``_SUCCESS`` last, so a
folder without it is an unfinished attempt and is ignored.  A batch that is
replayed after a failure writes a second folder with the same number and
the same rows; readers take one finished attempt per number (the smallest
token), so replays never double rows.

Old versions stay where they are, for the table owner's retention policy.
Listing reads folder names only (one entry per batch), never data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "batch-"


def version_path(table: str, number: int) -> str:
    """A new, unused folder for version ``number`` of ``table``."""
    return f"{table.rstrip('/')}/{PREFIX}{number:012d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, table: str, number: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``number`` of ``table``; returns its folder."""
    path = version_path(table, number)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Version number to folder, one finished attempt per number."""
    jvm, root, fs = _fs(spark, table)
    if not fs.exists(root):
        return {}
    chosen: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(PREFIX):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        number = int(name[len(PREFIX):].split("-", 1)[0])
        path = status.getPath().toString()
        if number not in chosen or path < chosen[number]:
            chosen[number] = path
    return chosen


def _numbered(fs, root) -> list[tuple[int, str]]:
    """Number and folder of every version, finished or not, in ascending order."""
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            found.append((int(name[len(PREFIX):].split("-", 1)[0]), status.getPath().toString()))
    return sorted(found)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest finished version of ``table``, or None.

    Looks at versions from the newest back, so old ones cost nothing.
    """
    jvm, root, fs = _fs(spark, table)
    found = _numbered(fs, root)
    finished = lambda path: fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
    for number in sorted({number for number, _ in found}, reverse=True):
        for path in (path for own, path in found if own == number):
            if finished(path):
                return path
    return None


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version of ``table``."""
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no finished version under {table}")
    return spark.read.parquet(path)


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of the ``column=value`` sub-folders of ``folder``."""
    _, root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    return [
        s.getPath().getName()[len(prefix):]
        for s in fs.listStatus(root)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    ]
