"""Reading raw stop files and writing CSV without losing text."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from routegraph.sources.tables import read_stop_csv

# Made-up stop rows in the published file layout: a quoted comma inside a
# tag, a trailing space, an unparseable number and CRLF line endings.
STOP_FILE = (
    "ID (Station ID),Station Names,Dist. From First Station(km),Metro Line,"
    "Opened(Year),Layout,Latitude,Longitude\r\n"
    '1,Alpha,0,Blue line,01-01-2000,Elevated,28.5,77.0\r\n'
    '2,"Hub [Conn: Red,Green]",1.5,Blue line,01-01-2000,Underground,28.6,77.1\r\n'
    '3,Gamma ,NA,Blue line,01-01-2000,At-Grade,28.7,77.2\r\n'
)


def test_read_stop_csv_maps_header_and_keeps_order(spark):
    folder = tempfile.mkdtemp(prefix="rg-csv-")
    with open(f"{folder}/stops.csv", "w", newline="") as fh:
        fh.write(STOP_FILE)
    df = read_stop_csv(spark, f"{folder}/stops.csv")
    rows = sorted(df.collect(), key=lambda r: r.row_id)
    assert [r.row_id for r in rows] == [1, 2, 3]
    assert [r.station_name for r in rows] == ["Alpha", "Hub [Conn: Red,Green]", "Gamma "]
    assert rows[2].dist_km == "NA"
    assert df.columns[:3] == ["row_id", "stop_id", "station_name"]


def test_versions_pick_one_finished_attempt_per_batch(spark):
    from routegraph.sources.versions import finished_versions, latest_version, read_latest, version_path, write_version

    table = tempfile.mkdtemp(prefix="versions-") + "/table"
    write_version(spark.createDataFrame([(1, "a")], "k int, v string"), table, 0)
    # A replayed batch 1 writes two equal attempts; readers take one of them.
    first = write_version(spark.createDataFrame([(1, "b"), (2, "b")], "k int, v string"), table, 1)
    second = write_version(spark.createDataFrame([(1, "b"), (2, "b")], "k int, v string"), table, 1)
    # An attempt of batch 2 that never finished: a folder without _SUCCESS.
    os.makedirs(version_path(table, 2))

    versions = finished_versions(spark, table)
    assert sorted(versions) == [0, 1]
    assert versions[1].endswith(min(first, second).rsplit("/", 1)[1])
    assert sorted(tuple(r) for r in read_latest(spark, table).collect()) == [(1, "b"), (2, "b")]
