"""Streaming jobs end equal to their batch versions, across restarts.

The stop table is shuffled and split into files that arrive in two rounds;
the job is stopped after the first round and restarted on the same
progress folder, so late rows land between rows already processed.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from routegraph.operators import cleaning, graph, revisions
from routegraph.plans import queries
from routegraph.plans.network import Network
from routegraph.sources.tables import read_revisions, read_route_stops
from routegraph.sources.versions import read_latest
from routegraph.streaming import jobs
from tests.compare import assert_same_rows


def _split(df, folder, prefix, parts, seed):
    chunks = df.orderBy(F.rand(seed)).randomSplit([1.0] * parts, seed)
    for i, chunk in enumerate(chunks):
        path = f"{folder}/staging_{prefix}_{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.rename(f"{path}/{part}", f"{folder}/{prefix}_{i:02d}.parquet")


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    first, second = tempfile.mkdtemp(prefix="rg-stream-a-"), tempfile.mkdtemp(prefix="rg-stream-b-")
    stops = read_route_stops(spark, small_dir)
    a, b = stops.randomSplit([0.5, 0.5], 7)
    _split(a, first, "route_stops", 3, 1)
    _split(b, second, "route_stops_late", 3, 2)
    changes = read_revisions(spark, small_dir)
    c, d = changes.randomSplit([0.5, 0.5], 3)
    _split(c, first, "stop_revisions", 2, 3)
    _split(d, second, "stop_revisions_late", 2, 4)
    return first, second


def _run_twice(spark, feeds, start, pattern):
    first, second = feeds
    out = tempfile.mkdtemp(prefix="rg-stream-out-")
    progress = f"{out}/_progress"
    start(jobs.stop_stream(spark, first, pattern, files_per_batch=1), out, progress).awaitTermination()
    for name in os.listdir(second):
        if name.endswith(".parquet"):
            os.rename(f"{second}/{name}", f"{first}/{name}")
    start(jobs.stop_stream(spark, first, pattern, files_per_batch=1), out, progress).awaitTermination()
    return out


def test_stream_station_table(spark, feeds, small_dir):
    def start(stream, out, progress):
        return jobs.start_station_table(stream, f"{out}/stations", progress)

    out = _run_twice(spark, feeds, start, "route_stops*.parquet")
    got = read_latest(spark, f"{out}/stations")
    typed = cleaning.coerce_stops(read_route_stops(spark, small_dir))
    expected = Network(typed, cleaning.DIRECTED).stations
    cols = expected.columns
    assert_same_rows(_rows(got, cols), _rows(expected, cols))


def test_stream_current_stops(spark, feeds, small_dir):
    first, _ = feeds
    out = tempfile.mkdtemp(prefix="rg-merge-")
    base = read_route_stops(spark, small_dir)
    jobs.start_current_stops(
        jobs.revision_stream(spark, first, files_per_batch=1), base, out, f"{out}/_p"
    ).awaitTermination()
    expected = revisions.merge_changes(base, read_revisions(spark, small_dir))
    got = read_latest(spark, f"{out}/current")
    assert_same_rows(_rows(got, expected.columns), _rows(expected, expected.columns))
