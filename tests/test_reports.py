"""Reports and runs on tiny networks, against values worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from routegraph.operators import revisions
from routegraph.operators.ordering import link_sequence
from routegraph.operators.pagerank import pagerank
from routegraph.plans import queries, runs
from routegraph.sources.tables import REVISION_SCHEMA, STOP_SCHEMA

SCHEMA = (
    "row_id long, stop_id string, station_name string, dist_km string, line string, "
    "opened string, layout string, lat string, lon string"
)


def _folder(spark, rows):
    """A made-up stop table: (line, station, distance), in row order."""
    base = tempfile.mkdtemp(prefix="network-")
    table = [(i, str(i), name, str(km), line, None, None, "28.5", "77.0") for i, (line, name, km) in enumerate(rows, 1)]
    pq.write_table(spark.createDataFrame(table, SCHEMA).toArrow(), f"{base}/route_stops.parquet")
    return base


@pytest.fixture(scope="module")
def base(spark):
    return _folder(spark, [("L1", "A", 0), ("L1", "B", 2), ("L1", "C", 5), ("L1", "c ", 5), ("L2", "B", 1), ("L2", "D", 4), ("L3", "E", 7)])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_line_lengths(spark, base):
    assert _rows(queries.line_lengths(spark, base)) == [("L1", 4, 3, 5.0), ("L2", 2, 2, 3.0), ("L3", 1, 1, 0.0)]


def test_station_rankings(spark, base):
    assert [tuple(r)[:2] for r in queries.busiest_stations(spark, base).orderBy("rank").collect()] == [
        (1, "b"), (2, "a"), (3, "c"), (4, "d"), (5, "e")
    ]
    assert _rows(queries.isolated_stations(spark, base)) == [("e", "E")]
    ranks = {r.station_key: r.pagerank for r in queries.top_pagerank(spark, base).collect()}
    assert ranks["c"] == pytest.approx(ranks["d"]) and ranks["a"] == pytest.approx(ranks["e"])
    assert ranks["c"] > ranks["b"] * 0.5 > 0 and sum(ranks.values()) == pytest.approx(1)


def test_numbers_are_parsed_once_a_row(spark, base):
    plan = queries.clean_stops_undirected(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    once = queries.coerce_stops(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == once.count("RLIKE") > 0


def test_edge_segments_and_feature_table(spark, base):
    assert queries.edge_segments(spark, base).count() == 3
    stats = {r.station_key: (r.degree, r.in_degree, r.out_degree, r.num_lines) for r in queries.station_stats(spark, base).collect()}
    assert stats == {"a": (1, 0, 1, 1), "b": (3, 1, 2, 2), "c": (1, 1, 0, 1), "d": (1, 1, 0, 1), "e": (0, 0, 0, 1)}


def test_export_ids_agree(spark, base):
    out = tempfile.mkdtemp(prefix="export-")
    label = {r.Label: r.Id for r in runs.graph_export_nodes(spark, base, out).collect()}
    assert label["C"] == label["c "]
    edges = _rows(runs.graph_export_edges(spark, base, out))
    expected = [("A", "B"), ("B", "C"), ("C", "C"), ("B", "D")]
    assert edges == sorted((label[a], label[b]) for a, b in expected)


def test_revised_statistics_merge_the_changes_once(spark):
    base = _folder(spark, [("L1", "A", 0), ("L1", "B", 1)])
    row = (1, 7, "update", datetime(2026, 1, 1), datetime(2026, 1, 1), "1", "New End", "9", "L9", None, None, "28.5", "77.0")
    changes = spark.createDataFrame([row], REVISION_SCHEMA)
    changes.write.parquet(f"{base}/stop_revisions.parquet")
    merges = []
    once = queries.stored

    def stored(df, purpose):
        merges.append(purpose)
        return once(df, purpose)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "stored", stored)
        names = {r.station_name for r in queries.revised_station_stats(spark, base).collect()}
    assert merges == ["revised-stops"] and "New End" in names


def test_merged_stops_can_be_written_again(spark, base):
    image = ", ".join(f"{c} string" for c in ("stop_id", "station_name", "dist_km", "line", "opened", "layout", "lat", "lon"))
    spark.sql("SET TIME ZONE 'UTC'")
    changes = spark.createDataFrame([], f"revision_id long, row_id long, op string, changed_at timestamp, received_at timestamp, {image}")
    changes.write.parquet(f"{base}/stop_revisions.parquet")
    out = tempfile.mkdtemp(prefix="merge-")
    first = runs.stop_revisions_merge(spark, base, out).count()
    assert runs.stop_revisions_merge(spark, base, out).count() == first == 7
    assert spark.read.parquet(f"{out}/stops").count() == first


def test_stream_of_no_stops_gives_no_edges(spark):
    assert queries.stream_directed_edges(spark, _folder(spark, [("L1", None, 0)])).count() == 0


def test_ranks_that_do_not_settle_raise_an_error(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "key string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("b", "c", 1)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(vertices, edges, 0.9, tol=1e-12, max_rounds=2)


@pytest.mark.parametrize("value", ["1e9 if i == 0 else i", "5.0", "None"])
def test_long_lines_split_evenly(spark, value):
    """An outlier, one distance for all stops, and no distance at all."""
    rows = [(i, "L", v if (v := eval(value, {"i": i})) is None else float(v)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    linked = link_sequence(df, "g", "v", "id", ["id"], position="pos", bucket_rows=50)
    order = [r[0] for r in sorted(rows, key=lambda r: (r[2] or 0, r[0]))]
    assert [r.id for r in linked.orderBy("pos").collect()] == order
    assert {r.id: r.next_id for r in linked.collect()} == dict(zip(order, [*order[1:], None]))


def test_versions_of_stops(spark):
    """Made-up changes: copies, ties in time, a deleted row that comes back, a change without a difference."""
    day = [datetime(2026, 1, d) for d in range(1, 9)]
    image = lambda name: ("1", name, "0", "L", None, None, None, None)
    stops = spark.createDataFrame([(1, *image("a")), (2, *image("b"))], STOP_SCHEMA)
    changes = [
        (5, 1, "update", day[3], day[3], *image("a3")), (4, 1, "update", day[3], day[4], *image("lost")),
        (1, 1, "delete", day[1], day[6], *[None] * 8), (1, 1, "delete", day[1], day[6], *[None] * 8),
        (6, 3, "insert", day[2], day[2], *image("c")), (7, 3, "update", day[5], day[5], *image("c")),
    ]
    versions = revisions.stop_versions(stops, spark.createDataFrame(changes, REVISION_SCHEMA))
    assert sorted((r.row_id, r.version, r.station_name, r.valid_from, r.valid_to) for r in versions.collect()) == [
        (1, 1, "a", None, day[1]), (1, 2, "a3", day[3], None), (2, 1, "b", None, None), (3, 1, "c", day[2], day[5]), (3, 2, "c", day[5], None)
    ]
    at = lambda moment: sorted(r.station_name for r in revisions.stops_at(versions, moment).collect())
    assert at(day[0]) == ["a", "b"] and at(day[1]) == ["b"] and at(day[3]) == ["a3", "b", "c"]


def test_run_from_a_stop_file(spark, tmp_path):
    """A made-up file with columns out of order, quotes, commas, backslashes, line breaks and empty fields."""
    (tmp_path / "stops.csv").write_text(
        "Metro Line,Station Names,ID (Station ID),Dist. From First Station(km),Opened(Year),Layout,Latitude,Longitude\n"
        'L," A ""x"", y",1,0,,,28.5,77\nL,B\\,2,1,,,28.5,77\nL,"C\nd",3,2,,,28.5,77\nL,"",4,3,,,28.5,77\n"",E,5,4,,,28.5,77\nL,b\\,6,5,,,28.5,77\n'
    )
    found = {r.station_name: (r.in_degree, r.out_degree) for r in runs.stop_file_run(spark, str(tmp_path)).collect()}
    assert found == {' A "x", y': (0, 1), "B\\": (2, 1), "C\nd": (1, 1)}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        runs.stop_file_run(spark, str(tmp_path / "nowhere"))
