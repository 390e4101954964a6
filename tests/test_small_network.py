"""Operators on a fifteen-stop network built in the test.

The network separates the three profiles: a repeated edge, a self-loop, a
reversed pair, a stop outside the map box, both box corners, a missing
distance, a one-stop line, a distance tie and an unparseable stop id.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from routegraph.functions.hashing import hashed_uniform
from routegraph.functions.names import clean_label, station_key
from routegraph.functions.numbers import parse_decimal
from routegraph.operators import cleaning, graph
from routegraph.operators.ordering import global_position, link_sequence
from routegraph.operators.pagerank import pagerank
from routegraph.plans.network import Network

ROWS = [
    (1, "1", "Alpha", "0", "L1", None, None, "28.5", "77.0"),
    (2, "2", "Hub [Conn: L2]", "1.5", "L1", None, None, "28.6", "77.1"),
    (3, "3", "Gamma ", "3", "L1", None, None, "28.7", "77.2"),
    (4, "1", "ALPHA", "0", "L2", None, None, "28.5", "77.0"),
    (5, "2", "Hub  [Conn: L1,L3]", "1", "L2", None, None, "28.8", "77.3"),
    (6, "3", "hub", "2", "L2", None, None, "28.7", "77.2"),
    (7, "4", "Delta", "3", "L2", None, None, "28.4", "28.4"),
    (8, "5", "Echo", "4", "L2", None, None, "29.5", "78.5"),
    (9, "1", "Gamma", "0", "L3", None, None, "28.7", "77.2"),
    (10, "2", "Hub", "2", "L3", None, None, "28.7", "77.2"),
    (11, "3", "NoDist", "", "L3", None, None, "28.9", "77.4"),
    (12, "1", "Solo", "0", "L4", None, None, "28.0", "76.5"),
    (13, "1", "Alpha", "0", "L5", None, None, "28.5", "77.0"),
    (14, "2", "Echo", "0", "L5", None, None, "29.5", "78.5"),
    (15, "x", "BadId", "5", "L1", None, None, "28.3", "77.5"),
]
COLS = "row_id long, stop_id string, station_name string, dist_km string, line string, " \
       "opened string, layout string, lat string, lon string"


@pytest.fixture(scope="module")
def typed(spark):
    return cleaning.coerce_stops(spark.createDataFrame(ROWS, COLS))


def _net(typed, name):
    return Network(typed, cleaning.PROFILES[name], bucket_rows=2)


def test_profiles_keep_expected_rows(typed):
    kept = {n: sorted(r.row_id for r in _net(typed, n).stops.collect()) for n in cleaning.PROFILES}
    assert kept["directed"] == [i for i in range(1, 16) if i not in (11, 15)]
    assert kept["undirected"] == [i for i in range(1, 16) if i not in (7, 15)]
    assert kept["multigraph"] == [i for i in range(1, 16) if i != 11]


def test_directed_edges(typed):
    edges = {(r.src_key, r.dst_key): r.weight for r in _net(typed, "directed").edges.collect()}
    assert edges == {
        ("alpha", "hub"): 2, ("alpha", "echo"): 1, ("delta", "echo"): 1,
        ("gamma", "hub"): 1, ("hub", "delta"): 1, ("hub", "gamma"): 1,
    }


def test_undirected_edges(typed):
    edges = {(r.src_key, r.dst_key): r.lines for r in _net(typed, "undirected").edges.collect()}
    assert edges == {
        ("alpha", "echo"): ["L5"], ("alpha", "hub"): ["L1", "L2"], ("echo", "hub"): ["L2"],
        ("gamma", "hub"): ["L1", "L3"], ("hub", "nodist"): ["L3"],
    }


def test_multigraph_degrees_count_loops_twice(typed):
    deg = {r.station_key: (r.in_degree, r.out_degree) for r in _net(typed, "multigraph").degrees.collect()}
    assert deg["hub"] == (4, 3)
    assert deg["badid"] == (1, 0)
    assert "solo" not in deg


def test_station_table_first_name_and_centroid(typed):
    st = {r.station_key: r for r in _net(typed, "directed").stations.collect()}
    assert st["hub"].station_name == "Hub [Conn: L2]"
    assert st["hub"].lines == ["L1", "L2", "L3"]
    assert st["hub"].lat == pytest.approx(28.7) and st["hub"].lon == pytest.approx(77.2)
    assert st["gamma"].station_name == "Gamma "


def _exact_pagerank(keys, edges, d):
    idx = {k: i for i, k in enumerate(keys)}
    n = len(keys)
    m = np.zeros((n, n))
    out = {}
    for (s, t), w in edges.items():
        out[s] = out.get(s, 0) + w
    for (s, t), w in edges.items():
        m[idx[t], idx[s]] += w / out[s]
    dangling = np.array([1.0 if k not in out else 0.0 for k in keys])
    g = d * (m + np.outer(np.ones(n), dangling) / n) + (1 - d) / n
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    return dict(zip(keys, v / v.sum()))


@pytest.mark.parametrize("profile,expected", [
    ("directed", {"alpha": 0.062953, "delta": 0.181982, "echo": 0.245622, "gamma": 0.181982,
                  "hub": 0.264508, "solo": 0.062953}),
    ("undirected", {"alpha": 0.192542, "echo": 0.192542, "gamma": 0.105898, "hub": 0.383512,
                    "nodist": 0.105898, "solo": 0.019608}),
    ("multigraph", {"alpha": 0.500064, "badid": 0.913733, "delta": 0.973338, "echo": 1.469086,
                    "gamma": 0.973338, "hub": 1.670376, "solo": 0.500064}),
])
def test_pagerank_fixed_points(typed, profile, expected):
    ranks = {r.station_key: r.pagerank for r in _net(typed, profile).pagerank().collect()}
    assert set(ranks) == set(expected)
    for k, v in expected.items():
        assert ranks[k] == pytest.approx(v, rel=1e-4)


def test_pagerank_matches_linear_algebra(spark, small_dir):
    from routegraph.plans.queries import network

    net = network(spark, small_dir, "directed")
    ranks = {r.station_key: r.pagerank for r in net.pagerank().collect()}
    edges = {(r.src_key, r.dst_key): r.weight for r in net.edges.collect()}
    exact = _exact_pagerank(sorted(ranks), edges, 0.9)
    worst = max(abs(ranks[k] - exact[k]) / exact[k] for k in exact)
    assert worst < 1e-3
    assert sum(ranks.values()) == pytest.approx(1.0, rel=1e-9)


@pytest.mark.parametrize("undirected,most", [(False, 110), (True, 25)])
def test_pagerank_over_many_blocks_and_busy_sources(spark, monkeypatch, undirected, most):
    from routegraph.operators import pagerank as ranking

    monkeypatch.setattr(ranking, "BLOCK", 20)
    links = {(f"s{i}", f"s{i * 7 % 41}"): i % 3 + 1 for i in range(40)} | {("s0", f"s{i}"): 1 for i in range(1, 40)}
    keys = [f"s{i}" for i in range(45)]
    vertices = spark.createDataFrame([(k,) for k in keys], "key string")
    edges = spark.createDataFrame([(*ends, w) for ends, w in links.items()], "src string, dst string, weight long")
    found = ranking.pagerank(vertices, edges, 0.9, undirected=undirected, hot_out_edges=10)
    both = dict(links)
    if undirected:
        for (s, t), w in links.items():
            both[t, s] = both.get((t, s), 0) + w
            if s == t:
                both[s, t] = 2 * w
    exact = _exact_pagerank(keys, both, 0.9)
    ranks = {r.key: r.pagerank for r in found.ranks.collect()}
    assert ranks == {k: pytest.approx(exact[k], rel=2e-5) for k in keys} and found.rounds <= most


def test_fixed_rounds_equal_textbook_iteration(typed):
    net = _net(typed, "directed")
    got = {r.station_key: r.pagerank for r in net.fixed_round_pagerank(3).collect()}
    edges = {(r.src_key, r.dst_key): r.weight for r in net.edges.collect()}
    keys = sorted(got)
    n = len(keys)
    out = {}
    for (s, _), w in edges.items():
        out[s] = out.get(s, 0) + w
    r = {k: 1.0 / n for k in keys}
    for _ in range(3):
        dang = sum(r[k] for k in keys if k not in out)
        nxt = {k: 0.1 / n + 0.9 * dang / n for k in keys}
        for (s, t), w in edges.items():
            nxt[t] += 0.9 * r[s] * w / out[s]
        r = nxt
    for k in keys:
        assert got[k] == pytest.approx(r[k], rel=1e-12)


def test_bucketed_lines_match_plain_window(spark, medium_dir):
    from routegraph.plans.queries import typed_stops

    stops = cleaning.clean_stops(typed_stops(spark, medium_dir), cleaning.UNDIRECTED)
    plain = graph.line_order(stops, bucket_rows=None)
    cols = ["row_id", "seq", "next_row_id", "dst_key", "_has_next"]
    for rows in (3, 40):
        bucketed = graph.line_order(stops, bucket_rows=rows)
        assert bucketed.select(*cols).exceptAll(plain.select(*cols)).isEmpty()
        assert plain.select(*cols).exceptAll(bucketed.select(*cols)).isEmpty()


def test_link_sequence_ties_and_nulls(spark):
    # A single line with distance ties and missing distances, split into buckets.
    rows = [(i, "L", float(i // 3) if i % 5 else None) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    linked = link_sequence(df, "g", "v", "id", ["id"], position="pos", bucket_rows=4)
    got = sorted((r.id, r.pos, r.next_id) for r in linked.collect())
    order = sorted(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
    expected = sorted(
        (r[0], i + 1, order[i + 1][0] if i + 1 < len(order) else None) for i, r in enumerate(order)
    )
    assert got == expected


def test_global_position(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:03d}") for i in range(200)], "d long, k string")
    placed = global_position(df.repartition(5), [F.desc("d"), F.asc("k")], "place")
    got = [r.k for r in placed.orderBy("place").collect()]
    expected = [k for _, k in sorted(((-(i % 7), f"k{i:03d}") for i in range(200)))]
    assert got == expected
    assert sorted(r.place for r in placed.collect()) == list(range(1, 201))


def test_names_and_numbers(spark):
    names = ["A [x] b [y,z] ", "\tA  B\t", "a[b", "a[x[y]z]b", "A[x]B", "[only]", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r.k for r in df.select(station_key("n").alias("k")).collect()]
    assert keys == ["a b", "a b", "a[b", "az]b", "ab", "", None]
    labels = [r.k for r in df.select(clean_label("n").alias("k")).collect()]
    assert labels[0] == "A b"
    texts = ["1", " 7.0 ", "-2.5e1", ".5", "1.", "NA", "NaN", "Infinity", "1d", "1.5 km",
             "28,61", "", "1e999", " 3 ",
             "+07.50", "0x10", "1\n", "9" * 400, "1" * 20]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    vals = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert vals == [1.0, 7.0, -25.0, 0.5, 1.0, None, None, None, None, None, None, None, None, 3.0, 7.5, None, 1.0, None, float("1" * 20)]


def test_hashed_uniform_known_value(spark):
    v = spark.range(1).select(hashed_uniform("u1", F.lit("hub")).alias("u")).first().u
    assert v == pytest.approx(0.5243083141976967, rel=1e-15)


def test_vertex_ids_unique_and_stable(spark, small_dir):
    from routegraph.plans.queries import vertex_ids

    a = {r.station_key: r.id for r in vertex_ids(spark, small_dir).collect()}
    b = {r.station_key: r.id for r in vertex_ids(spark, small_dir).collect()}
    assert a == b
    assert len(set(a.values())) == len(a)
    assert all(v >= 0 for v in a.values())
