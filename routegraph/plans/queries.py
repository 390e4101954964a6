"""One function per report, each ``(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the network's Parquet tables
(``route_stops``, ``stop_revisions``, ``line_palette``).  Every function
reads whole tables and returns a lazy DataFrame, except where PageRank or
the traffic model has to run first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routegraph.operators import cleaning, graph, rankings, revisions
from routegraph.operators.ordering import global_position
from routegraph.plans.network import Network
from routegraph.session import stored
from routegraph.sources.tables import read_palette, read_revisions, read_route_stops
from routegraph.sources.versions import read_latest

# ---------------------------------------------------------------- loading


def typed_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.coerce_stops(read_route_stops(spark, base_dir))


def network(spark: SparkSession, base_dir: str, profile: str, **kwargs) -> Network:
    return Network(typed_stops(spark, base_dir), cleaning.PROFILES[profile], **kwargs)


def _desc(c: str):
    return F.col(c).desc()


def _asc(c: str):
    return F.col(c).asc()


# ---------------------------------------------------------------- cleaning


def coerce_stops(spark, base_dir):
    """Every stop row with stop id, distance and coordinates parsed to doubles."""
    return typed_stops(spark, base_dir)


def clean_stops_directed(spark, base_dir):
    return network(spark, base_dir, "directed").stops


def clean_stops_undirected(spark, base_dir):
    return network(spark, base_dir, "undirected").stops


def clean_stops_multigraph(spark, base_dir):
    return network(spark, base_dir, "multigraph").stops


def stops_outside_box(spark, base_dir):
    return cleaning.stops_outside_box(typed_stops(spark, base_dir))


def stops_quarantine(spark, base_dir):
    """Rows failing directed-profile validation, with their missing columns."""
    return cleaning.quarantine(typed_stops(spark, base_dir))


def name_keys(spark, base_dir):
    return cleaning.name_keys(read_route_stops(spark, base_dir))


def repeated_stops(spark, base_dir):
    return cleaning.repeated_stops(read_route_stops(spark, base_dir))


def coordinate_conflicts(spark, base_dir):
    return cleaning.coordinate_conflicts(network(spark, base_dir, "directed").stops)


# ---------------------------------------------------------------- stations and edges


def station_table(spark, base_dir):
    return network(spark, base_dir, "directed").stations


def station_table_boxed(spark, base_dir):
    return network(spark, base_dir, "undirected").stations


def consecutive_pairs(spark, base_dir):
    return network(spark, base_dir, "directed").pairs.select(
        "row_id", "next_row_id", "line", "seq", "src_key", "dst_key"
    )


def directed_edges(spark, base_dir):
    return network(spark, base_dir, "directed").edges


def undirected_edges(spark, base_dir):
    return network(spark, base_dir, "undirected").edges


def multigraph_edges(spark, base_dir):
    return network(spark, base_dir, "multigraph").edges


def self_loop_pairs(spark, base_dir):
    return graph.self_loop_pairs(network(spark, base_dir, "directed").pairs)


def bidirectional_pairs(spark, base_dir):
    return graph.bidirectional_pairs(network(spark, base_dir, "directed").edges)


def station_aliases(spark, base_dir):
    return graph.station_aliases(network(spark, base_dir, "multigraph").stops)


def name_variants(spark, base_dir):
    return graph.name_variants(network(spark, base_dir, "multigraph").stops)


def vertex_ids(spark, base_dir):
    return graph.vertex_ids(graph.station_keys(network(spark, base_dir, "multigraph").stops))


def interchange_stations(spark, base_dir):
    net = network(spark, base_dir, "directed")
    return (
        net.stations.where("num_lines >= 2")
        .join(net.degrees.select("station_key", "degree"), "station_key")
        .select("station_key", "station_name", "lines", "num_lines", "degree")
    )


def profile_counts(spark, base_dir):
    """Rows kept, stations and edges of each profile, side by side."""
    typed = typed_stops(spark, base_dir)
    rows = []
    for name in ("directed", "undirected", "multigraph"):
        net = Network(typed, cleaning.PROFILES[name])
        stops = net.stops.agg(F.count(F.lit(1)).alias("stop_rows"))
        stations = net.stations.agg(F.count(F.lit(1)).alias("stations"))
        if name == "directed":
            edges = net.edges.agg(
                F.count(F.lit(1)).alias("edges"),
                F.count(F.when(F.col("weight") > 1, 1)).alias("weighted_edges"),
            )
        else:
            edges = net.edges.agg(
                F.count(F.lit(1)).alias("edges"), F.lit(None).cast("long").alias("weighted_edges")
            )
        rows.append(
            stops.crossJoin(stations).crossJoin(edges).select(
                F.lit(name).alias("profile"), "stop_rows", "stations", "edges", "weighted_edges"
            )
        )
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# ---------------------------------------------------------------- degrees


def station_degrees(spark, base_dir):
    return network(spark, base_dir, "directed").degrees


def multigraph_degrees(spark, base_dir):
    return network(spark, base_dir, "multigraph").degrees


def isolated_stations(spark, base_dir):
    net = network(spark, base_dir, "directed")
    return graph.isolated(net.stations, net.edges).select("station_key", "station_name")


def isolated_stations_multigraph(spark, base_dir):
    net = network(spark, base_dir, "multigraph")
    return graph.isolated(net.stations, net.edges).select("station_key", "station_name")


def dangling_stations(spark, base_dir):
    net = network(spark, base_dir, "directed")
    return (
        net.degrees.where("out_degree = 0")
        .join(net.stations.select("station_key", "station_name"), "station_key")
        .select("station_key", "station_name", "in_degree")
    )


def degree_distribution(spark, base_dir):
    return graph.degree_distribution(network(spark, base_dir, "directed").degrees)


def degree_by_spelling(spark, base_dir):
    net = network(spark, base_dir, "multigraph")
    aliases = graph.station_aliases(net.stops).select("station_name", "station_key")
    return aliases.join(net.degrees, "station_key").select(
        "station_name", "station_key", "degree", "in_degree", "out_degree"
    )


def approx_degree_quantiles(spark, base_dir):
    """Median, 90th and 99th percentile (rank error under 1e-4 n) and exact max."""
    deg = network(spark, base_dir, "directed").degrees
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], 10000)
    return deg.agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("degree").alias("max_degree")
    ).select(
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        "max_degree",
    )


# ---------------------------------------------------------------- PageRank


def _named_pagerank(net: Network) -> DataFrame:
    return net.pagerank()


def pagerank_directed(spark, base_dir):
    return network(spark, base_dir, "directed").pagerank()


def pagerank_undirected(spark, base_dir):
    return network(spark, base_dir, "undirected").pagerank()


def pagerank_multigraph(spark, base_dir):
    return network(spark, base_dir, "multigraph").pagerank()


def pagerank_directed_fixed_rounds(spark, base_dir, rounds: int = 10):
    return network(spark, base_dir, "directed").fixed_round_pagerank(rounds)


def station_stats(spark, base_dir):
    return network(spark, base_dir, "directed").station_stats()


def sorted_stats(spark, base_dir):
    stats = station_stats(spark, base_dir)
    placed = global_position(stats, [_desc("degree"), _asc("station_key")], "place")
    return placed.select(
        "place", "station_key", "station_name", "degree", "in_degree", "out_degree",
        "pagerank", "num_lines",
    )


# ---------------------------------------------------------------- rankings


def line_lengths(spark, base_dir):
    """Stops, distinct stations and length of each line, to spot cut or doubled lines."""
    stops = network(spark, base_dir, "directed").stops
    return stops.groupBy("line").agg(
        F.count("*").alias("stops"),
        F.countDistinct(graph.station_key("station_name")).alias("stations"),
        (F.max("dist_km") - F.min("dist_km")).alias("length_km"),
    )


def busiest_stations(spark, base_dir, k: int = 10):
    stats = network(spark, base_dir, "directed")
    s = stats.stations.select("station_key", "station_name").join(stats.degrees, "station_key")
    top = rankings.top_k(s, [_desc("degree"), _asc("station_key")], k)
    return top.select("rank", "station_key", "station_name", "degree")


def least_connected(spark, base_dir, k: int = 10):
    net = network(spark, base_dir, "directed")
    s = net.stations.select("station_key", "station_name").join(net.degrees, "station_key")
    tail = rankings.tail_k(
        s, [_desc("degree"), _asc("station_key")], [_asc("degree"), _desc("station_key")], k
    )
    return tail.select("rank", "station_key", "station_name", "degree")


def top_pagerank(spark, base_dir, k: int = 10):
    net = network(spark, base_dir, "directed")
    top = _top_ranked(net.ranked_stations("station_name"), k)
    return top.select("rank", "station_key", "station_name", "pagerank")


def _top_ranked(stations: DataFrame, k: int) -> DataFrame:
    return rankings.top_k(stations, [_desc("pagerank"), _asc("station_key")], k)


def _top_undirected(net: Network, k: int) -> DataFrame:
    return _top_ranked(net.ranked_stations("station_name", "label"), k)


def top_pagerank_undirected(spark, base_dir, k: int = 12):
    top = _top_undirected(network(spark, base_dir, "undirected"), k)
    return top.select("rank", "station_key", "station_name", "pagerank")


def ranked_hubs(spark, base_dir, k: int = 6, on_topology: int = 5):
    top = _top_undirected(network(spark, base_dir, "undirected"), k)
    return top.select(
        "rank", "station_key", "label", (F.col("rank") <= on_topology).alias("on_topology")
    )


def _multigraph_ranked(net: Network, metric: DataFrame, column: str, k: int, ascending=False):
    s = metric.join(net.stations, "station_key")
    order = [_asc(column) if ascending else _desc(column), _asc("station_key")]
    return rankings.top_k(s, order, k).select("rank", "station_key", "station_name", column)


def top_pagerank_multigraph(spark, base_dir, k: int = 15):
    top = _top_ranked(network(spark, base_dir, "multigraph").ranked_stations("station_name"), k)
    return top.select("rank", "station_key", "station_name", "pagerank")


def top_in_degree(spark, base_dir, k: int = 5):
    net = network(spark, base_dir, "multigraph")
    return _multigraph_ranked(net, net.degrees.select("station_key", "in_degree"), "in_degree", k)


def top_out_degree(spark, base_dir, k: int = 5):
    net = network(spark, base_dir, "multigraph")
    return _multigraph_ranked(net, net.degrees.select("station_key", "out_degree"), "out_degree", k)


def least_connected_multigraph(spark, base_dir, k: int = 10):
    net = network(spark, base_dir, "multigraph")
    return _multigraph_ranked(net, net.degrees.select("station_key", "degree"), "degree", k, ascending=True)


def ranking_report(spark, base_dir):
    """The multigraph report's sections as one (section, rank) table."""
    net = network(spark, base_dir, "multigraph").keep()
    named = net.degrees.join(net.stations, "station_key").withColumnRenamed("station_name", "name")
    ranks = net.pagerank().join(net.stations, "station_key").withColumnRenamed("station_name", "name")

    def section(name, df, column, order, k=None):
        ordered = df.select("station_key", "name", F.col(column).cast("double").alias("value"))
        if k is not None:
            ordered = ordered.orderBy(*order).limit(k)
        w = Window.orderBy(*order) if k is not None else None
        if w is None:
            placed = global_position(ordered, order, "_pos").withColumn("rank", F.col("_pos").cast("int")).drop("_pos")
        else:
            placed = ordered.withColumn("rank", F.row_number().over(w).cast("int"))
        return placed.select(F.lit(name).alias("section"), "rank", "station_key", "name", "value")

    desc = [_desc("value"), _asc("station_key")]
    asc = [_asc("value"), _asc("station_key")]
    isolated = graph.isolated(net.stations, net.edges).select(
        "station_key", F.col("station_name").alias("name"), F.lit(0.0).alias("value")
    )
    parts = [
        section("degree", named, "degree", desc),
        section("busiest", named, "degree", desc, 10),
        section("least_connected", named, "degree", asc, 10),
        section("isolated", isolated, "value", [_asc("station_key")]),
        section("pagerank", ranks, "pagerank", desc, 15),
        section("in_degree", named, "in_degree", desc, 5),
        section("out_degree", named, "out_degree", desc, 5),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- dashboard


def network_counts(spark, base_dir):
    net = network(spark, base_dir, "undirected")
    lines = net.stops.agg(F.count_distinct("line").alias("lines"))
    stations = net.stations.agg(F.count(F.lit(1)).alias("stations"))
    return lines.crossJoin(stations)


def approx_network_counts(spark, base_dir, lg_k: int = 14):
    net = network(spark, base_dir, "undirected")
    keyed = net.stops.select("line", graph.station_key("station_name").alias("k"))
    return keyed.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("line", lg_k)).cast("double").alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_k)).cast("double").alias("stations"),
    )


def edge_segments(spark, base_dir):
    net = network(spark, base_dir, "directed")
    ends = net.stations.select("station_key", "lon", "lat")
    src = ends.select(F.col("station_key").alias("src_key"), F.col("lon").alias("src_lon"), F.col("lat").alias("src_lat"))
    dst = ends.select(F.col("station_key").alias("dst_key"), F.col("lon").alias("dst_lon"), F.col("lat").alias("dst_lat"))
    return net.edges.join(src, "src_key").join(dst, "dst_key").select(
        "src_key", "dst_key", "weight", "src_lon", "src_lat", "dst_lon", "dst_lat"
    )


def pagerank_panel(spark, base_dir, k: int = 12):
    top = _top_undirected(network(spark, base_dir, "undirected"), k)
    return top.select("rank", "label", "pagerank")


# ---------------------------------------------------------------- traffic model


# ---------------------------------------------------------------- change feed


def stop_revisions_merge_table(spark, base_dir):
    return revisions.merge_changes(read_route_stops(spark, base_dir), read_revisions(spark, base_dir))


def revised_station_stats(spark, base_dir):
    merged = stop_revisions_merge_table(spark, base_dir)
    net = Network(cleaning.coerce_stops(merged), cleaning.DIRECTED)
    # Stations, line lengths and edges each read the stops; the changes are merged into them once.
    return Network(stored(net.stops, "revised-stops"), cleaning.DIRECTED).station_stats()


def stale_revisions(spark, base_dir):
    return revisions.stale_changes(read_revisions(spark, base_dir))


def redelivered_revisions(spark, base_dir):
    return revisions.redelivered(read_revisions(spark, base_dir))


# ---------------------------------------------------------------- streaming


def _stream_folders(spark, name: str) -> tuple[str, str]:
    from routegraph.session import fresh_folder

    root = fresh_folder(spark, name)
    return root, f"{root}/_progress"


def stream_station_table(spark, base_dir):
    """Station table kept by a stream over the stop files (run to the end of input)."""
    from routegraph.streaming import jobs

    root, progress = _stream_folders(spark, "stream_station_table")
    jobs.start_station_table(jobs.stop_stream(spark, base_dir), f"{root}/stations", progress).awaitTermination()
    return read_latest(spark, f"{root}/stations")


def stream_stations_per_line(spark, base_dir):
    from routegraph.streaming import jobs

    root, progress = _stream_folders(spark, "stream_stations_per_line")
    jobs.start_stations_per_line(jobs.stop_stream(spark, base_dir), f"{root}/lines", progress).awaitTermination()
    return read_latest(spark, f"{root}/lines")


def stream_directed_edges(spark, base_dir):
    from routegraph.streaming import jobs

    root, progress = _stream_folders(spark, "stream_directed_edges")
    jobs.start_directed_edges(jobs.stop_stream(spark, base_dir), root, progress).awaitTermination()
    return read_latest(spark, f"{root}/edges")


def stop_revisions_stream(spark, base_dir):
    from routegraph.streaming import jobs

    root, progress = _stream_folders(spark, "stop_revisions_stream")
    q = jobs.start_current_stops(
        jobs.revision_stream(spark, base_dir), read_route_stops(spark, base_dir), root, progress
    )
    q.awaitTermination()
    return read_latest(spark, f"{root}/current")
