"""End-to-end runs that write their outputs.

Each run takes the folder of a network's tables and an output folder.  With
no output folder, a fresh one is made under the session's output setting
(see ``routegraph.session``).  Runs return the main table as read back from
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routegraph.operators import cleaning, graph, revisions, traffic
from routegraph.plans import queries as q
from routegraph.plans.network import Network
from routegraph.session import fresh_folder
from routegraph.sources import sinks
from routegraph.sources.tables import read_revisions, read_route_stops, read_stop_csv


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_folder(spark, name)


def stops_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw stop table as a typed table (every row kept)."""
    out = _out(spark, out_dir, "stops_ingest")
    typed = cleaning.coerce_stops(read_route_stops(spark, base_dir), keep_text=True)
    return sinks.write_parquet(typed, f"{out}/stops")


def stops_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split stops into clean rows and quarantined rows, written apart."""
    out = _out(spark, out_dir, "stops_quarantine")
    typed = cleaning.coerce_stops(read_route_stops(spark, base_dir))
    sinks.write_parquet(cleaning.clean_stops(typed, cleaning.DIRECTED), f"{out}/clean")
    return sinks.write_parquet(cleaning.quarantine(typed), f"{out}/quarantine")


def stop_revisions_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed and write the current stop table, replacing the last one."""
    out = _out(spark, out_dir, "current_stops")
    merged = revisions.merge_changes(read_route_stops(spark, base_dir), read_revisions(spark, base_dir))
    return sinks.write_parquet(merged, f"{out}/stops")


def stop_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each stop row; ``revisions.stops_at`` looks up the table of a moment in it."""
    out = _out(spark, out_dir, "stop_history")
    versions = revisions.stop_versions(read_route_stops(spark, base_dir), read_revisions(spark, base_dir))
    return sinks.write_parquet(versions, f"{out}/history")


def stop_file_run(spark: SparkSession, path: str, header: dict[str, str] | None = None) -> DataFrame:
    """Station statistics straight from a raw CSV stop file (see ``read_stop_csv``)."""
    return Network(cleaning.coerce_stops(read_stop_csv(spark, path, header)), cleaning.DIRECTED).station_stats()


def own_label_run(
    spark: SparkSession, base_dir: str, labels: DataFrame, label: str, out_dir: str | None = None, **forest_args
) -> DataFrame:
    """Fit and judge the traffic model on a caller's own figures, and score every station.

    ``labels`` has one row per ``station_key`` with the figure in column ``label``; stations
    without one are scored all the same.  Writes ``holdout_metrics`` (over the held-out
    stations with a label), ``feature_importance`` and ``predictions``.
    """
    out = _out(spark, out_dir, "own_label_run")
    stats = Network(cleaning.coerce_stops(read_route_stops(spark, base_dir)), cleaning.DIRECTED).station_stats()
    own = labels.select("station_key", F.col(label).cast("double").alias("label"))
    rows = sinks.write_parquet(traffic.holdout_split(stats.join(own, "station_key", "left")), f"{out}/labelled_stats")
    model = traffic.fit_forest(rows.where("not is_test"), "label", **forest_args)
    scored = traffic.predict(model, rows).select("station_key", "station_name", "is_test", "label", "prediction")
    scored = sinks.write_parquet(scored, f"{out}/predictions")
    held = scored.where("is_test and label is not null")
    sinks.write_parquet(traffic.regression_metrics(held, "label"), f"{out}/holdout_metrics")
    sinks.write_parquet(traffic.feature_importance(model, spark), f"{out}/feature_importance")
    return scored


def graph_export_nodes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multigraph node list ``Id,Label``, one row per raw spelling, as CSV."""
    out = _out(spark, out_dir, "graph_export")
    net = q.network(spark, base_dir, "multigraph")
    ids = graph.vertex_ids(graph.station_keys(net.stops))
    names = net.stops.select("station_name").distinct().withColumn(
        "station_key", graph.station_key("station_name")
    )
    nodes = names.join(ids, "station_key").select(F.col("id").alias("Id"), F.col("station_name").alias("Label"))
    return sinks.write_csv(nodes, f"{out}/nodes")


def graph_export_edges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multigraph edge list ``Source,Target``, one row per consecutive pair, as CSV."""
    out = _out(spark, out_dir, "graph_export")
    net = q.network(spark, base_dir, "multigraph")
    # Ids are computed in place, so hub stations join nothing; this job fails if two keys share one.
    graph.vertex_ids(graph.station_keys(net.stops)).agg(F.max("id")).collect()
    edges = net.edges.select(graph.vertex_id("src_key").alias("Source"), graph.vertex_id("dst_key").alias("Target"))
    return sinks.write_csv(edges, f"{out}/edges")


def analysis_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stops to directed statistics, rankings, model scores and the predictions file.

    Writes under ``out_dir``: the typed stops, the reports (busiest, least
    connected, isolated, top PageRank, holdout metrics, cross-validated R2,
    feature importance) as Parquet, and ``predictions`` as CSV sorted by
    predicted traffic descending.  Returns the predictions read back.
    """
    out = _out(spark, out_dir, "analysis_run")
    typed = sinks.write_parquet(
        cleaning.coerce_stops(read_route_stops(spark, base_dir)), f"{out}/typed_stops"
    )
    net = Network(typed, cleaning.DIRECTED)
    stats = net.station_stats()
    s = net.stations.select("station_key", "station_name").join(net.degrees, "station_key")
    from routegraph.operators import rankings

    reports = {
        "busiest_stations": rankings.top_k(s, [F.desc("degree"), F.asc("station_key")], 10),
        "least_connected": rankings.tail_k(
            s, [F.desc("degree"), F.asc("station_key")], [F.asc("degree"), F.desc("station_key")], 10
        ),
        "isolated_stations": graph.isolated(net.stations, net.edges).select("station_key", "station_name"),
        "top_pagerank": rankings.top_k(stats, [F.desc("pagerank"), F.asc("station_key")], 10),
    }
    for name, df in reports.items():
        columns = [c for c in ("rank", "station_key", "station_name") if c in df.columns]
        columns += {"busiest_stations": ["degree"], "least_connected": ["degree"], "top_pagerank": ["pagerank"]}.get(name, [])
        sinks.write_parquet(df.select(columns), f"{out}/{name}")

    labelled = traffic.holdout_split(traffic.with_traffic_proxy(stats))
    labelled = sinks.write_parquet(labelled, f"{out}/labelled_stats")
    model = traffic.fit_forest(labelled.where(~F.col("is_test")))
    held = traffic.predict(model, labelled.where("is_test"))
    sinks.write_parquet(traffic.regression_metrics(held), f"{out}/holdout_metrics")
    tm = q.TrafficModel(labelled)
    tm._model = model
    sinks.write_parquet(tm.cross_validated(), f"{out}/cross_validated_r2")
    sinks.write_parquet(traffic.feature_importance(model, spark), f"{out}/feature_importance")

    predictions = tm.scored().orderBy(F.desc("predicted_traffic"), F.asc("station_key"))
    return sinks.write_csv(predictions, f"{out}/predictions")


def dashboard_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boxed stops to every dashboard table; returns the headline row.

    All tables come from one cleaned stop table, written first, so their
    station counts agree.
    """
    out = _out(spark, out_dir, "dashboard_run")
    typed = sinks.write_parquet(
        cleaning.coerce_stops(read_route_stops(spark, base_dir)), f"{out}/typed_stops"
    )
    net = Network(typed, cleaning.UNDIRECTED).keep()
    palette_dir = base_dir
    tables = {
        "geo_map_points": q._hub_points(net, 6, q.dashboard.GEO_SIZE, "lon", "lat").select(
            "station_key", "lon", "lat", "pagerank", "size", "hub_rank", "hub_label"
        ),
        "route_polylines": q.dashboard.line_colors(
            net.line_order.select("line", "seq", "row_id", "lon", "lat"),
            q.read_palette(spark, palette_dir),
        ).select("line", "seq", "row_id", "lon", "lat", "color"),
        "map_extent": q.dashboard.map_extent(net.stations),
        "topology_nodes": q._hub_points(net, 5, q.dashboard.TOPOLOGY_SIZE).select(
            "station_key", "pagerank", "size", "hub_rank", "hub_label"
        ),
        "undirected_edges": net.edges,
        "pagerank_panel": q._top_undirected(net, 12).select("rank", "label", "pagerank"),
        "line_panel": q.dashboard.line_colors(
            q.rankings.top_k(
                q.dashboard.stations_per_line(net.stops),
                [F.desc("stations"), F.asc("line")], 8,
            ),
            q.read_palette(spark, palette_dir),
        ).select("rank", "line", "stations", "color"),
    }
    for name, df in tables.items():
        sinks.write_parquet(df, f"{out}/{name}")
    return sinks.write_parquet(q.summary_of(net), f"{out}/network_summary")
