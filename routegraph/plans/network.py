"""One graph profile of a route network, with its derived tables.

A ``Network`` is built from typed stops (numbers parsed) and a profile.
Its tables are lazy DataFrames, computed at most once per object; PageRank
runs its iterations on first use and is then read from its checkpoint.

Profiles (see ``routegraph.operators.cleaning``):

* ``directed``: weighted directed graph, self-pairs dropped, PageRank with
  damping 0.9 using the weights; every station of the stop table is a vertex.
* ``undirected``: stops inside the map box, one undirected edge per station
  pair with its set of lines, unweighted PageRank with damping 0.9.
* ``multigraph``: every consecutive pair is an edge (loops and repeats kept),
  degrees count every edge, PageRank with damping 0.85 scaled to sum to the
  number of stations.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegraph.operators import cleaning, graph
from routegraph.operators.ordering import DEFAULT_BUCKET_ROWS
from routegraph.operators.pagerank import pagerank
from routegraph.session import stored

DAMPING = {"directed": 0.9, "undirected": 0.9, "multigraph": 0.85}


class Network:
    """Stops of one profile and the graph built from them."""

    def __init__(
        self,
        typed_stops: DataFrame,
        profile: cleaning.Profile,
        bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
        pagerank_tol: float = 1e-5,
    ):
        self.profile = profile
        self.typed = typed_stops
        self.bucket_rows = bucket_rows
        self.pagerank_tol = pagerank_tol
        self._pagerank: DataFrame | None = None
        self._kept = False

    def keep(self) -> Network:
        """Work out stations and edges once, for reports that read them several times."""
        if not self._kept:
            self.stations, self.edges = stored(self.stations, "stations"), stored(self.edges, "edges")
            self._kept = True
        return self

    @cached_property
    def stops(self) -> DataFrame:
        return cleaning.clean_stops(self.typed, self.profile)

    @cached_property
    def stations(self) -> DataFrame:
        """One row per station key; centroid and lines for the mapped profiles."""
        if self.profile.name == "multigraph":
            return graph.first_names(self.stops)
        return graph.station_table(self.stops, with_label=self.profile.name == "undirected")

    @cached_property
    def line_order(self) -> DataFrame:
        return graph.line_order(self.stops, self.bucket_rows)

    @cached_property
    def pairs(self) -> DataFrame:
        return self.line_order.where("_has_next").select(
            "row_id", "next_row_id", "line", "seq", "src_key", "dst_key", "name", "next_name"
        )

    @cached_property
    def edges(self) -> DataFrame:
        if self.profile.name == "directed":
            return graph.directed_edges(self.pairs)
        if self.profile.name == "undirected":
            return graph.undirected_edges(self.pairs)
        return graph.multigraph_edges(self.pairs)

    @cached_property
    def arcs(self) -> DataFrame:
        """Directed (src_key, dst_key) rows, one per edge as degrees count them."""
        if self.profile.name == "undirected":
            e = self.edges
            return e.select("src_key", "dst_key").unionByName(
                e.select(F.col("dst_key").alias("src_key"), F.col("src_key").alias("dst_key"))
            )
        return self.edges.select("src_key", "dst_key")

    @cached_property
    def degrees(self) -> DataFrame:
        """Degrees of every station (0 without edges) for directed/undirected;
        only stations with edges for the multigraph."""
        if self.profile.name == "multigraph":
            return graph.degree_counts(self.edges)
        return graph.station_degrees(self.stations, self.edges)

    def pagerank(self, stations: DataFrame | None = None) -> DataFrame:
        """(station_key, pagerank) for every station of the profile.

        ``stations``: the stations' keys, if already worked out.
        """
        if self._pagerank is None:
            vertices = (stations or self.stations).select(F.col("station_key").alias("key"))
            weight = F.col("weight") if self.profile.name == "directed" else F.lit(1)
            weighted = self.edges.select(
                F.col("src_key").alias("src"), F.col("dst_key").alias("dst"), weight.alias("weight")
            )
            result = pagerank(
                vertices, weighted, DAMPING[self.profile.name], tol=self.pagerank_tol,
                undirected=self.profile.name == "undirected",
            )
            ranks = result.ranks.withColumnRenamed("key", "station_key")
            if self.profile.name == "multigraph":
                n = ranks.agg(F.count(F.lit(1)).alias("_n"))
                ranks = ranks.crossJoin(F.broadcast(n)).select(
                    "station_key", (F.col("pagerank") * F.col("_n")).alias("pagerank")
                )
            self._pagerank = ranks
        return self._pagerank

    def ranked_stations(self, *columns: str) -> DataFrame:
        """PageRank and these columns of every station, with the station table worked out once."""
        stations = self.stations.select("station_key", *columns)
        if not self._kept:
            stations = stored(stations, "stations")
        return stations.join(self.pagerank(stations), "station_key")

    def fixed_round_pagerank(self, rounds: int) -> DataFrame:
        vertices = self.stations.select(F.col("station_key").alias("key"))
        weighted = self.edges.select(
            F.col("src_key").alias("src"), F.col("dst_key").alias("dst"), "weight"
        )
        result = pagerank(vertices, weighted, DAMPING[self.profile.name], rounds=rounds)
        return result.ranks.withColumnRenamed("key", "station_key")

    def station_stats(self) -> DataFrame:
        """Directed statistics: name, degrees, PageRank and line count per station, worked out once."""
        self.keep()
        stats = (
            self.stations.select("station_key", "station_name", "num_lines")
            .join(self.degrees, "station_key")
            .join(self.pagerank(), "station_key")
            .select(
                "station_key", "station_name", "degree", "in_degree", "out_degree",
                "pagerank", "num_lines",
            )
        )
        return stored(stats, "station-stats")
