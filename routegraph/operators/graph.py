"""Building station graphs from cleaned stops.

A station is every stop whose name maps to the same station key.  Stops of
one line (exact line text) are ordered by distance, nulls last, ties by
``row_id``, and each stop is paired with the next one.  From the pairs:

* directed edges: one per ordered key pair, weighted by occurrences, with
  self-pairs dropped;
* undirected edges: one per unordered pair, with the set of lines using it;
* multigraph edges: every pair, self-pairs and repeats included.

Stations with many stops (a hub can hold a large share of all rows) are
handled by partial aggregation: each map task reduces its rows to one
aggregate buffer per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegraph.functions.hashing import vertex_id
from routegraph.functions.names import clean_label, station_key
from routegraph.operators.ordering import DEFAULT_BUCKET_ROWS, link_sequence


def station_table(stops: DataFrame, with_label: bool = False) -> DataFrame:
    """One row per station key: first raw name, centroid and sorted lines.

    ``station_name`` is the raw name of the smallest ``row_id`` (tags and
    spaces intact); ``lat``/``lon`` are plain means over all stops;
    ``lines`` is the sorted set of line texts and ``num_lines`` its size.
    """
    agg = (
        stops.withColumn("station_key", station_key("station_name"))
        .groupBy("station_key")
        .agg(
            F.min_by("station_name", "row_id").alias("station_name"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.array_sort(F.collect_set("line")).alias("lines"),
        )
        .withColumn("num_lines", F.size("lines").cast("long"))
    )
    cols = ["station_key", "station_name", "lat", "lon", "lines", "num_lines"]
    if with_label:
        agg = agg.withColumn("label", clean_label("station_name"))
        cols.insert(2, "label")
    return agg.select(*cols)


def first_names(stops: DataFrame) -> DataFrame:
    """Station key and the raw name of its smallest ``row_id``."""
    return (
        stops.withColumn("station_key", station_key("station_name"))
        .groupBy("station_key")
        .agg(F.min_by("station_name", "row_id").alias("station_name"))
    )


def station_keys(stops: DataFrame) -> DataFrame:
    """Distinct station keys of a stop table."""
    return stops.select(station_key("station_name").alias("station_key")).distinct()


def line_order(stops: DataFrame, bucket_rows: int | None = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every stop with its position on its line and the next stop of the line.

    Lines are exact texts; order is distance ascending with nulls last, then
    ``row_id``.  Adds ``seq`` (from 1), ``src_key``, ``name``, and the next
    stop's ``next_row_id``, ``dst_key`` and ``next_name`` (null on the last
    stop), plus ``_has_next``.  Lines longer than ``bucket_rows`` are split
    into distance buckets (see ``link_sequence``).
    """
    keyed = stops.select(
        "*",
        F.col("station_name").alias("name"),
        station_key("station_name").alias("src_key"),
    )
    linked = link_sequence(
        keyed,
        "line",
        "dist_km",
        "row_id",
        ["row_id", "src_key", "name"],
        prefix="next_",
        position="seq",
        bucket_rows=bucket_rows,
    )
    return linked.withColumnRenamed("next_src_key", "dst_key")


def consecutive_pairs(stops: DataFrame, bucket_rows: int | None = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Pair each stop with the next stop of its line (n stops give n - 1 pairs).

    Output per pair: ``row_id``, ``next_row_id``, ``line``, ``seq`` (position
    of the first stop on its line), ``src_key``, ``dst_key``, ``name`` and
    ``next_name``.  Self-pairs are kept.
    """
    return line_order(stops, bucket_rows).where("_has_next").select(
        "row_id", "next_row_id", "line", "seq", "src_key", "dst_key", "name", "next_name"
    )


def directed_edges(pairs: DataFrame) -> DataFrame:
    """One edge per ordered key pair (self-pairs dropped), weight = occurrences."""
    return (
        pairs.where(F.col("src_key") != F.col("dst_key"))
        .groupBy("src_key", "dst_key")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """One edge per unordered key pair (src < dst), with the sorted set of lines."""
    a = F.least("src_key", "dst_key")
    b = F.greatest("src_key", "dst_key")
    return (
        pairs.where(F.col("src_key") != F.col("dst_key"))
        .select(a.alias("src_key"), b.alias("dst_key"), "line")
        .groupBy("src_key", "dst_key")
        .agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def multigraph_edges(pairs: DataFrame) -> DataFrame:
    """Every consecutive pair as an edge of weight 1, loops and repeats kept."""
    return pairs.select(
        "row_id", "line", "src_key", "dst_key", F.lit(1).cast("int").alias("weight")
    )


def self_loop_pairs(pairs: DataFrame) -> DataFrame:
    """Consecutive stops that map to one station (dropped by the directed graph)."""
    return pairs.where(F.col("src_key") == F.col("dst_key")).select(
        "row_id", "next_row_id", "line", F.col("src_key").alias("station_key"),
        "name", "next_name",
    )


def degree_counts(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree per key of an edge list (one row per edge).

    Each edge becomes two records (its tail and its head), so one shuffle
    computes all three figures; a self-loop counts twice.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src_key").alias("k"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst_key").alias("k"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    return (
        ends.groupBy(F.col("e.k").alias("station_key"))
        .agg(F.sum("e.i").cast("long").alias("in_degree"), F.sum("e.o").cast("long").alias("out_degree"))
        .select(
            "station_key",
            (F.col("in_degree") + F.col("out_degree")).alias("degree"),
            "in_degree",
            "out_degree",
        )
    )


def station_degrees(stations: DataFrame, edges: DataFrame) -> DataFrame:
    """Degrees of every station; stations without edges get 0."""
    deg = degree_counts(edges)
    return stations.select("station_key").join(deg, "station_key", "left").select(
        "station_key",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("degree", "in_degree", "out_degree")],
    )


def isolated(stations: DataFrame, edges: DataFrame) -> DataFrame:
    """Stations that are neither end of any edge."""
    ends = edges.select(F.explode(F.array("src_key", "dst_key")).alias("station_key")).distinct()
    return stations.join(ends, "station_key", "left_anti")


def bidirectional_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b with directed edges both ways, and both weights."""
    fwd = edges.where(F.col("src_key") < F.col("dst_key")).select(
        F.col("src_key").alias("a_key"), F.col("dst_key").alias("b_key"), F.col("weight").alias("weight_ab")
    )
    back = edges.where(F.col("src_key") > F.col("dst_key")).select(
        F.col("dst_key").alias("a_key"), F.col("src_key").alias("b_key"), F.col("weight").alias("weight_ba")
    )
    return fwd.join(back, ["a_key", "b_key"], "inner")


def line_overlap(pairs: DataFrame) -> DataFrame:
    """Pairs of lines with links between the same two stations, in either direction.

    ``shared_links`` counts them; ``links_a`` and ``links_b`` are the links of each line.
    Links that the same lines share are merged into one with a weight first, so two
    lines that run together for long meet once, not at every link.
    """
    ends = F.least("src_key", "dst_key").alias("a"), F.greatest("src_key", "dst_key").alias("b")
    links = pairs.where(F.col("src_key") != F.col("dst_key")).select("line", *ends).distinct()
    sizes = links.groupBy("line").agg(F.count(F.lit(1)).alias("links"))
    # Equal sets of lines have equal sums of 128 bits of hashes.
    bits = [F.bit_xor(F.xxhash64("line")), F.bit_xor(F.xxhash64(F.lit(1), F.col("line")))]
    lines = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), *[x.alias(f"h{i}") for i, x in enumerate(bits)]).where("n > 1")
    merged = lines.groupBy("n", "h0", "h1").agg(F.min(F.struct("a", "b")).alias("link"), F.count(F.lit(1)).alias("weight"))
    served = links.join(merged.select("link.a", "link.b", "weight"), ["a", "b"])
    first = served.select("a", "b", "weight", F.col("line").alias("line_a"))
    second = served.select("a", "b", F.col("line").alias("line_b"))
    shared = first.join(second, ["a", "b"]).where("line_a < line_b").groupBy("line_a", "line_b").agg(F.sum("weight").alias("shared_links"))
    return (
        shared.join(sizes.toDF("line_a", "links_a"), "line_a")
        .join(sizes.toDF("line_b", "links_b"), "line_b")
        .select("line_a", "line_b", "shared_links", "links_a", "links_b")
    )


def station_aliases(stops: DataFrame) -> DataFrame:
    """Distinct raw spellings with their key and the smallest row id using them."""
    return (
        stops.groupBy("station_name")
        .agg(F.min("row_id").alias("first_row_id"))
        .select("station_name", station_key("station_name").alias("station_key"), "first_row_id")
    )


def name_variants(stops: DataFrame) -> DataFrame:
    """Keys written in two or more ways, with the spellings and stop counts."""
    spelled = (
        stops.groupBy("station_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("station_key", station_key("station_name"))
    )
    return (
        spelled.groupBy("station_key")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.array_sort(F.collect_list("station_name")).alias("spellings"),
            F.sum("n").alias("stops"),
        )
        .where("n_spellings >= 2")
    )


def vertex_ids(keys: DataFrame) -> DataFrame:
    """Non-negative 64-bit id per distinct key; fails the job on a collision.

    Ids are xxHash64 of the key with the sign bit cleared.  Two keys sharing
    an id would silently merge stations in an export, so the plan raises an
    error instead.
    """
    ids = keys.select("station_key", vertex_id("station_key").alias("id"))
    w = Window.partitionBy("id")
    checked = ids.withColumn("_keys", F.count(F.lit(1)).over(w))
    return checked.select(
        "station_key",
        F.when(F.col("_keys") == 1, F.col("id"))
        .otherwise(F.raise_error(F.lit("vertex id collision between station keys")))
        .cast("long")
        .alias("id"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Number of stations at each degree value."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("stations"))
