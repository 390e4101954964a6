"""Incremental versions of the station table, line counts, edges and merge.

* ``station_table``: a streaming aggregation per station key (first name by
  smallest row id, mean coordinates, set of lines); Spark's state store keeps
  the running aggregates, and each micro-batch writes the current table as a
  new version (see ``routegraph.sources.versions``).
* ``stations_per_line``: streaming de-duplication of (line, name) followed by
  a count per line.
* ``directed_edges``: a late stop can fall between two stops of its line,
  replacing their pair with two pairs, so edge weights can go down.  Each
  micro-batch stores its stops sorted by a hash bucket of the line,
  re-pairs only the buckets it touched and writes their per-line pair
  counts as a new version.  A manifest of at most one row per bucket names
  the newest version of every bucket, and the edges are re-summed from the
  versions it names.  Every step is a new version keyed by the batch id, so
  a replayed batch adds an equal attempt and never doubles rows.
* ``current_stops``: the winning change per row id (latest ``changed_at``,
  then larger ``revision_id``) is a streaming ``max_by`` aggregation; each
  micro-batch writes the winners and the current stop table as new versions.

No job deletes or replaces files: outputs are read with
``versions.read_latest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routegraph.functions.names import station_key
from routegraph.operators import cleaning, graph
from routegraph.sources.tables import REVISION_SCHEMA, STOP_COLUMNS, STOP_SCHEMA, STOP_TEXT_COLUMNS
from routegraph.sources.versions import finished_versions, latest_version, write_version

DEFAULT_LINE_BUCKETS = 64


def stop_stream(spark: SparkSession, folder: str, pattern: str = "route_stops*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Raw stop rows arriving in ``folder`` as Parquet files, or in table folders that match ``pattern``."""
    reader = spark.readStream.schema(STOP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").select(*STOP_COLUMNS)


def revision_stream(spark: SparkSession, folder: str, pattern: str = "stop_revisions*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Change-feed rows arriving in ``folder`` as Parquet files, or in table folders that match ``pattern``."""
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").select(*REVISION_SCHEMA.fieldNames())


def _start(df: DataFrame, mode: str, checkpoint: str, handler, once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- station table


def start_station_table(stops: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the directed station table of all rows so far."""
    typed = cleaning.clean_stops(cleaning.coerce_stops(stops), cleaning.DIRECTED)
    agg = (
        typed.withColumn("station_key", station_key("station_name"))
        .groupBy("station_key")
        .agg(
            F.min(F.struct("row_id", "station_name")).alias("first"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.collect_set("line").alias("lines"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table = batch.select(
            "station_key",
            F.col("first.station_name").alias("station_name"),
            "lat",
            "lon",
            F.array_sort("lines").alias("lines"),
            F.size("lines").cast("long").alias("num_lines"),
        )
        write_version(table, out, batch_id)

    return _start(agg, "complete", checkpoint, write, once)


# ---------------------------------------------------------------- stations per line


def start_stations_per_line(stops: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the distinct raw names per line of boxed stops."""
    boxed = cleaning.clean_stops(cleaning.coerce_stops(stops), cleaning.UNDIRECTED)
    counts = (
        boxed.select("line", "station_name")
        .dropDuplicates(["line", "station_name"])
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("stations"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out, batch_id)

    return _start(counts, "complete", checkpoint, write, once)


# ---------------------------------------------------------------- directed edges


def start_directed_edges(stops: DataFrame, root: str, checkpoint: str,
                         buckets: int = DEFAULT_LINE_BUCKETS, once: bool = True) -> StreamingQuery:
    """Keep ``root/edges`` equal to the directed edges of all rows so far."""
    typed = cleaning.clean_stops(cleaning.coerce_stops(stops), cleaning.DIRECTED)
    staged = typed.withColumn("bucket", F.pmod(F.xxhash64("line"), F.lit(buckets)).cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Sorted by bucket, so the row-group statistics let a bucket filter
        # skip most of the stored stops.
        write_version(batch.sortWithinPartitions("bucket", "line"), f"{root}/stops", batch_id)
        # At most ``buckets`` values reach the driver.
        touched = [r.bucket for r in batch.select("bucket").distinct().collect()]
        if not touched:
            if latest_version(spark, f"{root}/edges") is None:
                write_version(spark.createDataFrame([], "src_key string, dst_key string, weight long"), f"{root}/edges", batch_id)
            return
        stop_versions = list(finished_versions(spark, f"{root}/stops").values())
        stored = spark.read.parquet(*stop_versions).where(F.col("bucket").isin(touched))
        pairs = graph.line_order(stored.drop("bucket")).where("_has_next")
        per_line = (
            pairs.where(F.col("src_key") != F.col("dst_key"))
            .groupBy(F.pmod(F.xxhash64("line"), F.lit(buckets)).cast("int").alias("bucket"),
                     "line", "src_key", "dst_key")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        # A marker row per touched bucket, so a bucket whose lines lost every
        # pair still gets a folder in this version (markers have n = 0).
        markers = spark.createDataFrame([(b, None, None, None, 0) for b in touched], per_line.schema)
        counts = write_version(per_line.unionByName(markers), f"{root}/line_edges", batch_id, ["bucket"])

        # The manifest has at most ``buckets`` rows, so it is read on the driver.
        previous = latest_version(spark, f"{root}/manifest")
        current = {r.bucket: r.path for r in spark.read.parquet(previous).collect()} if previous else {}
        current.update({b: f"{counts}/bucket={b}" for b in touched})
        manifest = spark.createDataFrame(sorted(current.items()), "bucket int, path string")
        write_version(manifest.coalesce(1), f"{root}/manifest", batch_id)

        line_edges = spark.read.parquet(*current.values()).where(F.col("n") > 0)
        edges = line_edges.groupBy("src_key", "dst_key").agg(F.sum("n").cast("long").alias("weight"))
        write_version(edges, f"{root}/edges", batch_id)

    return _start(staged, "append", checkpoint, write, once)


# ---------------------------------------------------------------- change feed


def start_current_stops(changes: DataFrame, base_stops: DataFrame, root: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Keep ``root/current`` equal to ``base_stops`` with all changes so far applied."""
    image = F.struct("op", *STOP_TEXT_COLUMNS)
    winners = changes.groupBy("row_id").agg(
        F.max_by(image, F.struct("changed_at", "revision_id")).alias("w")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        won = spark.read.parquet(write_version(batch.select("row_id", "w.*"), f"{root}/winners", batch_id))
        kept = base_stops.join(won.select("row_id"), "row_id", "left_anti").select(*STOP_COLUMNS)
        current = kept.unionByName(won.where(F.col("op") != "delete").select(*STOP_COLUMNS))
        write_version(current, f"{root}/current", batch_id)

    return _start(winners, "complete", checkpoint, write, once)
