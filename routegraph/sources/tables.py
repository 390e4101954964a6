"""Reading the network's tables.

A network folder holds three Parquet tables:

* ``route_stops``: the raw stop file, every field as text plus ``row_id``
  (the row's position in the source file).
* ``stop_revisions``: a change feed of inserts, updates and deletes to stop rows.
* ``line_palette``: drawing colours of some lines.

Raw stop files can also be read from CSV with the original header names
(``read_stop_csv``); the header is mapped to fixed column names and file
order becomes ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STOP_TEXT_COLUMNS = [
    "stop_id", "station_name", "dist_km", "line", "opened", "layout", "lat", "lon",
]
STOP_COLUMNS = ["row_id", *STOP_TEXT_COLUMNS]

# Header names of the published metro stop file, mapped to our column names.
STOP_FILE_HEADER = {
    "ID (Station ID)": "stop_id",
    "Station Names": "station_name",
    "Dist. From First Station(km)": "dist_km",
    "Metro Line": "line",
    "Opened(Year)": "opened",
    "Layout": "layout",
    "Latitude": "lat",
    "Longitude": "lon",
}

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType(), False),
        T.StructField("row_id", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        *[T.StructField(c, T.StringType(), True) for c in STOP_TEXT_COLUMNS],
    ]
)

STOP_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in STOP_TEXT_COLUMNS]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_route_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw stop table with fixed column names (header names are mapped)."""
    df = spark.read.parquet(table_path(base_dir, "route_stops"))
    return select_stop_columns(df)


def read_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "stop_revisions")).select(
        *REVISION_SCHEMA.fieldNames()
    )


def read_palette(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "line_palette")).select("line", "color")


def select_stop_columns(df: DataFrame) -> DataFrame:
    """Rename known header names to fixed names and keep the stop columns."""
    for source, target in STOP_FILE_HEADER.items():
        if source in df.columns and target not in df.columns:
            df = df.withColumnRenamed(source, target)
    return df.select(
        F.col("row_id").cast("long").alias("row_id"),
        *[F.col(c).cast("string").alias(c) for c in STOP_TEXT_COLUMNS],
    )


def read_stop_csv(
    spark: SparkSession,
    path: str,
    header: dict[str, str] | None = None,
) -> DataFrame:
    """Read a raw stop file in CSV, every column as text.  Empty fields are null, quoted or not.

    The header is mapped to fixed names by ``header`` (default: the published
    metro file's header).  ``row_id`` numbers rows 1, 2, ... in file order:
    files by path, then splits by offset, then rows within a split, using a
    distributed range sort, so no single task sees the whole file.
    """
    mapping = dict(STOP_FILE_HEADER if header is None else header)
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    for source, target in mapping.items():
        if source in raw.columns:
            raw = raw.withColumnRenamed(source, target)
    missing = [c for c in STOP_TEXT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"stop file {path} lacks columns {missing}")
    positioned = raw.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in STOP_TEXT_COLUMNS],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    from routegraph.operators.ordering import global_position

    numbered = global_position(positioned, ["_file", "_block", "_pos"], "row_id")
    return numbered.select(*STOP_COLUMNS)


def stops_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Small stop tables built in memory, with text columns (for examples)."""
    return spark.createDataFrame(rows, STOP_SCHEMA)

