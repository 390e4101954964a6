"""Typing and validating stop rows.

Three graph profiles read the same stop table and keep different rows:

* ``DIRECTED``: name, line, stop id, distance and both coordinates present;
  no bounding box.  Feeds the weighted directed graph and the traffic model.
* ``UNDIRECTED``: name, line, stop id and coordinates present and inside the
  map box; distance may be missing (such stops sort last on their line).
  Feeds the dashboard.
* ``MULTIGRAPH``: name, line and distance present; nothing else checked.
  Feeds the multigraph ranking report.

Rows are only ever filtered here, never repaired: a dropped stop is bridged
when stops are paired, so its neighbours become adjacent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routegraph.functions.names import clean_label, station_key
from routegraph.functions.numbers import parse_decimal

NUMERIC_COLUMNS = ["stop_id", "dist_km", "lat", "lon"]
TYPED_COLUMNS = ["row_id", "stop_id", "station_name", "dist_km", "line", "lat", "lon"]
INGEST_COLUMNS = [
    "row_id", "stop_id", "station_name", "dist_km", "line", "opened", "layout", "lat", "lon",
]


@dataclass(frozen=True)
class Box:
    """Closed latitude/longitude rectangle; both ends are inside."""

    lat_min: float = 28.0
    lat_max: float = 29.5
    lon_min: float = 76.5
    lon_max: float = 78.5

    def contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)


MAP_BOX = Box()


@dataclass(frozen=True)
class Profile:
    """Which stops a graph profile keeps."""

    name: str
    required: tuple[str, ...]
    box: Box | None = None


DIRECTED = Profile("directed", ("stop_id", "dist_km", "station_name", "line", "lat", "lon"))
UNDIRECTED = Profile("undirected", ("stop_id", "station_name", "line", "lat", "lon"), MAP_BOX)
MULTIGRAPH = Profile("multigraph", ("station_name", "line", "dist_km"))
PROFILES = {p.name: p for p in (DIRECTED, UNDIRECTED, MULTIGRAPH)}


def coerce_stops(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse stop id, distance, latitude and longitude to doubles.

    Text that is not a plain decimal becomes null.  With ``keep_text`` the
    unused ``opened`` and ``layout`` columns are passed through as well.
    """
    cols = INGEST_COLUMNS if keep_text else TYPED_COLUMNS
    return raw.select(
        *[
            parse_decimal(c).alias(c) if c in NUMERIC_COLUMNS else F.col(c)
            for c in cols
        ]
    )


def valid_for(profile: Profile) -> Column:
    """Row filter of a profile over typed stops."""
    cond = F.lit(True)
    for c in profile.required:
        cond = cond & F.col(c).isNotNull()
    if profile.box is not None:
        cond = cond & profile.box.contains(F.col("lat"), F.col("lon"))
    return cond


def clean_stops(typed: DataFrame, profile: Profile) -> DataFrame:
    """Typed stops that the profile keeps (repeated rows stay).

    Spark would parse a number anew in every condition on it.  Numbers that come out
    of ``inline`` are parsed once a row.
    """
    numbers = [c for c in profile.required if c in NUMERIC_COLUMNS]
    others = [c for c in typed.columns if c not in numbers]
    parsed = typed.select(*others, F.inline(F.array(F.struct(*numbers))))
    return parsed.where(valid_for(profile)).select(*typed.columns)


def with_station_key(stops: DataFrame, name: str = "station_name") -> DataFrame:
    return stops.withColumn("station_key", station_key(name))


def stops_outside_box(typed: DataFrame, box: Box = MAP_BOX) -> DataFrame:
    """Stops that pass the dashboard's presence checks but lie outside the box."""
    present = valid_for(Profile("present", UNDIRECTED.required))
    return typed.where(present & ~box.contains(F.col("lat"), F.col("lon"))).select(
        "row_id", "station_name", station_key("station_name").alias("station_key"),
        "line", "lat", "lon",
    )


def quarantine(typed: DataFrame, profile: Profile = DIRECTED) -> DataFrame:
    """Rows failing the profile's presence checks, with the missing columns.

    ``missing`` lists the required columns that are null after parsing,
    sorted.  Together with ``clean_stops(typed, profile)`` (for a profile
    without a box) these rows partition the stop table.
    """
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(profile.required)]
    missing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        typed.select("row_id", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )


def name_keys(raw: DataFrame) -> DataFrame:
    """Every distinct raw spelling with its station key and clean label."""
    names = raw.select("station_name").where(F.col("station_name").isNotNull()).distinct()
    label = clean_label("station_name")
    return names.select("station_name", F.lower(label).alias("station_key"), label.alias("label"))


def repeated_stops(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``row_id`` (nulls equal)."""
    cols = [c for c in raw.columns if c != "row_id"]
    return (
        raw.groupBy(*cols)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("row_id")).alias("row_ids"),
        )
        .where("copies >= 2")
        .select("first_row_id", "copies", "row_ids")
    )


def coordinate_conflicts(stops: DataFrame) -> DataFrame:
    """Stations whose stops carry more than one distinct (lat, lon) pair."""
    keyed = with_station_key(stops)
    per_point = keyed.groupBy("station_key", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_point.groupBy("station_key")
        .agg(
            F.count(F.lit(1)).alias("n_coords"),
            (F.max("lat") - F.min("lat")).alias("lat_span"),
            (F.max("lon") - F.min("lon")).alias("lon_span"),
            F.sum("n").alias("stops"),
        )
        .where("n_coords > 1")
    )
