"""Applying a change feed of stop rows.

Each change names a ``row_id`` and carries the full new image of the row
(or nothing, for a delete).  Per row the winning change is the one with the
latest ``changed_at``, ties to the larger ``revision_id``; arrival order
does not matter, and a redelivered change (an identical row) counts once.
The winner's image replaces the row whatever its op says; a winning delete
removes it.

Winners are found with ``max_by`` over a struct, which aggregates partially
on each map task, so a row with very many changes does not gather them in
one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegraph.sources.tables import STOP_COLUMNS, STOP_TEXT_COLUMNS


def _order_key() -> F.Column:
    return F.struct("changed_at", "revision_id")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with redelivered (identical) rows counted once."""
    return changes.dropDuplicates()


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per ``row_id``: the winning change, with its image and op."""
    image = F.struct("revision_id", "op", "changed_at", "received_at", *STOP_TEXT_COLUMNS)
    return (
        changes.groupBy("row_id")
        .agg(F.max_by(image, _order_key()).alias("w"))
        .select("row_id", "w.*")
    )


def merge_changes(stops: DataFrame, changes: DataFrame) -> DataFrame:
    """Current stop rows after applying the feed as an upsert.

    Rows without a change are kept; changed rows take the winner's image;
    rows whose winner is a delete are dropped; inserts may add row ids.
    """
    winners = winning_changes(changes)
    untouched = stops.join(winners.select("row_id"), "row_id", "left_anti")
    changed = winners.where(F.col("op") != "delete").select(*STOP_COLUMNS)
    return untouched.select(*STOP_COLUMNS).unionByName(changed)


def stop_versions(stops: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version that each stop row has had, and from when to when it held.

    ``valid_from`` is null for the rows of ``stops``, ``valid_to`` for versions that still
    hold.  A version that ended at the moment it began is left out.
    """
    first = stops.select("*", F.lit("insert").alias("op"))
    events = first.unionByName(distinct_changes(changes).drop("received_at"), allowMissingColumns=True)
    by_time = Window.partitionBy("row_id").orderBy("changed_at", "revision_id")
    held = events.withColumn("valid_to", F.lead("changed_at").over(by_time)).where(
        "op != 'delete' and (changed_at is null or valid_to is null or changed_at < valid_to)"
    )
    return held.select(
        "row_id", F.row_number().over(by_time).alias("version"), F.col("changed_at").alias("valid_from"), "valid_to", *STOP_TEXT_COLUMNS
    )


def stops_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The stop table as it stood at ``moment``, from the table of ``stop_versions``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(*STOP_COLUMNS)


def stale_changes(changes: DataFrame) -> DataFrame:
    """Changes that never take effect, with the change that supersedes them."""
    unique = distinct_changes(changes)
    winners = winning_changes(unique).select(
        "row_id",
        F.col("revision_id").alias("superseded_by"),
        F.col("received_at").alias("_won_at"),
    )
    return (
        unique.join(winners, "row_id")
        .where(F.col("revision_id") != F.col("superseded_by"))
        .select(
            "revision_id",
            "row_id",
            "op",
            "superseded_by",
            (F.col("received_at") > F.col("_won_at")).alias("arrived_after_winner"),
        )
    )


def redelivered(changes: DataFrame) -> DataFrame:
    """Revision ids delivered two or more times, with their delivery count."""
    return (
        changes.groupBy("revision_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where("deliveries >= 2")
    )
