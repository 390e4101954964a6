"""Order-dependent operators that stay distributed under skew.

Pairing each stop with the next stop of its line is a ``lead`` over a window
partitioned by line.  A plain ``Window.partitionBy(line)`` sends every row of
a line to one task, so one very long line (or one line holding a large share
of all rows) becomes a single straggler task that must sort it alone.

``link_sequence`` windows ordinary groups whole, so each row is read and sorted
once.  Groups with more than ``bucket_rows`` rows are range-partitioned by their
full sort key, which includes the unique tie-break: outliers, equal values and
missing values all split evenly.  The window then runs per (group, partition),
and a small table with the first row and the size of each partition links the
partitions of a group.  The partitions are checkpointed, so every later read sees
the same ones.

``global_position`` numbers rows 1..n in a total order: a range-partitioned
sort, tagged with each row's partition and index and checkpointed so that
every later read sees the same partitions, plus one offset per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegraph.session import checkpoint_dir

DEFAULT_BUCKET_ROWS = 1_000_000


def link_sequence(
    df: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    carry: list[str],
    prefix: str = "next_",
    position: str | None = None,
    bucket_rows: int | None = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Give every row its successor's ``carry`` columns within its group.

    Rows are ordered by ``value`` ascending with nulls last, then by the
    unique ``tiebreak``.  Every input row is returned with ``prefix + c`` per
    carried column (null on the last row of a group), a boolean
    ``_has_next`` and, if ``position`` is given, its 1-based position in the
    group.  ``bucket_rows=None`` uses one window partition per group; otherwise a job
    looks for longer groups first.
    """
    nexts = [prefix + c for c in carry]
    missing = F.col(value).isNull()
    long_groups = None
    if bucket_rows is not None:
        long_groups = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > bucket_rows).select(group)
    if long_groups is None or long_groups.isEmpty():
        w = Window.partitionBy(group).orderBy(missing, value, tiebreak)
        extra = [F.row_number().over(w).cast("int").alias(position)] if position else []
        return df.select(
            "*",
            *[F.lead(c).over(w).alias(n) for c, n in zip(carry, nexts)],
            F.lead(F.lit(True)).over(w).isNotNull().alias("_has_next"),
            *extra,
        )

    checkpoint_dir(df.sparkSession)
    long_groups = long_groups.checkpoint(eager=True)
    in_long = df.join(long_groups, group, "left_semi")
    parts = math.ceil(in_long.count() / bucket_rows) + 1
    tagged = (
        in_long.repartitionByRange(parts, group, missing, value, tiebreak)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy(group, "_bucket").orderBy(missing, value, tiebreak)
    linked = tagged.select(
        "*",
        *[F.lead(c).over(w).alias(f"_in_{i}") for i, c in enumerate(carry)],
        F.lead(F.lit(True)).over(w).isNotNull().alias("_in_bucket"),
        F.row_number().over(w).alias("_local"),
    )
    short = link_sequence(
        df.join(long_groups, group, "left_anti"), group, value, tiebreak, carry, prefix, position, bucket_rows=None
    )

    # One row per bucket of a long group; its window spans one group's buckets.
    head = F.min(
        F.struct(missing.alias("_m"), F.col(value).alias("_v"), F.col(tiebreak).alias("_t"),
                 *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    )
    buckets = (
        tagged.groupBy(group, "_bucket")
        .agg(head.alias("_head"), F.count(F.lit(1)).alias("_n"))
    )
    bw = Window.partitionBy(group).orderBy("_bucket")
    bucket_info = buckets.select(
        group,
        "_bucket",
        F.lead("_head").over(bw).alias("_next_head"),
        F.coalesce(
            F.sum("_n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    extra_long = [(F.col("_offset") + F.col("_local")).cast("int").alias(position)] if position else []
    long_rows = (
        linked.join(bucket_info, [group, "_bucket"], "left")
        .select(
            *df.columns,
            *[
                F.when(F.col("_in_bucket"), F.col(f"_in_{i}"))
                .otherwise(F.col(f"_next_head._c{i}"))
                .alias(n)
                for i, n in enumerate(nexts)
            ],
            (F.col("_in_bucket") | F.col("_next_head").isNotNull()).alias("_has_next"),
            *extra_long,
        )
    )
    return short.unionByName(long_rows)


def global_position(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total ``order``.

    Runs a job: the sorted rows are checkpointed with their partition index
    and in-partition index, so the per-partition counts and the final numbers
    are read from the same, fixed partitions.
    """
    checkpoint_dir(df.sparkSession)
    mask = (1 << 33) - 1
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask)) + 1)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so the running sum and the broadcast stay small.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )
