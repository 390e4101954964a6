"""Session settings the jobs rely on.

Iterative jobs (PageRank) cut their lineage with reliable checkpoints, and
jobs that write files need a place to put them.  Both come from the session:

* ``spark.checkpoint.dir`` names the shared folder for checkpoints.  On a
  local master without one, a fresh temporary folder is used; on a cluster
  the setting is required, because a machine-local folder would not survive
  the loss of an executor.
* ``spark.routegraph.outputDir`` names the folder under which jobs write
  their tables when the caller passes no folder; otherwise a fresh folder
  under the checkpoint directory is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.routegraph.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one up on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="routegraph-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "for reliable checkpoints on a cluster"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of one job."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to a fresh folder (see ``fresh_folder``) and read from there.

    Later steps then neither repeat the work nor depend on an executor's disk.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recommended_settings() -> dict[str, str]:
    """Settings the jobs are tuned for; callers merge them into their builder."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
