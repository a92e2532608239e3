"""Session settings the jobs rely on, and where jobs keep their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs.

    * UTC session time zone: all stored timestamps are zone-less and day
      buckets come from the athlete's local wall clock, never the host's.
    * Duplicate JSON object keys are legal (the later one wins), so JSON
      validity checks must accept them.
    * Maps built from JSON or entries keep the last value of a repeated key,
      as JSON readers do.
    * Adaptive execution re-plans joins and coalesces small shuffles.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it.  It is never
    invented here: a job on a cluster must be told where shared storage is.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage so jobs can write tables"
        )
    if not current:  # setting it again would start a new subfolder and hide the tables saved before
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_for(spark: SparkSession, tables_dir: str) -> str:
    """Folder holding the tables derived from one input folder.

    Separate inputs get separate warehouses, so an upsert never merges rows
    derived from another data set.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/pacework/{tag}"
