"""Session settings for running the jobs at scale.

The jobs need nothing beyond a ``SparkSession``; these settings are the
ones worth having on a cluster.  ``configure`` sets runtime SQL options
only; pass ``overrides`` for values a cluster tunes differently.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed ones (one plant can hold a large
# share of all readings).  The advisory size keeps shuffle partitions at a
# size an executor core sorts and aggregates in memory.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the recommended settings, with ``overrides`` taking precedence."""
    wanted = dict(RECOMMENDED)
    wanted.update(overrides or {})
    for key, value in wanted.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the session checkpoints to; raises when it is unset."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder
