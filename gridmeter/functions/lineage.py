"""Cutting lineage with reliable checkpoints.

Jobs that reuse an intermediate result, or loop, materialise it with
``DataFrame.checkpoint()`` into the session's checkpoint folder (set
``spark.checkpoint.dir`` to a folder every executor can reach).  The data
is then computed once, and a lost executor recomputes from the stored
checkpoint instead of from the start of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def has_checkpoint_folder(df: DataFrame) -> bool:
    """Whether the session of ``df`` has a checkpoint folder."""
    return bool(df.sparkSession.sparkContext.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` when a checkpoint folder is set; otherwise return it lazily.

    Use where materialising saves work but is not needed for a correct result.
    """
    return df.checkpoint(eager=True) if has_checkpoint_folder(df) else df


def materialize_required(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``; a job that must not recompute it fails without a checkpoint folder."""
    if not has_checkpoint_folder(df):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return df.checkpoint(eager=True)
