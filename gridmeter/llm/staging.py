"""Intermediate tables in the folder that all executors share.

``staged`` computes a frame once and reads it back from Parquet, which cuts
its lineage: after an executor is lost only unfinished tasks run again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A purely local session without one gets a temporary folder; anywhere
    else ``spark.checkpoint.dir`` must name a folder every executor reaches.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not (context.master == "local" or context.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def staged(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared folder and read it back.

    A file's first hundred rows are held in memory together, both when written
    and when read, so rows of many megabytes need a limit of ``rows_per_file``.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that may go to every executor: some tens of MB.
BROADCAST_ROWS = 500_000


def small(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if its row count allows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def stored(df: DataFrame) -> DataFrame:
    """``df`` itself if it reads files without further steps, else a staged copy."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return staged(df, "rows")
    return df


def with_row_key(df: DataFrame, column: str) -> DataFrame:
    """Add ``column``, a key that names each row of a ``stored`` frame, repeated rows included.

    It is the row's file and position, so it is the same each time the frame is read.
    """
    return df.withColumn(
        column, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front for as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
