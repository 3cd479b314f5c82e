"""A folder of CSV files as uploads: one row per file and one per line.

Large files are read in splits by many tasks.  A split doesn't know how many
lines precede it, so lines are numbered within their split first; the lines of
the splits before it are added from a table with one row per split.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeter.functions.joins import maybe_broadcast
from gridmeter.functions.lineage import materialize_required
from gridmeter.schemas import ENDPOINT_MEASUREMENTS

#: Files are named by their upload's id, a hyphen and the name they came with.
FILE_NAME = r"/([0-9]+)-([^/]*)$"
#: Only these are read; whatever else lies in the folder is refused by its name.
CSV_FILES = "*.[cC][sS][vV]"


def folder_uploads(spark: SparkSession, folder: str, mode: str = "bulk") -> DataFrame:
    """One upload request per file, empty files included; files without an id in their name are no uploads."""
    # Spark holds this list to plan any read of the folder; a scan would leave out empty files.
    paths = spark.read.format("binaryFile").load(folder).inputFiles()
    found = (re.search(FILE_NAME, unquote(path)) for path in paths)
    rows = [(int(name[1]), name[2], ENDPOINT_MEASUREMENTS, mode) for name in found if name]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, endpoint string, mode string")


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's CSV files: ``file_id, line_no, line``."""
    text = spark.read.option("pathGlobFilter", CSV_FILES).option("lineSep", "\n").text(folder)
    # The lines of a split lie in one task, one after the other, so that their
    # running ids differ by their distance.
    lines = text.select(
        F.regexp_extract("_metadata.file_path", FILE_NAME, 1).try_cast("bigint").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("running"),
        F.col("value").alias("line"),
    )
    lines = materialize_required(lines.where(F.col("file_id").isNotNull()))
    splits = lines.groupBy("file_id", "split").agg(F.min("running").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize_required(
        splits.select("file_id", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    numbered = lines.join(maybe_broadcast(splits, splits.count()), ["file_id", "split"])
    return numbered.select("file_id", (F.col("running") + F.col("shift") + 1).cast("int").alias("line_no"), "line")
