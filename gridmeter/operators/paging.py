"""Pages of the measurement listing that open without reading the pages before them.

The listing is ordered by time and id.  An index row holds a page's first and
last reading; the page itself is then a range of times, which the scan of the
readings can skip to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridmeter.functions.lineage import materialize_required


def page_index(readings: DataFrame, page_size: int = 1000) -> DataFrame:
    """One row per page of ``page_size`` readings with a time.

    Readings are sorted over all tasks and counted task by task; only one row
    per task is added up in a single place.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one reading")
    timed = readings.where(F.col("timi").isNotNull()).select("timi", "id").repartitionByRange("timi", "id")
    timed = materialize_required(timed.withColumn("part", F.spark_partition_id()))
    parts = timed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("timi", "id"))
    place = F.col("start") + F.col("within") - 1
    placed = timed.withColumn("within", within).join(F.broadcast(starts), "part")
    reading = F.struct("timi", "id")
    pages = placed.groupBy((F.floor(place / page_size) + 1).cast("bigint").alias("page_no")).agg(
        F.min(reading).alias("first"), F.max(reading).alias("last"), F.count(F.lit(1)).alias("readings")
    )
    return pages.select(
        "page_no",
        F.col("first.timi").alias("first_timi"),
        F.col("first.id").alias("first_id"),
        F.col("last.timi").alias("last_timi"),
        F.col("last.id").alias("last_id"),
        "readings",
    )


def page_readings(readings: DataFrame, page: Row) -> DataFrame:
    """The readings of one page, given its index row."""
    # The plain range of times reaches the scan; ids matter only at its ends.
    first, last = F.lit(page["first_timi"]).cast("timestamp_ntz"), F.lit(page["last_timi"]).cast("timestamp_ntz")
    within = F.col("timi").between(first, last)
    after = (F.col("timi") > first) | (F.col("id") >= page["first_id"])
    before = (F.col("timi") < last) | (F.col("id") <= page["last_id"])
    return readings.where(within & after & before).orderBy("timi", "id")


# DuckDB SQL stating the index for pages of 1,000 readings.
MEASUREMENT_PAGE_INDEX_SQL = """
WITH placed AS (
  SELECT timi, id, (row_number() OVER (ORDER BY timi, id) - 1) // 1000 + 1 AS page_no FROM meter_readings WHERE timi IS NOT NULL
)
SELECT page_no, min(timi) AS first_timi, arg_min(id, (timi, id)) AS first_id, max(timi) AS last_timi,
       arg_max(id, (timi, id)) AS last_id, count(*) AS readings
FROM placed GROUP BY page_no"""
