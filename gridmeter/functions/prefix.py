"""Running counts and running maxima in a distributed way.

A window ``ORDER BY`` over a whole table, or over one huge group, runs in a
single task.  These helpers cut the ordering key into fixed-width buckets
instead: the window runs per (group, bucket), whose size is bounded by the
bucket width because the ordering key is unique within a group, and the
total of all earlier buckets comes from a small per-bucket aggregate.  The
result is exact.  The per-bucket window and the join with the bucket totals
share one hash partitioning on (group, bucket), so the large side is
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 17


def _bucket(order_col: str, width: int):
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def running_count(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out_col: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order_col`` order within its group.

    ``order_col`` must be an integer unique within each group.
    """
    b = "_bucket"
    d = df.withColumn(b, _bucket(order_col, width))
    keys = [*group_cols, b]
    in_bucket = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    d = d.withColumn("_in_bucket", in_bucket)
    totals = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        d.join(offsets, keys)
        .withColumn(out_col, (F.col("_offset") + F.col("_in_bucket")).cast("int"))
        .drop(b, "_in_bucket", "_offset")
    )


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = largest ``value_col`` among rows with a smaller ``order_col`` (nulls ignored).

    Over the whole frame; ``order_col`` must be an integer unique per row.
    """
    b = "_bucket"
    d = df.withColumn(b, _bucket(order_col, width))
    frame = Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_bucket", F.max(value_col).over(frame))
    bucket_max = d.groupBy(b).agg(F.max(value_col).alias("_bucket_max"))
    # One row per bucket: the only un-partitioned window, over bucket count rows.
    earlier = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select(b, F.max("_bucket_max").over(earlier).alias("_prior"))
    return (
        d.join(prior, b)
        .withColumn(out_col, F.greatest(F.col("_prior"), F.col("_in_bucket")))
        .drop(b, "_in_bucket", "_prior")
    )
