"""Joins of large fact frames with name-keyed dimensions.

A dimension is broadcast only when a proven bound on its row count is below
``BROADCAST_MAX_ROWS``.  The bound is the row count of the stored table the
dimension is derived from (a derived lookup never has more rows than its
source), which Spark reads from Parquet footers.  Above the bound the join is
a plain shuffle join; adaptive execution then splits skewed fact partitions
(one plant may hold a third of all readings) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.lineage import materialize

# Largest dimension, in rows, that is shipped whole to every executor.  A
# name lookup row holds a name of at most 100 characters (typically 20-40)
# and a few ids, so this keeps a broadcast relation near 100 MB at most.
BROADCAST_MAX_ROWS = 500_000


def maybe_broadcast(dim: DataFrame, row_bound: int | None) -> DataFrame:
    """Mark ``dim`` for broadcast when its row bound is known and small."""
    if row_bound is not None and row_bound <= BROADCAST_MAX_ROWS:
        return F.broadcast(dim)
    return dim


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    row_bound: int | None = None,
) -> DataFrame:
    """Join ``fact`` to a dimension with one row per key."""
    return fact.join(maybe_broadcast(dim, row_bound), on=on, how=how)


def shared_dimension(dim: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Materialise a dimension used by several lookups of one job, when it is large.

    Column pruning gives each lookup a different plan, so Spark builds the
    dimension once per lookup.  A dimension small enough to broadcast is
    cheap to rebuild and is left lazy.  A larger one, which every lookup
    would shuffle-join, is checkpointed to the session's checkpoint folder:
    computed once, its lineage cut.
    """
    if row_bound is not None and row_bound <= BROADCAST_MAX_ROWS:
        return dim
    return materialize(dim)
