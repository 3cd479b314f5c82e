"""Owner table upsert: add owner names not yet present, keep existing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeter.functions.lineage import materialize_required
from gridmeter.operators.entities import merge_owner_names


def upsert_owners(spark: SparkSession, table_path: str, incoming_names: DataFrame) -> int:
    """Append the incoming names missing from the owner table at ``table_path``.

    The new rows are materialised (checkpointed) before the append, so the
    table is never read while it is written.  Returns the number of rows
    added; a second run with the same names adds none.
    """
    existing = spark.read.parquet(table_path)
    new_rows = materialize_required(merge_owner_names(existing, incoming_names))
    added = new_rows.count()
    if added:
        new_rows.write.mode("append").parquet(table_path)
    return added
