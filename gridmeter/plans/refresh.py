"""One normalised store for the migration and the uploads, brought up to date in one run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridmeter.plans import migration, uploads
from gridmeter.plans.store import VersionedStore, new_batch_name
from gridmeter.sources.tables import Tables


def refresh_store(spark: SparkSession, t: Tables, store_root: str) -> VersionedStore:
    """Migrate the registers and the new readings, then apply the unanswered measurement uploads.

    Each step is published by itself, so a stopped run is carried on by the
    next one; a run over the same input adds no rows.
    """
    store = VersionedStore(spark, store_root)
    migration.run_entity_phase(spark, t, store_root)
    migration.add_new_readings(store, t.readings)
    uploads.add_new_uploads(store, t.upload_files, t.upload_lines, new_batch_name(store.committed_count("_batches")))
    return store
