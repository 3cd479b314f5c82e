"""Incremental ingest of measurement uploads as a stream of upload requests.

Upload requests arrive as a stream; each request's lines must be in the line
table before it arrives, and may be added while the stream runs.  Every micro-batch is replayed with the batch
upload logic and appended to the store as one committed batch: responses,
base and subtype rows and quarantine become visible together.  A file is
applied exactly once: a replayed micro-batch is recognised by its batch id,
and requests whose file id is already in a committed batch are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmeter.plans import migration
from gridmeter.plans.store import VersionedStore, new_batch_name
from gridmeter.plans.uploads import RESPONSES, add_new_uploads
from gridmeter.schemas import UPLOAD_FILES
from gridmeter.sources.tables import Tables

def uploads_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet", files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Upload requests arriving as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(UPLOAD_FILES).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing_dir)


def _sink(store: VersionedStore, tables: Tables):
    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if store.is_committed(key, "_batches"):
            return
        spark = batch.sparkSession
        if store.current() is None:
            migration.run_entity_phase(spark, tables, store.root)
        # Fresh readers see the lines that arrived since the last micro-batch.
        lines = Tables(spark, tables.data_dir).upload_lines
        add_new_uploads(store, batch, lines, new_batch_name(batch_id), key=key)

    return write


def start_upload_stream(
    requests: DataFrame,
    tables: Tables,
    store_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental ingest over a stream of upload requests."""
    store = VersionedStore(requests.sparkSession, store_root)
    writer = requests.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_sink(store, tables))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_responses(spark: SparkSession, store_root: str) -> DataFrame:
    """Responses of every upload applied so far."""
    return VersionedStore(spark, store_root).read_batches("responses", RESPONSES)
