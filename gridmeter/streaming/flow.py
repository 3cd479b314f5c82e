"""Keep the monthly energy flow current while readings stream in.

The aggregation is Spark's stateful streaming aggregate in update mode: the
state store holds the running sum per (plant, year, month, type), so a late
reading updates its month however old it is (no watermark: the state is one
row per plant-month-type, which grows with plants and months, not with
readings).  Each micro-batch emits the groups it changed with their new
totals; the sink appends them as a committed batch of the result store, and
the result is the newest total per group.

Exactly once: the state and the source offsets live in the checkpoint
folder; a micro-batch replayed after a restart is recognised by its batch
id and not written twice.  ``compact_flow`` folds the update batches into a
snapshot from time to time, so reading the result does not grow with the
stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridmeter.functions.lineage import materialize_required
from gridmeter.plans.store import VersionedStore, new_batch_name
from gridmeter.schemas import METER_READINGS

KEYS = ["power_plant_source", "year", "month", "measurement_type"]
UPDATES = T.StructType(
    [
        T.StructField("power_plant_source", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("measurement_type", T.StringType()),
        T.StructField("total_kwh", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def readings_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet", files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Readings arriving as Parquet files in ``landing_dir`` (declared schema)."""
    reader = spark.readStream.schema(METER_READINGS).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing_dir)


def flow_updates(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: total kWh per plant, month and type of readings with a time."""
    return (
        readings.where(F.col("timi").isNotNull())
        .groupBy(
            F.col("eining_heiti").alias("power_plant_source"),
            F.year("timi").cast("int").alias("year"),
            F.month("timi").cast("int").alias("month"),
            F.col("tegund_maelingar").alias("measurement_type"),
        )
        .agg(F.sum("gildi_kwh").cast("double").alias("total_kwh"))
    )


def _sink(store: VersionedStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if store.is_committed(key, "_batches"):
            return
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        store.append_batch(new_batch_name(batch_id), {"flow_updates": rows}, key=key)

    return write


def start_flow_stream(
    readings: DataFrame,
    store_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running flow over a readings stream.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs with ``processing_time`` triggers until stopped.
    """
    store = VersionedStore(readings.sparkSession, store_root)
    writer = (
        flow_updates(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_sink(store))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest(updates: DataFrame) -> DataFrame:
    return updates.groupBy(*KEYS).agg(
        F.max_by("total_kwh", "batch_id").alias("total_kwh"),
        F.max("batch_id").alias("batch_id"),
    )


def _with_snapshot(spark: SparkSession, store_root: str) -> DataFrame:
    store = VersionedStore(spark, store_root)
    updates = store.read_batches("flow_updates", UPDATES)
    newest = store.latest("_snapshots")
    if newest is None:
        return updates
    upto = int(newest.split("-")[0])
    snap = spark.read.parquet(f"{store.root}/snapshots/upto={newest}").select(*UPDATES.fieldNames())
    return snap.unionByName(updates.where(F.col("batch_id") > F.lit(upto)))


def flow_result(spark: SparkSession, store_root: str) -> DataFrame:
    """The current flow: the newest total of every group.

    Reads the latest compacted snapshot, if any, and the committed update
    batches after it.
    """
    return _latest(_with_snapshot(spark, store_root)).select(*KEYS, "total_kwh")


def compact_flow(spark: SparkSession, store_root: str) -> str | None:
    """Write the current flow as a snapshot so readers skip older update batches.

    The snapshot is named after the newest batch it covers and published
    with its own marker; update batches are never rewritten or removed, so a
    running stream can keep appending while this runs.  Returns the snapshot
    name, or None when there is nothing to compact.
    """
    store = VersionedStore(spark, store_root)
    current = materialize_required(_latest(_with_snapshot(spark, store_root)))
    top = current.agg(F.max("batch_id")).first()[0]
    if top is None:
        return None
    key = f"{int(top):012d}"
    if store.is_committed(key, "_snapshots"):
        return key
    name = new_batch_name(int(top))
    current.select(*UPDATES.fieldNames()).write.mode("errorifexists").parquet(f"{store.root}/snapshots/upto={name}")
    store.publish(name, folder="_snapshots", key=key)
    return key


# DuckDB SQL stating the flow once every reading has arrived, over a view
# named after the table.
STREAMING_FLOW_SQL = """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       tegund_maelingar AS measurement_type,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM meter_readings
WHERE timi IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
