"""Writing jobs: publish, strict mode, re-runs, resumed incremental loads and restarted streams."""

from __future__ import annotations

import tempfile

import pytest
import contextlib
import io
import pathlib
import shutil

from pyspark.sql import Window
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from gridmeter import jobs
from gridmeter.plans import migration
from gridmeter.sources.tables import Tables
from gridmeter.streaming import flow as flow_stream
from gridmeter.streaming import uploads as upload_stream


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"gridmeter-{prefix}-")


def _stored(store, name):
    return store.read_batches(name, migration.MEASUREMENT_TABLES[name])


def _counts(df):
    return {r.target: r.row_count for r in df.collect()}


def test_owner_upsert_appends_only_new_names(spark, sf001):
    from gridmeter.operators import entities
    from gridmeter.plans.owners import upsert_owners

    t = Tables(spark, sf001)
    path = f"{_fresh('own')}/owners"
    entities.owner_table(t.units.select(F.col("eigandi").alias("heiti"))).write.parquet(path)
    before = {r.heiti: r.id for r in spark.read.parquet(path).collect()}
    names = t.users.select(F.col("eigandi").alias("heiti"))
    added = upsert_owners(spark, path, names)
    after = {r.heiti: r.id for r in spark.read.parquet(path).collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(after) == len(before) + added
    assert min(after[k] for k in after if k not in before) > max(before.values())
    assert upsert_owners(spark, path, names) == 0


def test_owner_upsert_merges_into_an_existing_table(spark, sf0001):
    root = _fresh("own-twice")
    first = {tuple(r) for r in jobs.owner_upsert(spark, sf0001, store_dir=root).collect()}
    assert first and {tuple(r) for r in jobs.owner_upsert(spark, sf0001, store_dir=root).collect()} == first


def _land(df, folder, chunks, order):
    """Write ``df`` as ``chunks`` files in ``order`` (the arrival order)."""
    w = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order)))
    paths = []
    for c in range(1, chunks + 1):
        p = f"{folder}/part-{c:03d}"
        w.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_streaming_flow_restart_matches_batch_report(spark, sf001):
    root = _fresh("flow")
    landing = f"{root}/landing"
    readings = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    staging = f"{root}/staging"
    _land(readings, staging, 6, "id")
    # Files arrive in id order; the stream is stopped after two arrivals,
    # restarted when two more have landed, compacted, then restarted for the
    # last two.
    for c in (1, 2):
        shutil.copytree(f"{staging}/part-{c:03d}", f"{landing}/part-{c:03d}")
    stream = flow_stream.readings_stream(spark, landing, "*.parquet", files_per_trigger=1, recursive=True)
    flow_stream.start_flow_stream(stream, f"{root}/result", f"{root}/ckpt").awaitTermination()
    for c in (3, 4):
        shutil.copytree(f"{staging}/part-{c:03d}", f"{landing}/part-{c:03d}")
    stream = flow_stream.readings_stream(spark, landing, "*.parquet", files_per_trigger=1, recursive=True)
    flow_stream.start_flow_stream(stream, f"{root}/result", f"{root}/ckpt").awaitTermination()
    mid = flow_stream.compact_flow(spark, f"{root}/result")
    assert mid is not None
    for c in (5, 6):
        shutil.copytree(f"{staging}/part-{c:03d}", f"{landing}/part-{c:03d}")
    stream = flow_stream.readings_stream(spark, landing, "*.parquet", files_per_trigger=1, recursive=True)
    flow_stream.start_flow_stream(stream, f"{root}/result", f"{root}/ckpt").awaitTermination()
    got = {tuple(r[:4]): r[4] for r in flow_stream.flow_result(spark, f"{root}/result").collect()}
    batch = {
        tuple(r[:4]): r[4]
        for r in jobs.monthly_energy_flow(spark, sf001, "1900-01-01", "2100-01-01").collect()
    }
    assert set(got) == set(batch)
    for k, v in batch.items():
        assert (v is None and got[k] is None) or got[k] == pytest.approx(v)


def test_migration_counts_on_odd_tables(spark, odd_dir):
    counts = _counts(jobs.legacy_to_normalized_migration(spark, odd_dir, store_dir=_fresh("odd")))
    assert counts["measurements"] == jobs.measurements_base(spark, odd_dir).count()
    assert counts["entity_quarantine"] == jobs.entity_migration_quarantine(spark, odd_dir).count()
    assert counts["station_links"] == jobs.station_links(spark, odd_dir).count()
    readings = spark.read.parquet(f"{odd_dir}/meter_readings.parquet").count()
    assert counts["measurements"] + counts["measurement_quarantine"] == readings


def test_incremental_migration_loads_a_late_small_id(spark, sf0001):
    """A reading that arrives late is loaded although another one has left the source."""
    t, root = Tables(spark, sf0001), _fresh("late")
    low, gone = (r.id for r in t.readings.select("id").orderBy("id").limit(2).collect())
    folders = {}
    for name, missing in (("before", low), ("after", gone)):
        folders[name] = _fresh(name)
        for table in ("plant_units", "registered_users"):
            t[table].write.parquet(f"{folders[name]}/{table}.parquet")
        t.readings.where(F.col("id") != missing).write.parquet(f"{folders[name]}/meter_readings.parquet")
    version = migration.run_entity_phase(spark, t, root)
    first = _counts(migration.run_incremental_measurements(spark, Tables(spark, folders["before"]), root, version))
    second = _counts(migration.run_incremental_measurements(spark, Tables(spark, folders["after"]), root, version))
    taken = ("measurements", "measurement_quarantine")
    assert sum(second[x] for x in taken) == sum(first[x] for x in taken) + 1


def test_upload_stream_sees_lines_that_arrive_while_it_runs(spark, sf0001):
    root = _fresh("late-lines")
    t = Tables(spark, sf0001)
    files = t.upload_files.where(F.col("endpoint") == "insert_measurements")
    middle = files.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY file_id)")).first()[0]
    for name in ("plant_units", "registered_users", "upload_files"):
        t[name].write.parquet(f"{root}/data/{name}.parquet")

    def arrive(which):
        t.upload_lines.where(which).write.mode("append").parquet(f"{root}/data/upload_lines.parquet")
        files.where(which).coalesce(1).write.mode("append").parquet(f"{root}/landing")

    arrive(F.col("file_id") <= middle)
    stream = upload_stream.uploads_stream(spark, f"{root}/landing")
    tables = Tables(spark, f"{root}/data")
    query = upload_stream.start_upload_stream(stream, tables, f"{root}/store", f"{root}/ckpt", available_now=False)
    try:
        query.processAllAvailable()
        arrive(F.col("file_id") > middle)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(tuple(r) for r in upload_stream.ingest_responses(spark, f"{root}/store").collect())
    assert got == sorted(tuple(r) for r in jobs.upload_responses(spark, sf0001).collect())


@pytest.mark.parametrize("job", ["measurement_upload_ingest", "test_measurement_upload_ingest"])
def test_repeated_upload_replay_adds_nothing(spark, sf0001, job):
    root = _fresh("replay-twice")

    def stored():
        names = [p.name for p in pathlib.Path(f"{root}/batches").iterdir()]
        return {name: spark.read.parquet(f"{root}/batches/{name}").count() for name in names}

    first = sorted(tuple(r) for r in getattr(jobs, job)(spark, sf0001, store_dir=root).collect())
    before = stored()
    again = sorted(tuple(r) for r in getattr(jobs, job)(spark, sf0001, store_dir=root).collect())
    assert first and again == first
    assert stored() == before
