"""Physical-plan properties: pushdown, pruning, size-checked broadcasts, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridmeter import jobs
from gridmeter.functions import joins
from gridmeter.operators import measurements
from gridmeter.sources.tables import Tables

READ_ONLY_JOBS = [
    "monthly_energy_flow",
    "monthly_company_usage",
    "monthly_plant_losses",
    "monthly_plant_loss_ratios",
    "monthly_plant_loss_ratio_series",
    "flow_by_calendar_year",
    "usage_by_calendar_year",
    "loss_by_calendar_year",
    "measurement_browse",
    "owners",
    "stations",
    "station_links",
    "customers",
    "entity_migration_quarantine",
    "measurement_migration_status",
    "measurements_wide",
    "monthly_energy_flow_normalized",
    "monthly_company_usage_normalized",
    "flow_reconciliation",
    "violations_fk",
    "repeated_readings",
    "quality_summary",
    "csv_measurements",
    "ingest_resolved",
    "ingest_quarantine",
    "csv_test_measurements",
    "late_readings",
    "approx_customers_per_plant_month",
    "approx_reading_quantiles",
    "reading_anomaly_scores",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} has {node}"


def test_range_reaches_the_scan_and_columns_are_pruned(spark, sf0001):
    df = jobs.monthly_company_usage(spark, sf0001)
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(timi,2025-01-01T00:00)" in pushed and "LessThanOrEqual(timi,2026-01-01T00:00)" in pushed
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "sendandi_maelingar" not in schema and "id:" not in schema


def test_whole_years_become_a_scan_range(spark, sf0001):
    plan = _plan(jobs.monthly_plant_loss_ratios(spark, sf0001))
    assert "LessThan(timi" in plan and "GreaterThanOrEqual(timi" in plan


def test_small_directories_are_broadcast(spark, sf0001):
    plan = _plan(jobs.measurement_migration_status(spark, sf0001))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") >= 3


def test_directories_over_the_bound_are_not_forced(spark, sf0001, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, sf0001)
        df = measurements.classify_readings(t.readings, t.units, t.users, 10**9)
        plan = _plan(df)
        assert "BroadcastHashJoin" not in plan
        assert df.count() == t.readings.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_browse_is_a_top_k(spark, sf0001):
    plan = _plan(jobs.measurement_browse(spark, sf0001, offset=3, limit=5))
    assert "TakeOrderedAndProject" in plan


def test_hot_plant_is_split_when_not_broadcast(spark, sf001, monkeypatch):
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    hot = t.readings.groupBy("eining_heiti").count().orderBy(F.desc("count")).first().eining_heiti
    # Test rows: every reading copied under the busiest plant's name, so that
    # plant holds more than half of all rows.
    copies = t.readings.select(
        (F.col("id") + F.lit(10**9)).alias("id"),
        F.lit(hot).alias("eining_heiti"),
        "tegund_maelingar",
        "sendandi_maelingar",
        "timi",
        "gildi_kwh",
        "notandi_heiti",
    )
    skewed = t.readings.unionByName(copies)
    expected = sorted(tuple(r) for r in measurements.classify_readings(skewed, t.units, t.users, 1000).collect())

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = measurements.classify_readings(skewed, t.units, t.users, 10**9)
        got = sorted(tuple(r) for r in df.collect())
        final = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert got == expected
    assert "SortMergeJoin" in final and "skew=true" in final
