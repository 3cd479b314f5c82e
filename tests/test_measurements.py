"""Measurement phase and normalised reports against DuckDB SQL, plus cross-schema laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmeter import jobs
from gridmeter.operators import measurements
from tests.oracle import compare

CASES = [
    ("measurement_migration_status", measurements.MEASUREMENT_MIGRATION_STATUS_SQL),
    ("measurements_base", measurements.MEASUREMENTS_BASE_SQL),
    ("withdrawals", measurements.WITHDRAWALS_SQL),
    ("feed_ins", measurements.FEED_INS_SQL),
    ("productions", measurements.PRODUCTIONS_SQL),
    ("measurements_wide", measurements.MEASUREMENTS_WIDE_SQL),
    ("all_measurements", measurements.ALL_MEASUREMENTS_SQL),
    ("orphan_measurements", measurements.ORPHAN_MEASUREMENTS_SQL),
    ("monthly_energy_flow_normalized", measurements.MONTHLY_ENERGY_FLOW_NORMALIZED_SQL),
    ("monthly_company_usage_normalized", measurements.MONTHLY_COMPANY_USAGE_NORMALIZED_SQL),
    ("monthly_plant_losses_normalized", measurements.MONTHLY_PLANT_LOSSES_NORMALIZED_SQL),
    ("monthly_plant_loss_ratios_normalized", measurements.MONTHLY_PLANT_LOSS_RATIOS_NORMALIZED_SQL),
    ("substation_monthly_flow", measurements.SUBSTATION_MONTHLY_FLOW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_measurement_job_matches_sql(spark, sf001, odd_dir, name, sql):
    for d in (sf001, odd_dir):
        assert compare(getattr(jobs, name)(spark, d), d, sql) is None, name


def test_every_reading_classified_once(spark, sf001):
    status = jobs.measurement_migration_status(spark, sf001)
    readings = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    assert status.count() == readings.count()
    assert status.select("id").distinct().count() == readings.count()
    base = jobs.measurements_base(spark, sf001).count()
    refused = status.where(F.col("status") == "refused").count()
    assert base + refused == readings.count()
    subs = sum(getattr(jobs, n)(spark, sf001).count() for n in ("withdrawals", "feed_ins", "productions"))
    assert subs == status.where(F.col("status") == "ok").count()


def test_normalized_flow_equals_legacy_on_clean_loaded_rows(spark, sf001):
    # Law: over readings the migration loads whose type word needs no trimming,
    # the legacy report and the normalised report are the same.
    from gridmeter.operators import reports
    from gridmeter.sources.tables import Tables

    t = Tables(spark, sf001)
    classified = measurements.classify_readings(t.readings, t.units, t.users)
    clean = classified.where((F.col("status") != "refused") & (F.col("kind") == F.col("tegund_maelingar")))
    legacy = reports.energy_flow(reports.legacy_named(clean.select(*t.readings.columns)))
    normalized = reports.energy_flow(measurements.normalized_named(clean))
    a = sorted(tuple(r) for r in legacy.collect())
    b = sorted(tuple(r) for r in normalized.collect())
    assert len(a) == len(b) and len(a) > 0
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[4] == pytest.approx(y[4])


def test_reconciliation_lists_only_differences(spark, sf001):
    recon = jobs.flow_reconciliation(spark, sf001)
    assert recon.where(F.col("legacy_kwh").isNotNull() & F.col("normalized_kwh").isNotNull()).where(
        F.abs(F.col("legacy_kwh") - F.col("normalized_kwh")) <= 1e-9 * F.greatest(F.abs("legacy_kwh"), F.abs("normalized_kwh"))
    ).count() == 0
    row = recon.where(F.col("normalized_kwh").isNull() & F.col("legacy_kwh").isNotNull()).first()
    assert row is None or row.diff_kwh == pytest.approx(row.legacy_kwh)
    ratios = jobs.loss_ratio_reconciliation(spark, sf001).collect()
    assert all(
        (r.legacy_r1 is None) != (r.normalized_r1 is None)
        or (r.legacy_r2 is None) != (r.normalized_r2 is None)
        or abs((r.legacy_r1 or 0) - (r.normalized_r1 or 0)) > 1e-9
        or abs((r.legacy_r2 or 0) - (r.normalized_r2 or 0)) > 1e-9
        for r in ratios
    )


@pytest.mark.parametrize(
    "name,sql_name",
    [
        ("flow_reconciliation", "FLOW_RECONCILIATION_SQL"),
        ("usage_reconciliation", "USAGE_RECONCILIATION_SQL"),
        ("loss_ratio_reconciliation", "LOSS_RATIO_RECONCILIATION_SQL"),
    ],
)
def test_reconciliation_matches_sql(spark, sf001, odd_dir, name, sql_name):
    from gridmeter.operators import reconcile

    for d in (sf001, odd_dir):
        assert compare(getattr(jobs, name)(spark, d), d, getattr(reconcile, sql_name)) is None, name


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("substation_loss_ratio", measurements.SUBSTATION_LOSS_RATIO_SQL),
        ("owner_monthly_production", measurements.OWNER_MONTHLY_PRODUCTION_SQL),
        ("missing_measurement_periods", measurements.MISSING_MEASUREMENT_PERIODS_SQL),
    ],
)
def test_reports_on_the_migrated_measurements(spark, job, sql, folder, request):
    data = request.getfixturevalue(folder)
    assert compare(getattr(jobs, job)(spark, data), data, sql) is None
