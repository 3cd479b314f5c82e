"""Jobs give the same results when each table is a folder of several Parquet part files."""

from __future__ import annotations

import tempfile

import pytest

from gridmeter import jobs
from tests.oracle import rows_match

TABLES = ("plant_units", "registered_users", "meter_readings", "upload_files", "upload_lines")
JOBS = [
    "monthly_energy_flow",
    "monthly_plant_loss_ratios",
    "measurement_migration_status",
    "monthly_company_usage_normalized",
    "violations_fk",
    "repeated_readings",
    "ingest_resolved",
    "csv_test_measurements",
    "late_readings",
    "station_link_chains",
]


@pytest.fixture(scope="module")
def split_dir(spark, sf001):
    folder = tempfile.mkdtemp(prefix="gridmeter-split-")
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_same_result_from_part_files(spark, sf001, split_dir, name):
    a = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    b = [tuple(r) for r in getattr(jobs, name)(spark, split_dir).collect()]
    assert rows_match(a, b) is None
