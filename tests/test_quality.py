"""Data-quality checks against DuckDB SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gridmeter import jobs
from gridmeter.operators import quality
from gridmeter.schemas import METER_READINGS
from tests.oracle import compare

CASES = [
    ("violations_unique", quality.VIOLATIONS_UNIQUE_SQL),
    ("violations_not_null", quality.VIOLATIONS_NOT_NULL_SQL),
    ("violations_fk", quality.VIOLATIONS_FK_SQL),
    ("violations_check", quality.VIOLATIONS_CHECK_SQL),
    ("violations_length", quality.VIOLATIONS_LENGTH_SQL),
    ("duplicate_station_names", quality.DUPLICATE_STATION_NAMES_SQL),
    ("repeated_readings", quality.REPEATED_READINGS_SQL),
    ("quality_summary", quality.QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_quality_job_matches_sql(spark, sf001, odd_dir, name, sql):
    for d in (sf001, odd_dir):
        assert compare(getattr(jobs, name)(spark, d), d, sql) is None, name


def test_repeated_readings_null_equal_null(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, "P", "Úttekt", "S", t, None, None),
        (2, "P", "Úttekt", "S", t, None, None),  # equal to 1 with nulls
        (3, "P", "Úttekt", "S", t, 1.0, None),
        (4, "P", " Úttekt", "S", t, 1.0, None),  # padded: a different value
        (7, "P", "Úttekt", "S", t, None, None),
    ]
    out = [tuple(r) for r in quality.repeated_readings(spark.createDataFrame(rows, METER_READINGS)).collect()]
    assert out == [(1, "P", "Úttekt", "S", t, None, None, 3, [2, 7])]
