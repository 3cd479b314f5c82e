"""The command-line entry point."""

from __future__ import annotations

import tempfile

from gridmeter import jobs
from gridmeter.__main__ import job_names, main, parse_args
from gridmeter.session import RECOMMENDED


def test_every_job_is_offered():
    names = job_names()
    assert "monthly_energy_flow" in names and "legacy_to_normalized_migration" in names
    assert all(not n.startswith("_") for n in names)


def test_parameters_are_typed():
    args = parse_args(["flow_by_calendar_year", "/data", "--param", "year_value=2024"])
    assert args.param == ["year_value=2024"]


def test_run_writes_the_result(spark, sf0001):
    before = {key: spark.conf.get(key, None) for key in RECOMMENDED}
    out = f"{tempfile.mkdtemp(prefix='gridmeter-cli-')}/result"
    try:
        assert main(["flow_by_calendar_year", sf0001, "--out", out, "--param", "year_value=2025"]) == 0
        written = spark.read.parquet(out)
        assert written.count() == jobs.flow_by_calendar_year(spark, sf0001, year_value=2025).count()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
