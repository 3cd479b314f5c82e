"""Upload checks, parsing, resolution and responses against plain-Python versions."""

from __future__ import annotations

import math

import duckdb
import pytest

from gridmeter import jobs
from gridmeter.functions import csvtext
from tests import brute


def _tables(d):
    def q(table):
        return duckdb.sql(f"SELECT * FROM '{d}/{table}.parquet'").fetchall()

    return q("upload_files"), q("upload_lines"), q("plant_units"), q("registered_users")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    from tests.conftest import data_root

    d = f"{data_root()}/{request.param}"
    files, lines, units, users = _tables(d)
    checks = brute.check_files(files, lines)
    parsed = brute.parse_measurements(files, lines)
    stations, owners = brute.directory(units, users)
    statuses = brute.resolve(parsed, stations, owners)
    return d, files, lines, checks, parsed, statuses


def test_file_check(spark, case):
    d, files, lines, checks, *_ = case
    got = {r.file_id: (r.verdict, r.records) for r in jobs.upload_file_check(spark, d).collect()}
    assert got == checks


def test_csv_parse(spark, case):
    d, _, _, _, parsed, _ = case
    got = {
        (r.file_id, r.line_no): (r.parse, r.eining_heiti, r.tegund_maelingar, r.sendandi_maelingar, r.timi, r.gildi_kwh, r.notandi_heiti)
        for r in jobs.csv_measurements(spark, d).collect()
    }
    assert got == parsed


def test_resolution_and_modes(spark, case):
    d, files, _, checks, _, statuses = case
    got = {(r.file_id, r.line_no): r.status for r in jobs.ingest_resolved(spark, d).collect()}
    assert got == statuses
    expected = brute.responses(files, checks, statuses)
    responses = {r.file_id: (r.mode, r.http_status, r.rows_processed) for r in jobs.measurement_upload_ingest(spark, d).collect()}
    assert responses == expected
    accepted = [f for f, (v, _) in checks.items() if v == "accepted"]
    for mode in ("single", "bulk", "fallback"):
        got_mode = {r.file_id: (r.outcome, r.rows_processed) for r in getattr(jobs, f"ingest_summary_{mode}")(spark, d).collect()}
        assert set(got_mode) == set(accepted)
        for f in accepted:
            recs = [s for (fid, _), s in statuses.items() if fid == f]
            bad = sum(s in ("malformed", "constraint") for s in recs)
            ok = sum(s == "ok" for s in recs)
            if mode == "single":
                assert got_mode[f] == (("failed", None) if bad else ("ok", ok))
            elif mode == "bulk":
                assert got_mode[f] == ("ok", ok)
            else:
                assert got_mode[f] == ("ok", len(recs) - bad)


def test_quarantine(spark, case):
    d, files, lines, checks, _, statuses = case
    answered = {f for f, (_, code, _) in brute.responses(files, checks, statuses).items() if code == 200}
    writes = {"ok", "no_customer_name", "unknown_customer", "unknown_sender", "unknown_type"}
    raw = {(f, n): (line[:-1] if line.endswith("\r") else line) for f, n, line in lines}
    expected = {
        k: (raw[k], s, s in writes and k[0] in answered) for k, s in statuses.items() if s != "ok"
    }
    got = {(r.file_id, r.line_no): (r.line, r.status, r.base_written) for r in jobs.ingest_quarantine(spark, d).collect()}
    assert got == expected


def test_test_measurement_parse_and_load(spark, case):
    d, files, lines, *_ = case
    exp = brute.parse_tests(files, lines)
    got = {(r.file_id, r.record_no): (r.timi, r.value) for r in jobs.csv_test_measurements(spark, d).collect()}

    def same(a, b):
        return a[0] == b[0] and (a[1] == b[1] or (math.isnan(a[1]) and math.isnan(b[1])))

    assert set(got) == set(exp) and all(same(got[k], exp[k]) for k in exp)
    per_file = {}
    for (f, _), _v in exp.items():
        per_file[f] = per_file.get(f, 0) + 1
    expected = {}
    for fid, name, endpoint, mode, _ in files:
        if endpoint != "test-measurement-data":
            continue
        n = per_file.get(fid, 0)
        if not name.lower().endswith(".csv") or n == 0:
            expected[fid] = (mode, 400, None)
        elif mode not in ("single", "bulk", "fallback"):
            expected[fid] = (mode, 500, None)
        else:
            expected[fid] = (mode, 200, n)
    responses = {r.file_id: (r.mode, r.http_status, r.rows_processed) for r in jobs.test_measurement_upload_ingest(spark, d).collect()}
    assert responses == expected
    stored = sorted(
        (str(r.timi), "nan" if math.isnan(r.value) else r.value) for r in jobs.test_measurement_load(spark, d).collect()
    )
    want = sorted(
        (str(t), "nan" if math.isnan(v) else v) for (f, _), (t, v) in exp.items() if expected[f][1] == 200
    )
    assert stored == want


@pytest.mark.parametrize(
    "cell,expected",
    [
        ("2024-01-01", "2024-01-01 00:00:00"),
        ("2024-01-01T10:15", "2024-01-01 10:15:00"),
        ("2024-01-01 10:15:30.1234567", "2024-01-01 10:15:30.123456"),
        ("2024-02-30 10:00", None),
        ("2024-01-01 10:00+00:00", None),
        ("01.02.2024 10:00", None),
        ("", None),
    ],
)
def test_strict_time_cells(spark, cell, expected):
    from pyspark.sql import functions as F

    got = spark.range(1).select(csvtext.strict_time(F.lit(cell)).cast("string").alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize(
    "cell,expected",
    [(" 12.5 ", 12.5), ("1e3", 1000.0), ("-0.5", -0.5), ("12,5", None), ("nan", None), ("inf", None), ("1_000", None), ("1e999", None), ("", None)],
)
def test_strict_decimal_cells(spark, cell, expected):
    from pyspark.sql import functions as F

    assert spark.range(1).select(csvtext.strict_decimal(F.lit(cell)).alias("v")).first().v == expected


@pytest.mark.parametrize(
    "cell,expected",
    [(" 61.6 ", 61.6), ("1_000", 1000.0), ("1__000", None), ("-inf", float("-inf")), ("Infinity", float("inf")), ("n/a", None), (".5", 0.5), ("5.", 5.0)],
)
def test_python_float_cells(spark, cell, expected):
    from pyspark.sql import functions as F

    assert spark.range(1).select(csvtext.py_float(F.lit(cell)).alias("v")).first().v == expected


def test_quoted_fields_split(spark):
    from pyspark.sql import functions as F

    line = 'a,"b, c","say ""hi""",,"12,5"'
    got = spark.range(1).select(csvtext.split_csv(F.lit(line)).alias("f")).first().f
    assert got == ["a", "b, c", 'say "hi"', "", "12,5"]


def test_parsing_ignores_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    # 02:30 on 10 March 2024 does not exist in New York; a wall-clock value must stay as written.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            csvtext.strict_time(F.lit("2024-03-10 02:30")).cast("string").alias("a"),
            csvtext.iso_time(F.lit("2024-03-10T02:30:15.5+01:00")).cast("string").alias("b"),
        ).first()
        assert row.a == "2024-03-10 02:30:00"
        assert row.b == "2024-03-10 02:30:15.5"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("cell", ["2024-01-01 10:00:60", "2024-01-01 24:00", "2024-13-01", "2024-01-01T10:61"])
def test_impossible_times_are_refused(spark, cell):
    from pyspark.sql import functions as F

    row = spark.range(1).select(csvtext.strict_time(F.lit(cell)).alias("a"), csvtext.iso_time(F.lit(cell)).alias("b")).first()
    assert row.a is None and row.b is None


def test_file_check_matches_sql(spark, sf001, odd_dir):
    from gridmeter.sources.uploads import UPLOAD_FILE_CHECK_SQL
    from tests.oracle import compare

    for d in (sf001, odd_dir):
        assert compare(jobs.upload_file_check(spark, d), d, UPLOAD_FILE_CHECK_SQL) is None


@pytest.mark.parametrize(
    "name,sql_name",
    [
        ("csv_test_measurements", "CSV_TEST_MEASUREMENTS_SQL"),
        ("test_measurement_responses", "TEST_MEASUREMENT_RESPONSES_SQL"),
        ("test_measurement_load", "TEST_MEASUREMENT_LOAD_SQL"),
    ],
)
def test_test_uploads_match_sql(spark, sf001, odd_dir, name, sql_name):
    from gridmeter.operators import test_uploads
    from tests.oracle import compare

    for d in (sf001, odd_dir):
        assert compare(getattr(jobs, name)(spark, d), d, getattr(test_uploads, sql_name)) is None, name
