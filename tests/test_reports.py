"""Legacy monthly reports against DuckDB SQL and hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gridmeter import jobs
from gridmeter.operators import reports
from gridmeter.schemas import METER_READINGS
from tests.oracle import compare

CASES = [
    ("monthly_energy_flow", reports.MONTHLY_ENERGY_FLOW_SQL),
    ("monthly_company_usage", reports.MONTHLY_COMPANY_USAGE_SQL),
    ("monthly_plant_losses", reports.MONTHLY_PLANT_LOSSES_SQL),
    ("monthly_plant_loss_ratios", reports.MONTHLY_PLANT_LOSS_RATIOS_SQL),
    ("monthly_plant_loss_ratio_series", reports.MONTHLY_PLANT_LOSS_RATIO_SERIES_SQL),
    ("flow_by_calendar_year", reports.FLOW_BY_CALENDAR_YEAR_SQL),
    ("usage_by_calendar_year", reports.USAGE_BY_CALENDAR_YEAR_SQL),
    ("loss_by_calendar_year", reports.LOSS_BY_CALENDAR_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, sf001, odd_dir, name, sql):
    for d in (sf001, odd_dir):
        df = getattr(jobs, name)(spark, d)
        assert compare(df, d, sql) is None, name


def test_browse_page_in_order(spark, sf001):
    df = jobs.measurement_browse(spark, sf001)
    assert compare(df, sf001, reports.MEASUREMENT_BROWSE_SQL, ordered=True) is None
    page = jobs.measurement_browse(spark, sf001, limit=7, offset=5).collect()
    whole = jobs.measurement_browse(spark, sf001).collect()
    assert page == whole[5:12]


def _rows(spark, rows):
    return spark.createDataFrame(rows, METER_READINGS)


def T(s):
    return dt.datetime.fromisoformat(s)


def test_flow_edges(spark):
    rows = [
        (1, "P", "Úttekt", "S", T("2026-01-01 00:00:00"), 5.0, "c"),  # on the closed upper bound
        (2, "P", " Úttekt ", "S", T("2025-03-01 00:00:00"), 1.0, "c"),  # padded: its own type
        (3, "P", "Úttekt", "S", None, 9.0, "c"),  # no time: never in range
        (4, "P", "Úttekt", "S", T("2025-03-02 00:00:00"), None, "c"),  # null kWh only
        (5, "P", "Úttekt", "S", T("2025-03-02 00:00:00"), 2.0, "c"),
        (6, "P", "Úttekt", "S", T("2025-03-02 00:00:00"), 2.0, "c"),  # repeated reading counts
        (7, "Q", "Innmötun", "S", T("2025-04-01 00:00:00"), None, None),
    ]
    out = {
        (r.power_plant_source, r.year, r.month, r.measurement_type): r.total_kwh
        for r in reports.energy_flow(reports.legacy_named(_rows(spark, rows))).collect()
    }
    assert out == {
        ("P", 2026, 1, "Úttekt"): 5.0,
        ("P", 2025, 3, " Úttekt "): 1.0,
        ("P", 2025, 3, "Úttekt"): 4.0,
        ("Q", 2025, 4, "Innmötun"): None,
    }


def test_reversed_range_is_an_error(spark):
    df = _rows(spark, [])
    with pytest.raises(ValueError):
        reports.energy_flow(reports.legacy_named(df), "2025-02-01", "2025-01-01")


def test_losses_and_ratios_edges(spark):
    rows = [
        (1, "P", "Framleiðsla", "o", T("2025-01-05"), 10.0, None),
        (2, "P", "Innmötun", "s", T("2025-01-05"), 9.0, None),
        (3, "P", "Úttekt", "s", T("2025-01-05"), 7.0, "c"),
        (4, "P", "Innmötun", "s", T("2025-02-05"), 3.0, None),  # no production: month drops out
        (5, "P", "Villa", "s", None, 3.0, None),  # null time: own group, no ratio input
        (6, "Z", "Framleiðsla", "o", T("2025-01-05"), None, None),  # all-null production
    ]
    named = reports.legacy_named(_rows(spark, rows))
    losses = {(r[0], r[1], r[2]): tuple(r[3:]) for r in reports.plant_losses(named).collect()}
    assert losses[("P", None, None)] == (0.0, 0.0, 0.0)
    assert losses[("Z", 2025, 1)] == (None, 0.0, 0.0)
    ratios = {r[0]: (r[1], r[2]) for r in reports.loss_ratios(named).collect()}
    assert ratios["P"][0] == pytest.approx(0.1)
    assert ratios["P"][1] == pytest.approx(0.3)
    assert ratios["Z"] == (None, None)


def test_time_range_reaches_the_scan(spark, sf001):
    plan = jobs.monthly_energy_flow(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "timi" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_icelandic_collation_orders_plants(spark):
    rows = [
        (1, "Þórsvirkjun", "Úttekt", "S", T("2025-03-01 00:00:00"), 1.0, "c"),
        (2, "Ásvirkjun", "Úttekt", "S", T("2025-03-01 00:00:00"), 1.0, "c"),
        (3, "Bú", "Úttekt", "S", T("2025-03-01 00:00:00"), 1.0, "c"),
    ]
    named = reports.legacy_named(_rows(spark, rows))
    binary = [r.power_plant_source for r in reports.energy_flow(named).collect()]
    icelandic = [r.power_plant_source for r in reports.energy_flow(named, collation="is").collect()]
    assert binary == ["Bú", "Ásvirkjun", "Þórsvirkjun"]
    assert icelandic == ["Ásvirkjun", "Bú", "Þórsvirkjun"]


def test_browse_filters(spark, odd_dir):
    from tests.oracle import duck

    con = duck(odd_dir)
    unit, kind = con.execute(
        "SELECT eining_heiti, tegund_maelingar FROM meter_readings WHERE timi >= TIMESTAMP '2025-01-01' GROUP BY 1, 2 ORDER BY count(*) DESC LIMIT 1"
    ).fetchall()[0]
    sql = (
        "SELECT * FROM meter_readings WHERE timi BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-03-01' "
        "AND eining_heiti = ? AND tegund_maelingar = ? ORDER BY timi, id LIMIT 20 OFFSET 3"
    )
    expected = con.execute(sql, [unit, kind]).fetchall()
    got = jobs.measurement_browse(spark, odd_dir, "2025-01-01", "2025-03-01", unit, kind, 20, 3).collect()
    assert [tuple(r) for r in got] == expected
    unfiltered = jobs.measurement_browse(spark, odd_dir, "2025-01-01", "2025-01-03", "", None, 50, 0).collect()
    expected_all = con.execute(
        "SELECT * FROM meter_readings WHERE timi BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-01-03' ORDER BY timi, id LIMIT 50"
    ).fetchall()
    assert [tuple(r) for r in unfiltered] == expected_all
    with pytest.raises(ValueError):
        jobs.measurement_browse(spark, odd_dir, "2025-02-01", "2025-01-01")
