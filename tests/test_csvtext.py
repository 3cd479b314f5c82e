"""Cells and dates of uploaded lines; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from gridmeter.functions import csvtext


def test_long_quoted_cells_are_split(spark):
    cells = ["x," * 100_000, '""' * 50_000, "plain"]
    line = ",".join(f'"{c}"' for c in cells)
    found = spark.createDataFrame([(line,)], "line string").select(csvtext.split_csv(csvtext.strip_cr("line"))).first()[0]
    assert found == [cells[0], '"' * 50_000, "plain"]


def test_dates_in_extended_and_compact_form(spark):
    cells = {
        "2025-01-02": dt.datetime(2025, 1, 2),
        "20250102": dt.datetime(2025, 1, 2),
        "20250102T1015": dt.datetime(2025, 1, 2, 10, 15),
        "2025-0102": None,
        "0000-01-01": None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    found = {r.cell: r.time for r in rows.select("cell", csvtext.iso_time(rows.cell).alias("time")).collect()}
    assert found == cells


def test_week_dates(spark):
    cells = ["2025-W01-1", "2025W011", "2025-W01", "2025W53", "2020-W53-7T23:59:58.5", "2020W537 0102", "2025-W00-1", "2025-W01-8", "2025-W011", "2025W01-1", "0000-W01-1"]
    expected = {}
    for cell in cells:
        try:
            expected[cell] = dt.datetime.fromisoformat(cell)
        except ValueError:
            expected[cell] = None
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    found = {r.cell: r.time for r in rows.select("cell", csvtext.iso_time(rows.cell).alias("time")).collect()}
    assert found == expected
    assert expected["2025-W01-1"] == dt.datetime(2024, 12, 30) and expected["2025W53"] is None


def test_numbers_with_a_point_at_either_end(spark):
    cells = {"5.": 5.0, ".5": 0.5, "-.5e1": -5.0, " 12.5 ": 12.5, ".": None, "1.2.3": None, "1_000": None, "12,5": None, "nan": None}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    found = {r.cell: r.number for r in rows.select("cell", csvtext.strict_decimal(rows.cell).alias("number")).collect()}
    assert found == cells
