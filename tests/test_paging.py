"""Pages of the measurement listing, opened from their index."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridmeter import jobs
from gridmeter.operators import paging
from gridmeter.sources.tables import Tables
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_page_index(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert compare(jobs.measurement_page_index(spark, data), data, paging.MEASUREMENT_PAGE_INDEX_SQL) is None


def test_pages_equal_the_listing(spark, sf0001):
    readings = Tables(spark, sf0001).readings
    pages = {p.page_no: p for p in paging.page_index(readings, 37).collect()}
    assert sum(p.readings for p in pages.values()) == readings.where("timi IS NOT NULL").count()
    for number in (1, 2, len(pages) // 2, len(pages)):
        found = paging.page_readings(readings, pages[number])
        expected = jobs.measurement_browse(spark, sf0001, "1900-01-01", "2100-01-01", limit=37, offset=37 * (number - 1))
        assert [r.id for r in found.collect()] == [r.id for r in expected.collect()]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        paging.page_readings(readings, pages[2]).explain("formatted")
    assert "PushedFilters: [IsNotNull(timi), GreaterThanOrEqual(timi" in out.getvalue()


def test_tables_without_pages_and_wrong_sizes(spark, sf0001):
    readings = Tables(spark, sf0001).readings
    assert paging.page_index(readings.where("timi IS NULL")).count() == 0
    with pytest.raises(ValueError):
        paging.page_index(readings, 0)
