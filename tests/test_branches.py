"""Energy rolled up along station links."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmeter import jobs
from gridmeter.operators import graph
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_branch_losses(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert compare(jobs.grid_branch_losses(spark, data), data, graph.GRID_BRANCH_LOSSES_SQL) is None


def test_branches_hold_all_the_energy_of_a_month(spark, sf001):
    energy = [F.sum(c) for c in ("total_production", "total_substation_input", "total_withdrawal")]
    branches = jobs.grid_branch_losses(spark, sf001).groupBy("year", "month").agg(*energy).collect()
    plants = {(r.year, r.month): r[2:] for r in jobs.monthly_plant_losses_normalized(spark, sf001).groupBy("year", "month").agg(*energy).collect()}
    assert len(branches) == len(plants)
    assert all(tuple(r[2:]) == pytest.approx(tuple(plants[r.year, r.month])) for r in branches)


def test_loops_form_a_branch_without_a_root(spark):
    stations = spark.createDataFrame([(i, f"s{i}") for i in range(6)], "unit_id long, heiti string")
    links = spark.createDataFrame([(0, 1), (1, 2), (3, 4), (4, 3)], "unit_id long, linked_unit_id long")
    base = spark.createDataFrame(
        [(0, "Framleiðsla", 10.0), (1, "Innmötun", 4.0), (2, "Villa", 9.0), (3, "Úttekt", 1.0), (5, "Framleiðsla", None)],
        "plant_unit_id long, maeling_type string, gildi_kwh double",
    ).withColumn("timi", F.expr("TIMESTAMP_NTZ'2025-03-01 00:00:00'"))
    found = graph.branch_losses(base, graph.link_chains(stations, links), stations).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(2, "s2", 2025, 3, 10.0, 4.0, 0.0, 0.6, 1.0), (None, None, 2025, 3, 0.0, 0.0, 1.0, None, None), (5, "s5", 2025, 3, None, 0.0, 0.0, None, None)],
        key=repr,
    )
