"""Lateness, approximate sketches, anomaly scores and link chains."""

from __future__ import annotations

import datetime as dt

import duckdb

from gridmeter import jobs
from gridmeter.functions.prefix import running_count, running_max_before
from gridmeter.operators import analytics, graph
from gridmeter.schemas import METER_READINGS
from tests.oracle import compare


def test_late_readings_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert compare(jobs.late_readings(spark, d), d, analytics.LATE_READINGS_SQL) is None


def test_prefix_helpers_across_buckets(spark):
    rows = [(g, i, (i * 7919) % 101) for g in range(3) for i in range(0, 500, 3)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    got = running_count(df, ["g"], "i", "n", width=16).collect()
    for r in got:
        assert r.n == r.i // 3 + 1
    mx = {r.i: r.m for r in running_max_before(df.where("g = 0"), "i", "v", "m", width=16).collect()}
    best = None
    for g, i, v in rows:
        if g != 0:
            continue
        assert mx[i] == best
        best = v if best is None else max(best, v)


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.power_plant_source, r.year, r.month): r.customers for r in jobs.approx_customers_per_plant_month(spark, sf001).collect()}
    exact = dict(
        ((a, b, c), n)
        for a, b, c, n in duckdb.sql(
            f"""SELECT eining_heiti, year(timi), month(timi), count(DISTINCT notandi_heiti)
                FROM '{sf001}/meter_readings.parquet'
                WHERE tegund_maelingar = 'Úttekt' AND notandi_heiti IS NOT NULL AND timi IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    errs = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_bound(spark, sf001):
    got = {(r.eining_heiti, r.tegund_maelingar): (r.readings, r.p50, r.p95) for r in jobs.approx_reading_quantiles(spark, sf001).collect()}
    values = {}
    for a, b, v in duckdb.sql(
        f"SELECT eining_heiti, tegund_maelingar, gildi_kwh FROM '{sf001}/meter_readings.parquet' WHERE gildi_kwh IS NOT NULL"
    ).fetchall():
        values.setdefault((a, b), []).append(v)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n, p50, p95 = got[k]
        assert n == len(vs)
        for q, est in ((0.5, p50), (0.95, p95)):
            lo = sum(x < est for x in vs)
            hi = sum(x <= est for x in vs)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_anomaly_scores_flag_scaled_and_negative(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(i, "P", "Úttekt", "S", t, 100.0 + (i % 7), "c") for i in range(1, 200)]
    rows += [(500, "P", "Úttekt", "S", t, 103000.0, "c"), (501, "P", "Úttekt", "S", t, -4.0, "c"), (502, "P", "Úttekt", "S", t, None, "c")]
    out = {r.id: r.flag for r in analytics.reading_anomaly_scores(spark.createDataFrame(rows, METER_READINGS)).collect()}
    assert out[500] == "scaled" and out[501] == "negative" and 502 not in out
    assert sum(f == "normal" for f in out.values()) == 199


def _walk(links, nodes):
    out = {}
    for u in nodes:
        seen, cur, hops = {u}, u, 0
        while cur in links:
            cur = links[cur]
            hops += 1
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        out[u] = (None, None, True) if cur is None else (cur, hops, False)
    return out


def test_link_chains_long_chain_and_loops(spark):
    links = {i: i + 1 for i in range(1, 120)}  # a chain of 119 links ending at 120
    links.update({200: 201, 201: 202, 202: 200, 203: 200, 204: 203})  # a loop and two stations leading into it
    nodes = list(range(1, 121)) + [200, 201, 202, 203, 204, 300]
    st = spark.createDataFrame([(n,) for n in nodes], "unit_id long")
    ln = spark.createDataFrame(list(links.items()), "unit_id long, linked_unit_id long")
    got = {r.unit_id: (r.root_unit_id, r.hops, r.in_cycle) for r in graph.link_chains(st, ln, 1000).collect()}
    assert got == _walk(links, nodes)


def test_link_chains_on_tables(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        links = {r.unit_id: r.linked_unit_id for r in jobs.station_links(spark, d).collect()}
        nodes = [r.unit_id for r in jobs.stations(spark, d).collect()]
        got = {r.unit_id: (r.root_unit_id, r.hops, r.in_cycle) for r in jobs.station_link_chains(spark, d).collect()}
        assert got == _walk(links, nodes)


def test_lateness_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            (1, "P", "Úttekt", "S", dt.datetime(2024, 3, 11, 3, 30), 1.0, "c"),
            (2, "P", "Úttekt", "S", dt.datetime(2024, 3, 10, 2, 30), 1.0, "c"),  # 25 hours older, across the gap
        ]
        df = spark.createDataFrame(rows, METER_READINGS)
        out = analytics.late_readings(df).collect()
        assert [(r.id, r.lateness_seconds) for r in out] == [(2, 25 * 3600)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_link_chains_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert compare(jobs.station_link_chains(spark, d), d, graph.STATION_LINK_CHAINS_SQL) is None
