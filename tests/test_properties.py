"""Property tests: random small inputs against plain-Python computations."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmeter.functions import csvtext
from gridmeter.operators import reports
from gridmeter.schemas import METER_READINGS

KINDS = ["Framleiðsla", "Innmötun", "Úttekt", " Úttekt ", "innmötun", "Villa"]
PLANTS = ["A", "B", "Þ"]

reading = st.tuples(
    st.sampled_from(PLANTS),
    st.sampled_from(KINDS),
    st.one_of(
        st.none(),
        st.sampled_from(
            [
                dt.datetime(2024, 12, 31, 23, 59),
                dt.datetime(2025, 1, 1),
                dt.datetime(2025, 6, 15, 12),
                dt.datetime(2026, 1, 1),
                dt.datetime(2026, 1, 1, 0, 0, 1),
                dt.datetime(2026, 5, 5),
            ]
        ),
    ),
    st.one_of(st.none(), st.floats(min_value=-50, max_value=5000, allow_nan=False).map(lambda x: round(x, 3))),
    st.sampled_from([None, "", "c1", "c2"]),
)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i + 1, p, k, "S", t, v, c) for i, (p, k, t, v, c) in enumerate(rows)]
    return spark.createDataFrame(data, METER_READINGS)


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


@SETTINGS
@given(rows=st.lists(reading, max_size=30))
def test_flow_and_usage_match_python(spark, rows):
    named = reports.legacy_named(_frame(spark, rows))
    lo, hi = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    flow, usage = {}, {}
    for p, k, t, v, c in rows:
        if t is None or not lo <= t <= hi:
            continue
        flow.setdefault((p, t.year, t.month, k), []).append(v)
        if k == "Úttekt" and c is not None:
            usage.setdefault((p, t.year, t.month, c), []).append(v)
    got = {tuple(r[:4]): r[4] for r in reports.energy_flow(named).collect()}
    assert set(got) == set(flow)
    for key, vals in flow.items():
        want = _sum(vals)
        assert (want is None and got[key] is None) or math.isclose(got[key], want, rel_tol=1e-9, abs_tol=1e-6)
    got_u = {tuple(r[:4]): r[4] for r in reports.company_usage(named).collect()}
    assert set(got_u) == set(usage)
    # Law: the totals add up to the kWh in range.
    total = _sum([v for p, k, t, v, c in rows if t is not None and lo <= t <= hi])
    got_total = _sum(list(got.values()))
    assert (total is None and got_total is None) or math.isclose(got_total, total, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(rows=st.lists(reading, max_size=30))
def test_losses_and_ratios_match_python(spark, rows):
    named = reports.legacy_named(_frame(spark, rows))
    groups = {}
    for p, k, t, v, c in rows:
        key = (p, t.year if t else None, t.month if t else None)
        g = groups.setdefault(key, {"Framleiðsla": [], "Innmötun": [], "Úttekt": []})
        for kind in g:
            g[kind].append(v if k == kind else 0.0)
    got = {tuple(r[:3]): tuple(r[3:]) for r in reports.plant_losses(named).collect()}
    assert set(got) == set(groups)
    ratios = {}
    for (p, y, m), g in groups.items():
        prod, feed, take = (_sum(g[k]) for k in ("Framleiðsla", "Innmötun", "Úttekt"))
        for a, b in zip(got[(p, y, m)], (prod, feed, take)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
        if y is None or not 2025 <= y <= 2026:
            continue
        r = ratios.setdefault(p, ([], []))
        if prod not in (None, 0) and feed is not None:
            r[0].append((prod - feed) / prod)
        if prod not in (None, 0) and take is not None:
            r[1].append((prod - take) / prod)
    got_r = {r[0]: (r[1], r[2]) for r in reports.loss_ratios(named).collect()}
    assert set(got_r) == set(ratios)
    for p, (r1, r2) in ratios.items():
        for a, vals in zip(got_r[p], (r1, r2)):
            want = sum(vals) / len(vals) if vals else None
            assert (a is None and want is None) or math.isclose(a, want, rel_tol=1e-9, abs_tol=1e-9)


cell = st.text(alphabet=st.sampled_from(list('ab ,"\\xe9Þ12.')), max_size=8)


@SETTINGS
@given(fields=st.lists(cell, min_size=1, max_size=6))
def test_csv_tokeniser_round_trips_python_csv(spark, fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    line = out.getvalue()
    # Python writes a lone empty field as a quoted empty string; both readings are one empty field.
    expected = next(csv.reader(io.StringIO(line)))
    raw = spark.range(1).select(csvtext.raw_fields(F.lit(line)).alias("f")).first().f
    values = spark.range(1).select(
        F.transform(csvtext.raw_fields(F.lit(line)), csvtext.unquote).alias("v")
    ).first().v
    assert len(raw) == len(expected)
    assert values == expected
