"""What the trees that judge candidates learn from; all candidates are made up for the test."""

from __future__ import annotations

from gridmeter.llm import pii, staging


def test_all_labelled_candidates_count(spark, monkeypatch):
    rows = {}

    def staged(df, name):
        kept = staging.staged(df, name)
        rows[name] = kept.select("key", "kind", "start").distinct().count()
        return kept

    monkeypatch.setattr(pii, "staged", staged)
    candidates = spark.range(30_000).selectExpr(
        "id AS key", "3 AS kind", "0 AS start", "14 AS end", "IF(id % 2 = 0, '+354 555 01 23', '1234567890123') AS found",
        "IF(id % 2 = 0, 'phone ', 'order ') AS before", "IF(id < 10, NULL, CAST(id % 2 = 0 AS DOUBLE)) AS label",
    )
    added = pii.selected(candidates)
    assert list(rows.values()) == [29_990]
    assert {r.key for r in added.collect()} == {0, 2, 4, 6, 8}
