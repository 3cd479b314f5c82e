"""The treap search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridmeter.llm import ranking, staging

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def scored(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Rank, document and score by the plain formula, for every item."""
    held = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    asked: dict = {}
    for item, text, *_ in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        ranked = []
        for i, counts in held:
            norm = 50 + 50 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
                for t in wanted
                if t in counts
            )
            if score > 0:
                ranked.append((-score, i is None, i or 0))
        found += [(item, r, None if null else i, -s) for r, (s, null, i) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(found, key=repr)


def test_terms_are_cut_as_the_pattern_says():
    text = "".join(map(chr, range(1, 0x250))) + " Ünïcode ÀB-cd_E9 x İ \U0001f600"
    assert [t.decode() for t in ranking.terms_of(text)] == terms(text)


@pytest.mark.parametrize(("rows", "columns", "cells"), [(1, 1, 1), (1, 900, 300), (70, 5, 200), (300, 300, 5000)])
def test_best_columns_of_a_grid(rows, columns, cells):
    draw = np.random.default_rng(cells)
    place = draw.choice(rows * columns, min(cells, rows * columns), replace=False)
    values = draw.integers(0, 6, len(place))
    grid = np.zeros((rows, columns), int)
    grid[place // columns, place % columns] = values
    tree = ranking.Treap(*ranking.grid_treap(place // columns, place % columns, values))
    for _ in range(30):
        asked = draw.choice(rows, draw.integers(1, min(rows, 12) + 1), replace=False)
        weights = draw.integers(0, 4, len(asked))
        sums = weights @ grid[asked]
        best = [c for c in np.argsort(-sums, kind="stable")[:10] if sums[c] > 0]
        at, found = tree.best_columns(asked, weights, 10)
        assert at.tolist() == best and found.tolist() == sums[best].tolist()


@pytest.mark.parametrize("cells", [50, 1_000_000])
def test_ranked_documents(spark, monkeypatch, cells):
    monkeypatch.setattr(ranking, "TERMS_AT_ONCE", 40)
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdéß", k=draw.randint(1, 3))) for _ in range(80)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60))), "x") for i in range(200)]
    docs += [(1000 + i, "Copy of ab. ab", "x") for i in range(120)]
    docs += [(None, "ab copy", None), (5000, None, None), (5001, "", None), (5002, "-- !", None), (5003, "ab " * 4000, None), docs[0], docs[0]]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)]
    items += [(50, "COPY ab"), (51, None), (52, "nowhere-found"), (None, "ab"), (53, "ab"), (53, "copy"), (53, "copy")]
    found = ranking.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        k=15,
        block_cells=cells,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == scored(docs, items, 15)


def test_nothing_to_search_or_to_ask(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = some.where("false")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ranking.rank_documents(none, items).count() == 0
    assert ranking.rank_documents(some, items.where("false")).count() == 0


def test_index_files_hold_few_blocks(spark, monkeypatch):
    files = {}

    def staged(df, name, *limits):
        kept = staging.staged(df, name, *limits)
        files[name] = len(kept.inputFiles())
        return kept

    monkeypatch.setattr(ranking, "staged", staged)
    docs = spark.createDataFrame([(i, f"a b c{i}") for i in range(20)], "doc_id long, text string").coalesce(1)
    ranking.rank_documents(docs, docs.limit(1).withColumnRenamed("doc_id", "item_id"), block_cells=3)
    assert files["treaps"] == 20 / ranking.BLOCKS_PER_FILE
