"""Packing into shards, against a plain best-fit and on small made-up tables with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from gridmeter.llm.shards import BestFit, assign_shards, equal_bins

SCHEMA = "doc_id long, text string, slot string, text_key string"


def test_sizes_go_where_they_leave_the_least_room():
    draw = random.Random(1)
    for capacity in (1, 7, 100, 1000):
        sizes = sorted((draw.randint(1, 120) for _ in range(400)), reverse=True)
        packed, rooms = BestFit(capacity), []
        for size in sizes:
            fitting = [(room, b) for b, room in enumerate(rooms) if room >= size] if size <= capacity else []
            number = min(fitting)[1] if fitting else len(rooms)
            if not fitting:
                rooms.append(max(capacity, size))
            rooms[number] -= size
            assert packed.place(size) == number
        assert packed.bins == len(rooms)


@pytest.mark.parametrize("sizes", [[], [5], [9, 1, 1], [100, 100, 100, 1], [50, *[3] * 200, *[1] * 90], [7] * 48])
def test_equal_bins_are_nearly_equal(sizes):
    chosen, bins = equal_bins(sizes, 4), [0] * 4
    for size, number in zip(sizes, chosen, strict=True):
        bins[number] += size
    assert max(bins) <= max([*sizes[:1], -(-sum(sizes) // 4) + max([0, *[s for s in sizes if 4 * s <= sum(sizes)]])])


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    texts = ["é" * draw.randint(1, 60) + str(i) for i in range(300)] + ["copy"] * 900 + ["x" * 3000, None, "", "", "a" * 70, "a" * 70]
    found = [(i, t, "s", "k") for i, t in enumerate(texts)]
    return [*found, found[0], found[0], (None, "copy", None, None), (None, None, None, None)]


@pytest.mark.parametrize("limits", [{"shards": 5}, {"shards": 24}, {"capacity": 4000}])
def test_groups_stay_whole_and_slots_have_no_gaps(spark, rows, limits):
    docs = spark.createDataFrame(rows, SCHEMA)
    result = assign_shards(docs, **limits)
    assert result.columns == ["doc_id", "text", "text_key", "size", "shard", "slot"]
    found = result.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((r[0] or -1, r[1] or "") for r in rows)
    home, slots, filled = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        assert r.size == len((r.text or "").encode()) + 8
        home[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert all(len(h) == 1 for h in home.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if "capacity" in limits:
        least = -(-sum(filled.values()) // 4000)
        assert len(filled) <= least + 3
        assert sorted(filled.values())[-2] <= 4000 < max(filled.values())  # the copies exceed a shard
    else:
        assert set(filled) == set(range(limits["shards"]))


def test_no_documents_and_wrong_limits(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert assign_shards(empty, shards=3).count() == assign_shards(empty, capacity=10).count() == 0
    with pytest.raises(ValueError):
        assign_shards(empty)
