"""The Merkle tree and its recursive climb against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from gridmeter.llm.manifest import build_manifest, recomputed_roots, row_digest

SCHEMA = "id long, kind string, text string, tree int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(hashes: list[str]) -> list[list[str]]:
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def leaf(row: tuple, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], text)))


def climb(tree: list[list[str]], place: int, claimed: str) -> tuple[str, str]:
    """All siblings on the way up, and the hash that ``claimed`` leads to."""
    path = ""
    for level in tree[:-1]:
        other = level[place ^ 1] if place ^ 1 < len(level) else ""
        path, claimed = path + other, digest(other + claimed if place % 2 else claimed + other)
        place //= 2
    return path, claimed


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 256, "b": 257, None: 3}, {"ö": 700, "z": 2, "": 1, "Z": 5, None: 1}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i, kind, None if i % 50 == 7 else f"téxt {i}", 1) for kind, n in sizes.items() for i in range(n)]
    rows = [*rows, (None, "a", None, None), rows[0], rows[0]]
    groups = {kind: [r for r in rows if r[1] == kind] for kind in sizes.keys() | {"a"}}
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {}
    for kind in kinds:
        members = sorted(groups[kind], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[2])))
        trees[kind] = members, levels([leaf(r, r[2]) for r in members])
    top = levels([trees[kind][1][-1][0] for kind in kinds])
    expected = []
    for number, kind in enumerate(kinds):
        for place, row in enumerate(trees[kind][0]):
            claimed = leaf(row, "forged" if row[0] == 2 else row[2])
            low, reached = climb(trees[kind][1], place, claimed)
            high, reached = climb(top, number, reached)
            expected.append((row[0], leaf(row, row[2]), digest(low + high), reached))

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    hashed = row_digest("id", "kind", "text")
    claimed = F.when(F.col("id") == 2, row_digest("id", "kind", F.lit("forged"))).otherwise(hashed)
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    tree = build_manifest(docs, "kind", "id", hashed, F.struct("id", hashed.alias("hash"), claimed.alias("claimed")))
    found = recomputed_roots(tree, F.col("leaf.claimed")).select(
        "leaf.id", F.lower(F.hex("leaf.hash")), "proof_sha256", F.lower(F.hex("folded"))
    )
    assert tree.root.hex() == top[-1][0]
    assert {r["group"]: r["hash"].hex() for r in tree.groups.collect()} == {k: trees[k][1][-1][0] for k in kinds}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert sum(r[3] != top[-1][0] for r in expected) == sum(r[0] == 2 for r in rows)
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == before


def test_a_table_without_rows_has_no_root(spark):
    hashed = row_digest("id")
    tree = build_manifest(spark.createDataFrame([], SCHEMA), "kind", "id", hashed, F.struct("id", hashed.alias("hash")))
    assert tree.root is None and recomputed_roots(tree, F.col("hash")).count() == 0
