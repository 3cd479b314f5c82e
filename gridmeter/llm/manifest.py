"""A Merkle tree over a table, and proofs that rows belong to it.

Rows are leaves.  In each group they are hashed in pairs, level by level, up to
the group's root; the groups' roots are the leaves of a last tree, whose root
names the whole table.  Hashes are SHA-256; a parent hashes the hexadecimal
texts of its one or two children.

The tree is built eight levels at a time, as 256 neighbours meet within them.
Each of those neighbours is stored as one node: its siblings on the way up and
a link to its parent eight levels above.  A recursive query climbs from every
leaf along the links, appends the siblings and folds the leaf's hash with them,
and so recomputes the root from what each row is claimed to be.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeter.llm.staging import staged

#: Nodes that meet within the levels built at a time.
SPAN = 256
#: The tree over the groups' roots; the groups' own trees count from 0.
TOP = -1
#: Nodes above the leaves that may go to every executor, some 400 bytes each.
BROADCAST_NODES = 100_000

#: All levels above ``hashes``, themselves first, up to the one that is a single node or ``SPAN`` times smaller.
_BUILT = """aggregate(slice(sequence(0, 8), 2, height), array(hashes), (done, step) -> concat(done, array(
    transform(sequence(0, (size(done[step - 1]) - 1) div 2), i -> unhex(sha2(lower(hex(concat(
        done[step - 1][2 * i], coalesce(get(done[step - 1], 2 * i + 1), X'')))), 256))))))"""
#: The other child of each parent on the way up from ``place``, empty where there is none.
_SIBLINGS = """transform(slice(sequence(0, 8), 1, height), step ->
    coalesce(get(built[step], shiftright(CAST(place % 256 AS INT), step) ^ 1), X''))"""
#: The hash above all ``siblings`` if the node at ``place`` had the hash in the first argument.
_FOLDED = """aggregate({siblings}, named_struct('hash', {hash}, 'place', {place}), (node, other) -> named_struct(
    'hash', unhex(sha2(lower(hex(if(node.place % 2 = 1, concat(other, node.hash), concat(node.hash, other)))), 256)),
    'place', node.place div 2), node -> node.hash)"""
_JOINED = "aggregate({siblings}, X'', (path, other) -> concat(path, other))"

#: From each leaf to the root; a climb ends where a node has no parent.
CLIMB_SQL = f"""
WITH RECURSIVE climb (leaf, tree, step, place, path, folded) AS (
  SELECT leaf, up_tree, up_step, up_place,
         {_JOINED.format(siblings="siblings")},
         {_FOLDED.format(siblings="siblings", hash="claimed", place="place")}
  FROM {{leaves}}
  UNION ALL
  SELECT {{hint}} c.leaf, n.up_tree, n.up_step, n.up_place,
         concat(c.path, {_JOINED.format(siblings="n.siblings")}),
         {_FOLDED.format(siblings="n.siblings", hash="c.folded", place="n.place")}
  FROM climb c JOIN {{nodes}} n ON n.tree = c.tree AND n.step = c.step AND n.place = c.place
)
SELECT leaf, sha2(lower(hex(path)), 256) AS proof_sha256, folded FROM climb WHERE tree IS NULL
"""


@dataclass
class Manifest:
    """The stored tree: its leaves, the nodes above them, the groups' roots and the root."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: bytes | None


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or a dash if null."""

    def field(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, columns)), 256))


def numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (group, id, hash, leaf) with their tree, its size and their place, and the groups (group, tree, n).

    Rows are sorted over all tasks and counted task by task, so a group of any
    size is numbered by many of them.
    """
    spread = rows.repartitionByRange("group", "id", "hash").withColumn("part", F.spark_partition_id())
    spread = staged(spread, "sorted-leaves")
    parts = spread.groupBy("group", "part").agg(F.count("*").alias("rows"))
    groups = parts.groupBy("group").agg(F.sum("rows").alias("n"))
    tree = F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))) - 1
    groups = staged(groups.withColumn("tree", tree), "groups")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.join(groups.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g")))
        .withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .select("g", F.col("part").alias("p"), "tree", "n", "start")
    )
    within = F.row_number().over(Window.partitionBy("group", "part").orderBy("id", "hash"))
    placed = spread.withColumn("within", within).join(
        starts, F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p"))
    )
    return placed.select("tree", "n", (F.col("start") + F.col("within") - 1).alias("place"), "hash", "leaf"), groups


def linked(level: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Nodes (tree, n, place, hash, leaf) with siblings and parent, and the level that the parents are in."""
    members = F.array_sort(F.collect_list(F.struct("place", "hash", "leaf"))).alias("members")
    runs = level.groupBy("tree", "n", F.expr(f"place div {SPAN}").alias("above")).agg(members)
    runs = runs.withColumn("hashes", F.col("members.hash"))
    runs = runs.withColumn("height", F.expr("size(filter(array(1, 2, 4, 8, 16, 32, 64, 128), size -> size < n))"))
    runs = staged(runs.select("tree", "n", "above", "members", "height", F.expr(_BUILT).alias("built")), "built-levels")
    last = F.col("n") <= SPAN
    parent = {
        "up_tree": F.when(~last, F.col("tree")).when(F.col("tree") != TOP, F.lit(TOP)),
        "up_step": F.when(last, F.lit(0)).otherwise(F.lit(step + 1)),
        "up_place": F.when(last, F.col("tree")).otherwise(F.col("above")).cast("bigint"),
    }
    nodes = runs.withColumns(parent).select("tree", "height", "built", *parent, F.inline("members"))
    nodes = nodes.select("tree", F.lit(step).alias("step"), "place", "hash", "leaf", F.expr(_SIBLINGS).alias("siblings"), *parent)
    above = runs.select(
        "tree",
        F.expr(f"(n + {SPAN - 1}) div {SPAN}").alias("n"),
        F.col("above").alias("place"),
        F.expr("built[height][0]").alias("hash"),
        F.lit(None).cast(level.schema["leaf"].dataType).alias("leaf"),
    )
    return nodes, above


def climbed_levels(level: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each step up from ``level``, and the roots (tree, hash) of its trees."""
    steps, roots = [], []
    while True:
        nodes, above = linked(level, len(steps))
        steps.append(nodes)
        # A tree that has come down to one node is done.
        roots.append(above.where("n = 1").select("tree", "hash"))
        if largest <= SPAN:
            break
        level, largest = above.where("n > 1"), -(-largest // SPAN)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return steps, found


def build_manifest(rows: DataFrame, group: str | Column, id_col: str | Column, digest: Column, leaf: Column) -> Manifest:
    """Build the tree over ``rows``.

    Leaves are the ``digest`` of each row, in the order of ``id_col`` within their
    group (nulls first, equal ids by digest); groups stand in the order of their
    values, null first.  ``leaf`` is kept with each leaf.  A table without rows
    has no root.
    """
    group, id_col = (F.col(c) if isinstance(c, str) else c for c in (group, id_col))
    level, groups = numbered(rows.select(group.alias("group"), id_col.alias("id"), digest.alias("hash"), leaf.alias("leaf")))
    trees, largest = groups.agg(F.count("*"), F.max("n")).first()
    steps, roots = climbed_levels(level, largest or 0)
    roots = staged(roots, "group-roots")
    tops = roots.select(
        F.lit(TOP).alias("tree"), F.lit(trees).cast("bigint").alias("n"), F.col("tree").cast("bigint").alias("place"), "hash",
        F.lit(None).cast(level.schema["leaf"].dataType).alias("leaf"),
    )
    top_steps, root = climbed_levels(tops, trees)
    nodes = None
    for more in (*steps[1:], *top_steps):
        nodes = more if nodes is None else nodes.unionByName(more)
    root = root.first()
    return Manifest(
        leaves=steps[0],
        nodes=staged(nodes.drop("leaf", "hash"), "nodes"),
        groups=groups.join(roots, "tree"),
        root=root and bytes(root["hash"]),
    )


@contextmanager
def _recursion_of_any_size(spark: SparkSession) -> Iterator[None]:
    """Spark stops a recursive query at a number of rows; while this is open it doesn't."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def recomputed_roots(manifest: Manifest, claimed: Column) -> DataFrame:
    """Per leaf: ``leaf``, proof_sha256 and ``folded``, the root if the leaf had the hash ``claimed``.

    The proof is the SHA-256 of all siblings on the way to the root, in hexadecimal.
    """
    spark = manifest.leaves.sparkSession
    hint = "/*+ BROADCAST(n) */" if manifest.nodes.count() <= BROADCAST_NODES else ""
    leaves = manifest.leaves.withColumn("claimed", claimed)
    with _recursion_of_any_size(spark):
        return staged(spark.sql(CLIMB_SQL.replace("{hint}", hint), leaves=leaves, nodes=manifest.nodes), "recomputed-roots")
