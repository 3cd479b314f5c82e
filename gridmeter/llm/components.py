"""Connected components of an edge list, in few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root for every node of ``edges`` (columns a and b) but the roots.

    The root is the smallest node of its component.  Each round links the
    larger neighbours of every node to its smallest one, then the smaller
    ones, until nothing changes; the rounds grow with the logarithm of the
    size, and every round is written to the shared folder.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    now, before = staged(now, "edges"), None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        up = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        up = up.distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = staged(down.unionByName(least.withColumnRenamed("least", "root")).distinct(), "edges")
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before:
            return now
        before = state
