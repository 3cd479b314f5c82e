"""Near duplicates by Jaccard similarity of word shingles, found through parity sketches.

A parity sketch has one bit per hash value, flipped by every shingle that
hashes there.  Two sketches differ in at most as many bits as their sets have
elements apart, and similar sets of known sizes are at most ``d`` apart.  So
if a sketch is cut into more than ``d`` blocks, similar sets agree on one:
documents of neighbouring size bands are joined on the content of their
blocks, candidates whose sketches differ too much are dropped, and the rest
is verified on the sets themselves.  No linked pair is lost.

Documents with equal sets are one node from the start.  In every block each
node is first compared with one other, then for some rounds with one of another
component; only nodes that are still in different components after that are
compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.llm.components import components
from gridmeter.llm.staging import small, staged, stored, with_row_key
from gridmeter.llm.words import WordHashes, mixed, shingles, sliced

#: The sketch that goes with each document, in 64-bit words, and the most shingles it takes.
SKETCH_WORDS = 16
SKETCHED = 1024
#: Bits of a block.
BLOCK_BITS = 256
#: Rounds in which a node is compared with one of another component per block.
ROUNDS = 1
#: Blocks beyond those that the pigeonhole needs, in percent of them.
SPARE_PERCENT = 40


def band_limits(similarity: Fraction) -> np.ndarray:
    """First size of each band; a set's larger partners lie in its band or the next."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, int((limits[-1] - 1) / similarity) + 1))
    return np.array(limits)


def block_keys(found: np.ndarray, band: int, largest: int, similarity: Fraction) -> np.ndarray:
    """Keys of the sketch blocks that sets up to size ``largest`` and their partners are joined on.

    With ``spare`` more blocks than the pigeonhole needs, similar sets agree on
    more than ``spare`` blocks.  So each set can leave out the first ``spare``
    of its blocks in an order that all sets share: those with the fewest bits,
    which tell least and are the most frequent.
    """
    apart = int(largest * (1 - similarity) / similarity)
    if apart == 0:
        return found[:0]  # only equal sets are similar
    spare = (apart + 1) * SPARE_PERCENT // 100 + 1
    blocks = apart + 1 + spare
    salt = np.uint64(band * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    at = (mixed(found ^ salt) >> np.uint64(32)) * np.uint64(blocks * BLOCK_BITS) >> np.uint64(32)
    at, count = np.unique(at, return_counts=True)
    at = at[count % 2 == 1]
    bits = np.bincount((at // np.uint64(BLOCK_BITS)).astype(np.int64), minlength=blocks)
    keys = mixed(~(np.arange(blocks, dtype=np.uint64) + salt))  # of blocks without bits
    if len(at):
        filled = bits > 0
        keys[filled] = np.bitwise_xor.reduceat(mixed(at + salt), (np.cumsum(bits) - bits)[filled])
    return keys[np.lexsort((keys, bits))[spare:]]


def share_sketched(largest: int) -> int:
    """Sets of a band up to this size sketch one in so many of their shingles."""
    return 1 << max(0, int(largest - 1).bit_length() - SKETCHED.bit_length() + 1)


def sketched(docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Per row of ``docs`` (columns key, doc_id and text): set size, node and, per band, sketch and block keys."""
    limits = band_limits(similarity)
    numbers = pa.list_(pa.int64())
    side = pa.struct([("band", pa.int32()), ("sketch", numbers), ("blocks", numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            size, node, sides = [], [], []
            for text in batch.column(2):
                found = shingles(hashes.of((text.as_py() or "").encode().lower().split()), words)
                size.append(len(found))
                node.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True))
                band = int(np.searchsorted(limits, len(found), "right")) - 1
                sides.append([])
                for b in (band - 1, band):
                    if b >= 0 and len(found) * similarity < limits[b + 1]:
                        largest = int(limits[b + 1]) - 1
                        part = found[found >> np.uint64(10) & np.uint64(share_sketched(largest) - 1) == 0]
                        bits = np.bincount(part % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
                        sides[-1].append({
                            "band": b,
                            "sketch": np.packbits(bits.astype(np.uint8)).view(np.int64),
                            "blocks": block_keys(found, b, largest, similarity).view(np.int64),
                        })
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:2],
                    pa.array(size, pa.int64()),
                    pa.array(node, pa.int64()),
                    pa.array(sides, pa.list_(side)),
                ],
                names=["key", "doc_id", "n", "node", "sides"],
            )

    schema = "key struct<file: bigint, row: bigint>, doc_id bigint, n bigint, node bigint"
    return docs.mapInArrow(run, f"{schema}, sides array<struct<band: int, sketch: array<bigint>, blocks: array<bigint>>>")


def verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """The pairs (columns a and b) whose sets are similar, computed from the texts."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "key"), "node")
    wanted = staged(wanted, "wanted")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            found = [shingles(hashes.of((t.as_py() or "").encode().lower().split()), words) for t in batch.column(1)]
            found = pa.array([f.tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["node", "found"])

    found = docs.join(small(wanted), "key").select("node", "text").mapInArrow(sets, "node bigint, found binary")
    found = staged(found, "sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both * similarity.denominator >= similarity.numerator * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    rows = pairs.join(found.select(F.col("node").alias("a"), F.col("found").alias("found_a")), "a")
    rows = rows.join(found.select(F.col("node").alias("b"), F.col("found").alias("found_b")), "b")
    return staged(rows.select("a", "b", "found_a", "found_b").mapInArrow(similar, "a bigint, b bigint"), "links")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: Fraction = Fraction(4, 5),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: key, doc_id, n_shingles, component_id, kept.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer than ``words`` words is one shingle; one without words has none, is
    linked with nothing and stays.  ``component_id`` is the smallest id that
    links reach (null only if all are), and the row with it is ``kept``; of
    rows that repeat that id one is.  ``key`` names the stored row.
    """
    keyed = with_row_key(stored(docs), "key").select(
        "key", F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )
    rows = staged(sketched(keyed, words, similarity), "sketches")
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    repeated = staged(nodes.where("copies > 1"), "copies")
    copies = rows.select("key", "node").join(repeated.select("node", F.col("key").alias("first")), "node")
    copies = staged(copies.where("key <> first").select("key"), "copies")
    nodes = rows.where("n > 0").join(copies, "key", "left_anti")

    # Rows of blocks that at least two nodes share.
    sides = nodes.select("node", "n", F.inline("sides"))
    in_block = Window.partitionBy("block")
    buckets = sides.select(F.explode("blocks").alias("block"), "band", "node")
    buckets = buckets.select("*", F.count("*").over(in_block).alias("size"), F.min("node").over(in_block).alias("first"))
    buckets = staged(buckets.where("size > 1").drop("size"), "buckets")
    sides = sides.select("band", "node", "n", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)])
    sides, nodes = staged(sides, "sides"), staged(nodes.select("node", "key"), "nodes")

    # Sketched shingles in which similar sets differ: all of them lie below the
    # bound; a share of them does but for six standard deviations.
    limits = band_limits(similarity)
    shares = F.array(*[F.lit(share_sketched(int(x) - 1)) for x in limits[1:]])
    most = (F.col("a.n") + F.col("b.n")) * float((1 - similarity) / (1 + similarity)) / shares[F.col("a.band")]
    most = most + F.when(shares[F.col("a.band")] > 1, 6 * F.sqrt(most) + 6).otherwise(1e-6)
    distance = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    close = distance <= most

    def one_each(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")

    def close_pairs(pairs: DataFrame) -> DataFrame:
        """Pairs of nodes (band, node, other) whose sketches allow them to be similar, each once."""
        pairs = pairs.where("node <> other").distinct().alias("pair")
        for x, column in (("a", "other"), ("b", "node")):
            same = (F.col(f"{x}.band") == F.col("pair.band")) & (F.col(f"{x}.node") == F.col(f"pair.{column}"))
            pairs = pairs.join(sides.alias(x), same)
        low, high = F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")
        return pairs.where(close).select(low, high).distinct()

    # Each node with the smallest one that it shares a block with.
    tried = staged(one_each(close_pairs(buckets.select("band", "node", F.col("first").alias("other")))), "pairs")
    links = verified(tried, keyed, nodes, words, similarity)
    roots = components(links)

    def rooted() -> DataFrame:
        """The buckets with each node's component."""
        member = buckets.drop("first").join(small(roots), "node", "left")
        return member.withColumn("root", F.coalesce("root", "node"))

    # Then each with a node of another component; the order of components changes with the round.
    for turn in range(ROUNDS):
        member = rooted()
        ends = F.struct(F.xxhash64("root", F.lit(turn)).alias("order"), "node", "root")
        ends = member.groupBy("block").agg(F.min(ends).alias("low"), F.max(ends).alias("high"))
        other = F.when(F.col("root") == F.col("low.root"), F.col("high.node")).otherwise(F.col("low.node"))
        member = member.join(ends.where("low.root <> high.root"), "block").select("band", "node", other.alias("other"))
        pairs = staged(close_pairs(member).join(tried, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            break
        tried = tried.unionByName(pairs)
        links = links.unionByName(verified(pairs, keyed, nodes, words, similarity))
        roots = components(links)

    # What is left: close nodes of a block in different components.
    member = rooted()
    held = member.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    member = member.join(held.where("low <> high").select("block"), "block")
    member = staged(member.join(sides, ["band", "node"]), "members")
    apart = (F.col("a.block") == F.col("b.block")) & (F.col("a.root") < F.col("b.root"))
    left = member.alias("a").join(member.alias("b"), apart & close)
    left = left.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    left = staged(left.join(tried, ["a", "b"], "left_anti"), "pairs")
    for choose in (one_each, lambda pairs: pairs):
        if left.isEmpty():
            break
        tried = staged(choose(left), "pairs")
        links = links.unionByName(verified(tried, keyed, nodes, words, similarity))
        roots = components(links)
        for x in "ab":
            left = left.join(roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")), x, "left")
        apart = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
        left = staged(left.where(apart).select("a", "b").join(tried, ["a", "b"], "left_anti"), "pairs")

    labelled = rows.select("key", "doc_id", "n", "node").join(roots, "node", "left")
    labelled = labelled.select("key", "doc_id", "n", F.coalesce("root", "node").alias("root"))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    firsts = labelled.where("n > 0").groupBy("root").agg(F.min(own).alias("first"))
    labelled = labelled.join(firsts, "root", "left").withColumn("first", F.when(F.col("n") > 0, F.col("first")).otherwise(own))
    return labelled.select(
        "key",
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns: one of each group."""
    docs = stored(docs)
    dropped = staged(near_duplicates(docs, **settings).where("NOT kept").select(F.col("key").alias("_dropped")), "dropped")
    return with_row_key(docs, "_key").join(small(dropped), F.col("_key") == F.col("_dropped"), "left_anti").select(docs.columns)
