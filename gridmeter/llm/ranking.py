"""Ranked lexical search in treaps over the term-document grid.

Documents are indexed in blocks.  A block's grid has a row for each term,
frequent ones first, and a column for each document; a cell holds the term's
impact on the document.  A quadtree stores the grid without its empty parts:
four bits for each node, in breadth-first order, say which quarters hold
anything, and the largest impact inside stands beside them.

A search descends one path for each of its terms, all at once, over ranges of
documents.  The terms' largest impacts in a range bound every score there, so
the most promising ranges are opened first and most are never opened at all.
What is found is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.llm.staging import small, staged
from gridmeter.llm.words import WordHashes

#: ASCII letters and digits and everything beyond ASCII make up terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A block is closed when it holds so many impacts.
BLOCK_CELLS = 1_000_000
#: Blocks in one file of the stored index, each of some 10 MB.
BLOCKS_PER_FILE = 2
#: Terms of the queries that go to every executor at once, 16 bytes each.
TERMS_AT_ONCE = 1_000_000
#: Ranges opened in one step.
WAVE = 256

QUARTERS = np.array([0, 1, 1, 2, 1, 2, 2, 3, 1, 2, 2, 3, 2, 3, 3, 4], np.uint8)


class Corpus(NamedTuple):
    """How many documents have a term, and how many terms they have."""

    documents: int
    terms: int

    def impacts(self, counts: np.ndarray, length: int) -> np.ndarray:
        """Impact of terms that occur ``counts`` times in a document of ``length`` terms, below a million."""
        norm = 50 + 50 * length * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _spread(x: np.ndarray) -> np.ndarray:
    """Each number's bits with a zero before every one."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def grid_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Depth, quarters and maxima of the treap of the cells at ``rows`` and ``columns``, each given once."""
    code = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(code)
    code = code[order]
    depth = max(1, int(max(rows.max(), columns.max())).bit_length())
    quarters, maxima = [], [values[order].astype(np.uint32)]
    for _ in range(depth):
        quarter = np.uint8(1) << (code & np.uint64(3)).astype(np.uint8)
        code >>= np.uint64(2)
        start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
        quarters.append(np.bitwise_or.reduceat(quarter, start))
        maxima.append(np.maximum.reduceat(maxima[-1], start))
        code = code[start]
    return depth, np.concatenate(quarters[::-1]), np.concatenate(maxima[::-1])


class Treap:
    """A compressed quadtree over a grid, with the largest value below each node."""

    def __init__(self, depth: int, quarters: np.ndarray, maxima: np.ndarray):
        # One more node at the end stands for all empty ones.
        self._depth, self._quarters, self._maxima = depth, np.append(quarters, np.uint8(0)), np.append(maxima, np.uint32(0))
        self._first = np.cumsum(np.append(np.uint8(1), QUARTERS[quarters]), dtype=np.uint32)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the largest weighted sums over ``rows`` above 0, and the sums.

        Of equal sums the first columns count.
        """
        best, at = np.zeros(0, np.int64), np.zeros(0, np.int64)
        nodes, depth = np.zeros((1, len(rows)), np.int64), np.array([self._depth])
        column, bound = np.zeros(1, np.int64), self._maxima[nodes] @ weights
        while len(bound):
            if len(bound) > WAVE:
                opened = np.zeros(len(bound), bool)
                opened[np.argpartition(-bound, WAVE)[:WAVE]] = True
            else:
                opened = np.ones(len(bound), bool)
            above, level = nodes[opened], depth[opened] - 1
            held, first = self._quarters[above], self._first[above].astype(np.int64)
            below = []
            for side in (0, 1):
                quarter = (rows >> level[:, None] & 1) * 2 + side
                child = np.where(held >> quarter & 1, first + QUARTERS[held & ((1 << quarter) - 1)], -1)
                below.append((child, level, column[opened] + (side << level), self._maxima[child] @ weights))
            kept = ~opened
            nodes, depth, column, bound = (
                np.concatenate(x) for x in zip((nodes[kept], depth[kept], column[kept], bound[kept]), *below, strict=True)
            )
            done = (depth == 0) & (bound > 0)
            if done.any():
                best, at = np.r_[best, bound[done]], np.r_[at, column[done]]
                order = np.lexsort((at, -best))[:k]
                best, at = best[order], at[order]
            open_ = (depth > 0) & (bound > 0)
            if len(best) == k:
                open_ &= (bound > best[-1]) | ((bound == best[-1]) & (column < at[-1]))
            nodes, depth, column, bound = nodes[open_], depth[open_], column[open_], bound[open_]
        return at, best


def corpus_size(docs: DataFrame, text_col: str = "text") -> Corpus:
    """Counts over all documents of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(terms_of(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_pylist([{"documents": np.count_nonzero(lengths), "terms": sum(lengths)}])

    counted = docs.select(text_col).mapInArrow(run, "documents bigint, terms bigint")
    return Corpus(*counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in Corpus._fields)).first())


def index_documents(docs: DataFrame, corpus: Corpus, id_col: str, text_col: str, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """One row per block: its documents' ids, its terms as hashes, how many documents hold each, and its treap."""

    def block(ids: list[pa.Array], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = pa.concat_arrays(ids)
        order = pc.array_sort_indices(ids)
        place = np.empty(len(ids), np.int64)
        place[order.to_numpy()] = np.arange(len(ids))
        column = np.repeat(place, [len(terms) for terms, _ in found])
        terms, first, row, held = np.unique(
            np.concatenate([t for t, _ in found]), return_index=True, return_inverse=True, return_counts=True
        )
        # Equally frequent terms stand in the order of their documents, which keeps rare ones close together.
        frequent = np.lexsort((column[first], -held))
        rank = np.empty(len(terms), np.int64)
        rank[frequent] = np.arange(len(terms))
        depth, quarters, maxima = grid_treap(rank[row], column, np.concatenate([v for _, v in found]))
        values = (ids.take(order), terms[frequent].view(np.int64), held[frequent])
        return pa.RecordBatch.from_arrays(
            [
                *(pa.array([v], pa.list_(t)) for v, t in zip(values, (ids.type, pa.int64(), pa.int64()), strict=True)),
                pa.array([depth], pa.int32()),
                pa.array([quarters.tobytes()], pa.binary()),
                pa.array([maxima.astype("<u4").tobytes()], pa.binary()),
            ],
            names=["ids", "terms", "held", "depth", "quarters", "maxima"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, found, cells = WordHashes(), [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                words = hashes.of(terms_of(text.as_py()))
                if len(words):
                    terms, counts = np.unique(words, return_counts=True)
                    ids.append(batch.column(0).slice(i, 1))
                    found.append((terms, corpus.impacts(counts, len(words))))
                    cells += len(terms)
                if cells >= block_cells:
                    yield block(ids, found)
                    ids, found, cells = [], [], 0
        if found:
            yield block(ids, found)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"ids array<{kind}>, terms array<bigint>, held array<bigint>, depth int, quarters binary, maxima binary"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def weighted_terms(items: DataFrame, index: DataFrame, documents: int, item_id: str, text_col: str) -> DataFrame:
    """Per item the distinct terms that some document holds, as hashes, with their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(hashes.of(terms_of(t.as_py()))).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["item", "terms"])

    kind = items.schema[item_id].dataType.simpleString()
    held = items.select(item_id, text_col).mapInArrow(run, f"item {kind}, terms array<bigint>")
    held = staged(held.select("item", F.explode("terms").alias("term")).distinct(), "item-terms")
    wanted = small(staged(held.select("term").distinct(), "wanted-terms"))
    counts = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).select("t.terms", "t.held")
    counts = counts.join(wanted, F.col("terms") == F.col("term"), "left_semi").groupBy(F.col("terms").alias("term"))
    counts = counts.agg(F.sum("held").alias("held"))
    weight = F.floor(1000 * F.ln((2.0 * documents + 2) / (2 * F.col("held") + 1))).alias("weight")
    each = held.join(counts, "term").select("item", "term", weight).groupBy("item")
    return each.agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))


def found_in(index: DataFrame, queries: pa.Table, item_type: str, k: int) -> DataFrame:
    """The ``k`` best documents of each block for each query: item, doc, score."""
    sent = index.sparkSession.sparkContext.broadcast(queries.combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value["item"].combine_chunks()
        queries = [
            (np.array(t, np.int64), np.array(w, np.int64))
            for t, w in zip(sent.value["terms"].to_pylist(), sent.value["weights"].to_pylist(), strict=True)
        ]
        for batch in batches:
            for i in range(len(batch)):
                ids, terms, _, depth, quarters, maxima = (c[i] for c in batch.columns)
                tree = Treap(
                    depth.as_py(), np.frombuffer(quarters.as_buffer(), np.uint8), np.frombuffer(maxima.as_buffer(), "<u4")
                )
                terms = terms.values.to_numpy()
                order = np.argsort(terms)
                for number, (asked, weights) in enumerate(queries):
                    place = np.searchsorted(terms, asked, sorter=order)
                    row = order[np.minimum(place, len(terms) - 1)]
                    here = terms[row] == asked
                    columns, scores = tree.best_columns(row[here], weights[here], k)
                    yield pa.RecordBatch.from_arrays(
                        [
                            items.take(pa.array(np.full(len(columns), number))),
                            ids.values.take(pa.array(columns)),
                            pa.array(scores),
                        ],
                        names=["item", "doc", "score"],
                    )

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"item {item_type}, doc {kind}, score bigint")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    Every document is searched.  A term counts once in an item; rows of
    ``items`` with the same id are one item.  Equal scores go by ascending id,
    null last; repeated documents each have a rank.  Texts without terms are
    never found, and items that share no term with any document have no rows.
    """
    corpus = corpus_size(docs, text_col)
    index = staged(index_documents(docs, corpus, id_col, text_col, block_cells), "treaps", BLOCKS_PER_FILE)
    queries = weighted_terms(items, index, corpus.documents, item_id, item_text)
    queries = staged(queries.withColumn("draw", F.pmod(F.xxhash64("item"), F.lit(1 << 20))), "queries")
    parts = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 1) // TERMS_AT_ONCE)
    kind = items.schema[item_id].dataType.simpleString()
    found = None
    for part in range(parts):
        asked = queries.where(F.col("draw") % parts == part).drop("draw").toArrow()
        some = found_in(index, asked, kind, k)
        found = some if found is None else found.unionByName(some)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
