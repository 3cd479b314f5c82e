"""Passages that occur more than once, removed wherever they occur.

A window of words is a repeated passage if the same words start anywhere
else.  Neighbouring windows mostly share their minimiser, the smallest hash of
the short word runs inside, so they travel together: one packed row of words
to the minimiser's bucket, where all equal windows meet and are counted.
Minimisers that occur once can't belong to a repeated window; a bit table of
fixed size keeps their rows from travelling at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.llm.staging import staged, stored, with_row_key
from gridmeter.llm.words import WordHashes, rolling

#: Words in a minimiser.
MINIMISER_WORDS = 8
#: Bits of the table of repeated minimisers, as a power of two.
TABLE_BITS = 26


def minimiser_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First window and minimiser of each run of windows that share one occurrence of it."""
    inner = min(MINIMISER_WORDS, window)
    short = rolling(hashes, inner)
    span = window - inner + 1
    if len(short) < span:
        return np.zeros(0, int), short[:0]
    place = np.lib.stride_tricks.sliding_window_view(short, span).argmin(axis=1)
    place += np.arange(len(place))
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return start, short[place[start]]


def word_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return with_row_key(stored(docs), "key").select(
        "key", F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )


def repeated_minimisers(rows: DataFrame, window: int) -> np.ndarray:
    """A bit table in which every minimiser that occurs twice or more has its bit set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [minimiser_runs(hashes.of((t.as_py() or "").encode().split()), window)[1] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["m"])

    counted = rows.select("text").mapInArrow(run, "m bigint").groupBy("m").agg(F.count("*").alias("n")).where("n > 1")
    bits = counted.select(F.shiftrightunsigned("m", 64 - TABLE_BITS).alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    found = cells.toArrow()  # at most one row per cell of the table
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def packed_windows(rows: DataFrame, window: int, repeated: np.ndarray) -> DataFrame:
    """Runs of windows whose minimiser is repeated: minimiser, key, start and the words' hashes."""
    sent = rows.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), sent.value
        for batch in batches:
            owner, minimiser, first, words = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                found = hashes.of((text.as_py() or "").encode().split())
                start, least = minimiser_runs(found, window)
                bit = least >> np.uint64(64 - TABLE_BITS)
                end = np.r_[start[1:], len(found) - window + 1] + window - 1
                for j in np.flatnonzero(table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)):
                    owner.append(i)
                    minimiser.append(least[j])
                    first.append(start[j])
                    words.append(found[start[j] : end[j]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(minimiser, np.uint64).view(np.int64)),
                    batch.column(0).take(pa.array(owner, pa.int64())),
                    pa.array(first, pa.int32()),
                    pa.array(words, pa.list_(pa.int64())),
                ],
                names=["minimiser", "key", "start", "words"],
            )

    schema = "minimiser bigint, key struct<file: bigint, row: bigint>, start int, words array<bigint>"
    return rows.select("key", "text").mapInArrow(run, schema)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, kept_text.

    Words are runs without ASCII white space, compared as they are.  Every word
    covered by a window of ``window`` words that also starts anywhere else, in
    the same document or another, is removed; windows are judged on the whole
    input.  ``kept_text`` joins the other words by one space.  A null text has
    no words.
    """
    rows = word_rows(docs, id_col, text_col)
    packed = packed_windows(rows, window, repeated_minimisers(rows, window)).repartition("minimiser")
    each = F.expr(f"transform(sequence(1, size(words) - {window - 1}), i -> xxhash64(slice(words, i, {window})))")
    windows = packed.select("minimiser", "key", "start", F.posexplode(each).alias("offset", "window"))
    count = F.count("*").over(Window.partitionBy("minimiser", "window"))
    repeated = windows.withColumn("n", count).where("n > 1").select("key", (F.col("start") + F.col("offset")).alias("start"))
    starts = repeated.groupBy("key").agg(F.collect_list("start").alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, int)
                if found.is_valid:
                    at = found.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                covered = np.cumsum(change[:-1]) > 0
                size.append(len(words))
                removed.append(int(covered.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~covered)] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    joined = rows.join(staged(starts, "starts"), "key", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
