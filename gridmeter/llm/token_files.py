"""Token files: ids of all documents in order, in one to four bytes each.

A file is a Parquet table of blocks.  A block holds consecutive documents and
can be read alone: ``ranks`` lists its distinct ids by falling frequency, and
each token is stored as its index there, so that frequent tokens take one
byte.  The bytes lie together in ``data``; their counts lie apart, two bits a
token, in ``control``.  A reader looks all four lengths of a control byte up
at once.

Block sizes are bounded, whatever the documents' number; a single document
never spans two blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmeter.llm.pieces import PieceEncoder

BLOCK_TOKENS = 1 << 20
TEXTS_AT_ONCE = 1000
#: For each control byte, the lengths of its four tokens.
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3) + 1
BLOCK_SCHEMA = (
    "shard int, block int, doc_ids array<bigint>, n_tokens array<bigint>, ranks binary, control binary, data binary"
)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranks``, ``control`` and ``data`` of an array of ids."""
    distinct, index, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    values = rank[index]
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[: len(values)] = size - 1
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranks: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(size, dtype=np.int64) - size
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = padded[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        values[longer] |= padded[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranks, "<u4")[values]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for i in range(0, len(pieces), TEXTS_AT_ONCE):
            for e in tokenizer.encode_batch_fast(pieces[i : i + TEXTS_AT_ONCE], add_special_tokens=False):
                yield np.array(e.ids, "<u4").tobytes()

    return PieceEncoder(encode)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each document and write them in ascending id order.

    Null ids come first; rows that repeat an id lie together, each with its own
    tokens.  A null or empty text is just ``end_id``.  Only the two named
    columns are read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int | None] = []

        def packed() -> pa.RecordBatch:
            row = [shard, block, names, [len(x) // 4 for x in ids], *pack(np.frombuffer(b"".join(ids), "<u4"))]
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3)
            cells = [pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(cells, names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        held = 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = encode(part.column(1).to_pylist())
                for name, text in zip(part.column(0).to_pylist(), texts, strict=True):
                    names.append(name)
                    ids.append(text + end)
                    held += len(text) // 4 + 1
                    if held >= BLOCK_TOKENS:
                        yield packed()
                        ids, names, held, block = [], [], 0, block + 1
        if names:
            yield packed()

    ordered = docs.select(F.col(id_col).cast("bigint"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it.  An empty folder of files gives no rows.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    held = blocks.select("shard", "block", F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)").alias("n"))
    shards = held.groupBy("shard").agg(F.sum("n").alias("n"))
    # One row per written file part: the only window over everything.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("block_start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["n_tokens"], np.int64)
                ids = unpack(row["ranks"], row["control"], row["data"], int(n.sum()))
                ends = np.cumsum(n)
                crc = [zlib.crc32(x.astype("<u4").tobytes()) for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(n), pa.int32()),
                    "block": pa.array([row["block"]] * len(n), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "offset": ends - n,
                    "n_tokens": n,
                    "ids_crc32": pa.array(crc, pa.int64()),
                })

    schema = "shard int, block int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
    rows = blocks.mapInArrow(run, schema)
    return rows.join(starts, ["shard", "block"]).join(shards, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
