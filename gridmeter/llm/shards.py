"""Groups of equal texts packed whole into as few or as equal shards as possible.

Best-fit decreasing: groups, largest first, go into the bin that they leave
the least room in; a search tree of the bins' remaining room finds it.  The
packing runs twice.  Tasks pack the groups into small bins, parcels, a
fraction of a shard each, so their number depends on the shards and tasks, not
on the documents.  Then the parcels are packed into the shards in one go.

No step holds the documents of a group, of a shard or of the corpus together:
groups are counted in pieces, and a document's place in its shard is the sum of
the places of its parcel, its group, its piece and itself.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.llm.staging import free_name, staged

#: Parcels that fill a shard.
PARCELS = 64
#: Pieces that the rows of one group are counted in.
PIECES = 256


class RoomTree:
    """Open bins by their remaining room: a search tree kept balanced by random priorities."""

    def __init__(self) -> None:
        self._root: list | None = None  # [(room, bin), priority, smaller, larger]
        self._draw = random.Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        """The nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _joined(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._joined(low[3], high)
            return low
        high[2] = self._joined(low, high[2])
        return high

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        self._root = self._joined(self._joined(low, [(room, number), self._draw.random(), None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that ``size`` fits in."""
        low, high = self._split(self._root, (size,))
        if high is None:
            self._root = low
            return None
        node, above = high, None
        while node[2] is not None:
            node, above = node[2], node
        if above is None:
            high = node[3]
        else:
            above[2] = node[3]
        self._root = self._joined(low, high)
        return node[0]


class BestFit:
    """Bins of one capacity, filled with sizes as they come."""

    def __init__(self, capacity: int):
        self.capacity, self.bins, self._open = capacity, 0, RoomTree()

    def place(self, size: int) -> int:
        """The number of the bin that ``size`` goes into; beyond the capacity it has one for itself."""
        found = self._open.take(size) if size <= self.capacity else None
        room, number = found or (max(self.capacity, size), self.bins)
        self.bins += found is None
        if room > size:
            self._open.add(room - size, number)
        return number


def equal_bins(sizes: list[int], bins: int) -> list[int]:
    """Pack falling ``sizes`` at the least capacity that needs no more than ``bins`` bins.

    A size above the average of what is left has a bin for itself.
    """
    left, alone = sum(sizes), 0
    while alone < min(bins - 1, len(sizes)) and sizes[alone] * (bins - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], bins - alone
    # Twice the average always suffices, as no two bins then fit into one.
    low, high = -(-left // bins), 2 * left // bins + 1
    while low < high:
        trial = BestFit((low + high) // 2)
        for size in rest:
            trial.place(size)
        if trial.bins <= bins:
            high = trial.capacity
        else:
            low = trial.capacity + 1
    packed = BestFit(high)
    return [*range(alone), *(alone + packed.place(size) for size in rest)]


def parcelled(groups: DataFrame, capacity: int) -> DataFrame:
    """Pack groups (text_key, bytes, n) into parcels: adds ``parcel`` and ``before``, the rows before the group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled, packed = TaskContext.get().partitionId() << 32, {}, BestFit(capacity)
        for batch in batches:
            parcel, before = [], []
            for size, n in zip(batch["bytes"].to_pylist(), batch["n"].to_pylist(), strict=True):
                number = packed.place(size)
                parcel.append(first + number)
                before.append(filled.get(number, 0))
                filled[number] = before[-1] + n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(parcel, pa.int64()), pa.array(before, pa.int64())],
                names=[*batch.schema.names, "parcel", "before"],
            )

    ordered = groups.repartition("text_key").sortWithinPartitions(F.desc("bytes"), "text_key")
    return ordered.mapInArrow(run, "text_key binary, bytes bigint, n bigint, parcel bigint, before bigint")


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    row_bytes: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the columns size, shard and slot; input columns of these names are replaced.

    A row's size is its text's UTF-8 bytes plus ``row_bytes``.  Rows with equal
    texts share a shard; a null text counts as empty.  Give the number of
    ``shards`` to fill them nearly equally, or the ``capacity`` in bytes to
    fill as few as best-fit decreasing needs.  A group that is larger than the
    average shard or the capacity has a shard for itself.  Slots count a shard's
    rows from 0 without gaps; repeated rows have one each.  No rows give none.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    key, piece, start = (free_name(docs, n) for n in ("text_key", "piece", "start"))
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.withColumns(
        {
            key: F.unhex(F.md5(text.cast("binary"))),
            piece: F.pmod(F.xxhash64(id_col), F.lit(PIECES)).cast("int"),
            "size": (F.octet_length(text) + row_bytes).cast("bigint"),
        }
    )
    pieces = keyed.groupBy(F.col(key).alias("text_key"), F.col(piece).alias("piece"))
    pieces = staged(pieces.agg(F.first("size").alias("size"), F.count("*").alias("n")), "pieces")
    total = pieces.agg(F.sum(F.col("size") * F.col("n"))).first()[0] or 0
    parcel_bytes = max(1, (capacity or -(-total // shards)) // PARCELS)
    groups = pieces.groupBy("text_key").agg(F.sum(F.col("size") * F.col("n")).alias("bytes"), F.sum("n").alias("n"))
    placed = staged(parcelled(groups, parcel_bytes), "parcels")

    # At most two parcels for each share of a shard and one for each task.
    parcels = placed.groupBy("parcel").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    parcels = sorted(parcels.collect(), key=lambda p: (-p["bytes"], p["parcel"]))
    sizes = [p["bytes"] for p in parcels]
    chosen = equal_bins(sizes, shards) if shards else list(map(BestFit(capacity).place, sizes))
    filled, rows = {}, []
    for parcel, shard in zip(parcels, chosen, strict=True):
        rows.append((parcel["parcel"], shard, filled.get(shard, 0)))
        filled[shard] = rows[-1][2] + parcel["n"]
    places = docs.sparkSession.createDataFrame(rows, "parcel bigint, shard int, first bigint")

    earlier = Window.partitionBy("text_key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(placed.select("text_key", "parcel", "before"), "text_key")
        .join(F.broadcast(places), "parcel")
        .select(
            F.col("text_key").alias(key),
            F.col("piece").alias(piece),
            "shard",
            (F.col("first") + F.col("before") + F.col("earlier")).alias(start),
        )
    )
    number = F.row_number().over(Window.partitionBy(key, piece).orderBy(id_col))
    found = keyed.drop("shard").join(starts, [key, piece]).withColumn("slot", F.col(start) + number - 1)
    return found.select(*[c for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot")
