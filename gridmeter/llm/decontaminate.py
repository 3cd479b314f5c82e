"""Passages of benchmark items in documents, also with some words changed, added or left out.

A random walk embeds a run of words so that edit distance becomes Hamming
distance: each step notes the word it stands on, and a random bit of that word
and step says whether to go on to the next.  Two walks that an edit has set
apart soon meet again.  So the walks from an item's first word and from the
first word of its passage note the same word at many steps, and several keys,
each made of a few random steps, find nearly every such pair.  Exact edit
distance then decides.

The walk from each word of a document is as long as the items looked for.
Places among too many words that no item of that length has are passed over
first: each such word is an edit, so no passage can begin there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.words import WordHashes

#: One edit is allowed for this many words of an item.
WORDS_PER_EDIT = 5
#: Random walks from each place, keys taken from each walk, and steps that make a key.
WALKS, KEYS, STEPS_PER_KEY = 8, 8, 3
#: Items of one group differ in length by at most this factor.
GROUP_GROWTH = 1.25
#: Bytes of item texts that are sent to the executors at a time; more take several passes.
ITEM_BYTES = 8 << 20
TEXTS_AT_ONCE = 1000
PLACES_AT_ONCE = 100_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def last_row(item: np.ndarray, text: np.ndarray, anywhere: bool) -> np.ndarray:
    """Edits between ``item`` and the text up to each place, from its beginning or from ``anywhere`` before."""
    steps = np.arange(len(text) + 1)
    row = np.zeros_like(steps) if anywhere else steps
    for i, word in enumerate(item):
        changed = np.r_[i + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word))]
        row = np.minimum.accumulate(changed - steps) + steps
    return row


def best_passage(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Edits and first word of the passage of ``text`` nearest to ``item``; None if over ``most``."""
    ordered = np.sort(text)
    shared = ordered[np.minimum(np.searchsorted(ordered, item), len(text) - 1)] == item
    if shared.sum() < len(item) - most:
        return None
    row = last_row(item, text, anywhere=True)
    edits, end = int(row.min()), int(row.argmin())
    if edits > most:
        return None
    back = last_row(item[::-1], text[max(0, end - len(item) - most) : end][::-1], anywhere=False)
    return edits, end - int(back.argmin())


def joined(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """All words in one row, ``end`` before and after every text, and where each text begins."""
    gap = np.array([end], np.uint64)
    row = np.concatenate([gap, *[part for text in texts for part in (text, gap)]])
    return row, 1 + np.cumsum([0, *[len(text) + 1 for text in texts]])


class SampledWalks:
    """Keys of the embedded words after a place, for items of ``size`` words or a few more."""

    def __init__(self, size: int):
        draw = np.random.default_rng(size)
        # A walk goes on at every other step, so this many steps stay within the item.
        self.steps = max(1, size * 3 // 2)
        self.bits = draw.integers(0, 1 << 63, (WALKS, self.steps), np.uint64) * np.uint64(2) + np.uint64(1)
        order = draw.random((WALKS, KEYS, self.steps)).argsort(-1)
        self.sampled = order < STEPS_PER_KEY

    def keys(self, words: np.ndarray, places: np.ndarray) -> Iterator[np.ndarray]:
        """For each walk, one row per key with its value at every place."""
        words = np.concatenate([words, np.full(self.steps, words[-1])])
        for walk in range(WALKS):
            at = places.copy()
            keys = np.repeat(np.arange(walk * KEYS, (walk + 1) * KEYS, dtype=np.uint64)[:, None], len(at), 1)
            for step in range(self.steps):
                word = words[at]
                for key in np.flatnonzero(self.sampled[walk, :, step]):
                    keys[key] *= np.uint64(0x9E3779B97F4A7C15)
                    keys[key] += word
                at += (word * self.bits[walk, step] >> np.uint64(63)).view(np.int64)
            yield keys


class ItemGroup:
    """Items of similar length by the keys of their walks."""

    def __init__(self, words: np.ndarray, first: np.ndarray, sizes: np.ndarray, items: np.ndarray, known: np.ndarray):
        shortest, self.most = int(sizes[items].min()), int(sizes[items].max()) // WORDS_PER_EDIT
        #: Any passage has at least this many words.
        self.width = shortest - shortest // WORDS_PER_EDIT
        #: For each of the ``known`` words, and for any other, whether no item here has it.
        self.strange = np.ones(len(known) + 1, bool)
        self.strange[np.searchsorted(known, np.concatenate([words[first[i] : first[i] + sizes[i]] for i in items]))] = False
        self.walks = SampledWalks(shortest)
        keys = np.concatenate([k.ravel() for k in self.walks.keys(words, first[items])])
        order = keys.argsort(kind="stable")
        self.keys, self.items = keys[order], np.tile(items, WALKS * KEYS)[order]
        self.shift = np.uint64(64 - max(16, len(keys).bit_length() + 3))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[keys >> self.shift] = True

    def candidates(self, words: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and items that share a key; ``numbers`` are the words' places among the known."""
        before = np.r_[0, np.cumsum(self.strange[numbers])]
        places = np.flatnonzero(before[self.width :] - before[: -self.width] <= self.most)
        for i in range(0, len(places), PLACES_AT_ONCE):
            some = places[i : i + PLACES_AT_ONCE]
            for keys in self.walks.keys(words, some):
                key, at = np.nonzero(self.seen[keys >> self.shift])
                found = keys[key, at]
                left = np.searchsorted(self.keys, found)
                count = np.searchsorted(self.keys, found, "right") - left
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield np.repeat(some[at], count), self.items[np.repeat(left, count) + nth]


class ItemIndex:
    """Items, given as names and word hashes, in groups of similar length.  Items without words are in none."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]):
        items = [(name, words) for name, words in items if len(words)]
        self.names = [name for name, _ in items]
        self.words, self.first = joined([words for _, words in items], 0)
        self.sizes = np.diff(self.first) - 1
        self.known = np.unique(self.words)
        group = (np.log(self.sizes) / np.log(GROUP_GROWTH)).astype(int)
        self.groups = [
            ItemGroup(self.words, self.first, self.sizes, np.flatnonzero(group == g), self.known) for g in np.unique(group)
        ]

    def found(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int | None, int, int]]:
        """Text number, item, first word and edits of each item found, at its best place."""
        words, first = joined(texts, 1)
        numbers = np.searchsorted(self.known, words)
        numbers[self.known[np.minimum(numbers, len(self.known) - 1)] != words] = len(self.known)
        pairs = [np.stack(found) for group in self.groups for found in group.candidates(words, numbers)]
        if not pairs:
            return
        place, item = np.unique(np.concatenate(pairs, 1), axis=1)
        text = np.searchsorted(first, place, "right") - 1
        inside = (text >= 0) & (text < len(texts))
        order = np.lexsort((place[inside], item[inside], text[inside]))
        place, item, text = (x[inside][order] for x in (place, item, text))
        most = self.sizes[item] // WORDS_PER_EDIT
        # Places at most the allowed edits apart belong to the same passage.
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(place) > most[1:])
        begins, ends = np.flatnonzero(np.r_[True, apart]), np.flatnonzero(np.r_[apart, True])
        if not len(place):
            return
        low = np.maximum(place[begins] - most[begins], first[text[begins]])
        high = np.minimum(place[ends] + self.sizes[item[ends]] + most[ends], first[text[ends] + 1] - 1)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, k, a, b in zip(*[x.tolist() for x in (text[begins], item[begins], most[begins], low, high)], strict=True):
            if best.get((t, i), (1, 0))[0] == 0:
                continue
            passage = best_passage(self.words[self.first[i] : self.first[i + 1] - 1], words[a:b], k)
            if passage:
                found = (passage[0], int(a + passage[1] - first[t]))
                best[t, i] = min(best.get((t, i), found), found)
        for (t, i), (edits, start) in sorted(best.items()):
            yield t, self.names[i], start, edits


def item_indexes(items: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """Indexes over all different items, each of bounded size."""
    rows = items.select(F.col(id_col).cast("bigint").alias("item"), F.col(text_col).alias("text"))
    rows = rows.where(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    hashes = WordHashes()
    for part in range(parts):
        some = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toLocalIterator()
        yield ItemIndex([(r.item, hashes.of(words_of(r.text))) for r in some])


def item_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, start_word, edits.

    Words are runs without ASCII white space, A-Z lower-cased.  One edit is
    allowed for every ``WORDS_PER_EDIT`` words, so shorter items must occur as
    they are.  Null texts and texts without words hold nothing and are found
    nowhere.  Items that share an id, or have none, are looked for one by one;
    equal rows count once.  Of several places, the one with the fewest edits counts.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def search(index: ItemIndex) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(i, TEXTS_AT_ONCE)
                    texts = [hashes.of(words_of(t.as_py())) for t in part.column(1)]
                    found = [(part.column(0)[t].as_py(), *rest) for t, *rest in sent.value.found(texts)]
                    columns = list(zip(*found, strict=True)) or [()] * 4
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=["doc_id", "item_id", "start_word", "edits"],
                    )

        return rows.mapInArrow(run, "doc_id bigint, item_id bigint, start_word bigint, edits int")

    found = [search(index) for index in item_indexes(items, item_col, "text")]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` without a passage of an item, as ``item_passages`` finds them, with their columns."""
    where, schema = docs.columns.index(text_col), docs.schema
    for index in item_indexes(items, item_col, "text"):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(i, TEXTS_AT_ONCE)
                    texts = [hashes.of(words_of(t.as_py())) for t in part.column(where)]
                    clean = np.ones(len(texts), bool)
                    clean[[text for text, *_ in sent.value.found(texts)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs
