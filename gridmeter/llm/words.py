"""Words and shingles of texts as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

WORDS_KEPT = 300_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, for results that are larger than their texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


class WordHashes(dict):
    """Hashes of words given as bytes; recent words are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` words, in order; none if there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mixed(total)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """The distinct ``k``-word shingles, sorted; fewer words count as one, no words as none."""
    if not len(hashes):
        return hashes
    return np.unique(rolling(hashes, min(k, len(hashes))) + np.uint64(max(0, k - len(hashes))))
