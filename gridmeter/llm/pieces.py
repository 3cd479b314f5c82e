"""Token ids of whole texts from the ids of their pieces.

Byte-level BPE never merges across the pieces its split pattern cuts, so a
text's ids are those of its pieces in order.  A space before a visible
character always begins a piece, so texts are first cut there with a plain
pattern; only parts not seen lately are cut into pieces, and only pieces not
seen lately are encoded.  The ids are those of the whole text, several times
faster.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

import regex

PART = re.compile(r"(?= \S)")
#: The split pattern of the byte-level vocabularies, with white space as Unicode defines it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"""
)
#: Longer keys are computed each time instead of being remembered.
LONG = 100


class Remembered:
    """Results of ``compute`` for the latest keys, at most about twice ``limit`` of them."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], limit: int = 250_000):
        self._compute, self._limit = compute, limit
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def knowing(self, keys: set[str]) -> Mapping[str, bytes]:
        """A mapping that holds all of ``keys``, valid until the next call."""
        if len(self._young) > self._limit:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        unknown = []
        for k in keys - young.keys():
            if k in old:
                young[k] = old[k]
            else:
                unknown.append(k)
        if unknown:
            found = dict(zip(unknown, self._compute(unknown), strict=True))
            if max(map(len, unknown)) > LONG:
                young.update((k, v) for k, v in found.items() if len(k) <= LONG)
                return {k: found[k] if k in found else young[k] for k in keys}
            young.update(found)
        return young


class PieceEncoder:
    """Encodes texts to ids as bytes, given a function that encodes a list of distinct pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._find = regex.compile(SPLIT_PATTERN).findall
        self._pieces = Remembered(encode)
        self._parts = Remembered(self._join_pieces)

    def _join_pieces(self, parts: list[str]) -> list[bytes]:
        cut = [self._find(p) for p in parts]
        get = self._pieces.knowing(set().union(*cut)).__getitem__
        return [b"".join(map(get, c)) for c in cut]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        cut = [PART.split(t) if t else [] for t in texts]
        get = self._parts.knowing(set().union(*cut)).__getitem__
        return [b"".join(map(get, c)) for c in cut]
