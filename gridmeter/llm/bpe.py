"""Byte-level BPE by relational queries: encode texts to token ids and decode them again.

Every Spark task holds an in-memory DuckDB with the merge table.  A word is a
set of (position, token) rows; a recursive query joins neighbouring rows with
the merge table and contracts the pair of lowest rank, leftmost first, until
no pair is left.  Decoding joins ids with the vocabulary and concatenates the
bytes in position order.  Only new words of a batch enter the query, texts
are put together from known words, and a task keeps a bounded number of words.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.pieces import PieceEncoder

#: Rows of all rounds of a recursive query, at most: some tens of MB.
ROWS_PER_QUERY = 3_000_000
#: Longer words are cut into parts of this length, each of which shares its last letters with the next.
LONG_WORD, SHARED = 100, 40
#: Ids per decoding query.
IDS_PER_QUERY = 500_000

# Each round joins the tokens of unfinished words with their right neighbours
# and the merge table, and contracts one pair a word.  ``best`` packs rank and
# position, so its minimum is the leftmost pair of lowest rank.
ENCODE_SQL = """
WITH RECURSIVE steps(round, word, pos, id) AS (
    SELECT 0, word, pos, id FROM letters
  UNION ALL
    (WITH chosen AS (
        SELECT a.word, min(m.rank::BIGINT * 4294967296 + a.pos) AS best
        FROM steps a JOIN steps b ON b.word = a.word AND b.pos = a.pos + 1
        JOIN merges m ON m.left_id = a.id AND m.right_id = b.id
        GROUP BY a.word
    )
    SELECT round + 1, word, pos - (pos > best % 4294967296)::INTEGER,
        CASE WHEN pos = best % 4294967296 THEN (best // 4294967296)::INTEGER ELSE id END
    FROM steps JOIN chosen USING (word)
    WHERE pos <> best % 4294967296 + 1)
)
SELECT word, list(id ORDER BY pos) AS ids
FROM steps WHERE (word, round) IN (SELECT (word, max(round)) FROM steps GROUP BY word)
GROUP BY word ORDER BY word
"""

# For parts of long words that repeat themselves: pairs that share the lowest rank are contracted in one round
# where that equals doing them one by one (``together``): no pair with the new
# token may rank lower.  In a run of overlapping pairs (a a a) every second
# one counts, from the left.
ENCODE_LONG_SQL = """
WITH RECURSIVE steps(round, word, pos, id) AS (
    SELECT 0, word, pos, id FROM letters
  UNION ALL
    SELECT round + 1, word, pos, CASE WHEN taken THEN rank ELSE id END
    FROM (
        SELECT *, coalesce(lag(taken) OVER (PARTITION BY word ORDER BY pos), false) AS gone
        FROM (
            SELECT *, best AND (CASE WHEN together THEN (n - run_start) % 2 = 0 ELSE n = first_best END) AS taken
            FROM (
                SELECT *, min(n) FILTER (best) OVER (PARTITION BY word) AS first_best,
                    1 + coalesce(max(n) FILTER (NOT best) OVER (PARTITION BY word ORDER BY pos), -1) AS run_start
                FROM (
                    SELECT *, coalesce(rank = min(rank) OVER (PARTITION BY word), false) AS best
                    FROM (
                        SELECT round, word, pos, s.id, row_number() OVER w - 1 AS n, lead(s.id) OVER w AS next_id
                        FROM steps s WINDOW w AS (PARTITION BY word ORDER BY pos)
                    ) p LEFT JOIN merges m ON m.left_id = p.id AND m.right_id = p.next_id
                )
            )
            WHERE first_best IS NOT NULL
        )
    )
    WHERE NOT gone
)
SELECT word, list(id ORDER BY pos) AS ids
FROM steps WHERE (word, round) IN (SELECT (word, max(round)) FROM steps GROUP BY word)
GROUP BY word ORDER BY word
"""

# One thread aggregates the rows in the order of the inner query.
DECODE_SQL = """
SELECT text, string_agg(letters, '') AS letters
FROM (SELECT text, letters FROM ids JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> bytes:
    """The rank file's bytes: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class RelationalBpe:
    """Encoder and decoder over one vocabulary, for use inside a task."""

    def __init__(self, rank_file: bytes):
        self._ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self._byte_ids = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._sizes[list(self._ranks.values())] = [len(t) for t in self._ranks]
        # Without a folder for temporary files, nothing is written to the worker's disk.
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "800MB", "temp_directory": ""})
        pairs = [
            (left, right, rank)
            for token, rank in self._ranks.items()
            for i in range(1, len(token))
            if (left := self._ranks.get(token[:i])) is not None
            and (right := self._ranks.get(token[i:])) is not None
        ]
        merged = pa.table(dict(zip(("left_id", "right_id", "rank"), map(pa.array, zip(*pairs, strict=True)), strict=True)))
        letters = pa.table(
            {"id": list(self._ranks.values()), "letters": [t.decode("latin-1") for t in self._ranks]}
        )
        self._db.execute("CREATE TABLE vocabulary AS SELECT id::INTEGER AS id, letters FROM letters")
        self._db.execute("""
            CREATE TABLE merges AS
            WITH m AS (SELECT left_id::INTEGER AS left_id, right_id::INTEGER AS right_id, rank::INTEGER AS rank FROM merged)
            SELECT *, rank NOT IN (SELECT left_id FROM m WHERE rank < left_id UNION ALL
                                   SELECT right_id FROM m WHERE rank < right_id) AS together
            FROM m""")
        self.encode = PieceEncoder(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        known = {w: self._ranks.get(w) for w in (w.encode() for w in words)}
        known = {w: r if r is None else np.uint32(r).tobytes() for w, r in known.items()}
        new = [w for w, r in known.items() if r is None]
        short = [w for w in new if len(w) <= LONG_WORD]
        known.update(zip(short, self._encode_short(short), strict=True))
        known.update((w, self._encode_long(w)) for w in new if len(w) > LONG_WORD)
        return list(known.values())

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word.  A word has at most as many rounds as letters, which bounds the rows of a query."""
        query = np.cumsum([len(w) ** 2 for w in words]) // ROWS_PER_QUERY
        cuts = [0, *(np.flatnonzero(np.diff(query)) + 1).tolist(), len(words)]
        return [ids for a, b in pairwise(cuts) if a < b for ids in self._contract(words[a:b], ENCODE_SQL)]

    def _encode_long(self, word: bytes) -> bytes:
        """Ids of a word of any length, put together from those of its parts.

        Ids are right if every two neighbours are, that is, if they stay as they
        are when only their own letters are encoded.  Neighbours within a part
        are.  So two parts can be joined at any token that both have at the same
        place.  Parts without one, as in long runs of one letter, are encoded as one.
        """
        starts, tokens = list(range(0, max(1, len(word) - SHARED), LONG_WORD - SHARED)), {}
        while True:
            spans = list(zip(starts, [*(s + SHARED for s in starts[1:]), len(word)], strict=True))
            new = [s for s in spans if s not in tokens]
            short = [s for s in new if s[1] - s[0] <= LONG_WORD]
            found = list(zip(short, self._encode_short([word[a:b] for a, b in short]), strict=True))
            found += [((a, b), self._contract([word[a:b]], ENCODE_LONG_SQL)[0]) for a, b in new if b - a > LONG_WORD]
            for span, ids in found:
                ids = np.frombuffer(ids, "<u4").astype(np.int64)
                # Each token as its place and id in one number.
                tokens[span] = (span[0] + np.cumsum(self._sizes[ids]) - self._sizes[ids] << 32) + ids
            shared = [np.intersect1d(tokens[a], tokens[b]) for a, b in pairwise(spans)]
            if all(map(len, shared)):
                joints = [0, *(s[0] for s in shared), len(word) << 32]
                parts = [tokens[s] for s in spans]
                parts = [t[(t >= a) & (t < b)] for t, (a, b) in zip(parts, pairwise(joints), strict=True)]
                return np.concatenate(parts).astype("<u4").tobytes()
            starts = [0, *(s for s, same in zip(starts[1:], shared, strict=True) if len(same))]

    def _contract(self, words: list[bytes], query: str) -> list[bytes]:
        size = np.array([len(w) for w in words])
        start = np.cumsum(size) - size
        letters = pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), size),
            "pos": (np.arange(size.sum()) - np.repeat(start, size)).astype(np.int32),
            "id": self._byte_ids[np.frombuffer(b"".join(words), np.uint8)],
        })
        self._db.register("letters", letters)
        ids = self._db.sql(query).to_arrow_table()["ids"].combine_chunks()
        flat, ends = ids.flatten().to_numpy().astype("<u4"), np.diff(ids.offsets.to_numpy()).cumsum()
        return [part.tobytes() for part in np.split(flat, ends[:-1])]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes behind each text's ids."""
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) // 4 for t in texts])
        out = [[] for _ in texts]
        for i in range(0, len(ids), IDS_PER_QUERY):
            some = slice(i, i + IDS_PER_QUERY)
            rows = {"text": owner[some], "pos": np.arange(len(ids[some]), dtype=np.int32), "id": ids[some]}
            self._db.register("ids", pa.table(rows))
            for text, letters in self._db.execute(DECODE_SQL).fetchall():
                out[text].append(letters.encode("latin-1"))
        return [b"".join(parts) for parts in out]


@lru_cache(maxsize=1)
def loaded(rank_file: bytes) -> RelationalBpe:
    """One encoder per Python worker, whichever tasks it gets."""
    return RelationalBpe(rank_file)


def encode_decode(
    docs: DataFrame,
    rank_path: str,
    text_col: str = "text",
    ids_col: str | None = "ids",
    digests: bool = False,
) -> DataFrame:
    """Add each text's ids, their count and proof of an exact round trip.

    Adds ``ids_col`` (binary, little-endian unsigned 32-bit; None leaves it
    out), ``n_tokens`` and ``decoded_ok`` (decoding gives the text back).
    With ``digests`` it also adds the SHA-256 of ids and decoded bytes.
    A null text counts as empty: no ids.  Other columns pass through; one
    with the name of an added column is replaced.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    added = {"n_tokens": "bigint", "decoded_ok": "boolean"}
    if ids_col:
        added[ids_col] = "binary"
    if digests:
        added |= {"ids_sha256": "string", "decoded_sha256": "string"}
    kept = [c for c in docs.columns if c not in added or c == text_col]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    schema += "".join(f", `{name}` {kind}" for name, kind in added.items())
    where = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(rank_file.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = part.column(where).to_pylist()
                ids = bpe.encode(texts)
                decoded = bpe.decode(ids)
                new = {
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "decoded_ok": pa.array([d == (t or "").encode() for d, t in zip(decoded, texts, strict=True)]),
                }
                if ids_col:
                    new[ids_col] = pa.array(ids, pa.binary())
                if digests:
                    new["ids_sha256"] = pa.array([hashlib.sha256(x).hexdigest() for x in ids])
                    new["decoded_sha256"] = pa.array([hashlib.sha256(x).hexdigest() for x in decoded])
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], names=[*part.schema.names, *new])

    return docs.mapInArrow(run, schema)
