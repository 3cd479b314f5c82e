"""Documents scored by masked pseudo-likelihood.

A small network reads the two words before and the two words after a position
and predicts the word between them.  A document's score is the sum of the
log-probabilities of all its words, each masked in turn.

Every word is counted exactly, in a table that grows with the corpus.  The
network knows the most frequent words one by one and predicts them in two steps,
both from the neighbours: a class of words of similar frequency, then the word
among its members.  The other words share one place in the network; which of
them it is has the probability of its own count, joined from the table.

Every position of the corpus is masked once in training.  In each round every
task trains a copy on its share of them, and Spark averages the copies, weighted
by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.staging import staged, with_row_key
from gridmeter.llm.words import WordHashes

#: Words that the network knows one by one.
KNOWN = 50_000
CLASSES = 128
WIDTH = 16
AROUND = np.array([-2, -1, 1, 2])
#: Round r masks the positions r, r + ROUNDS, ... of each text.
ROUNDS = 4
RATE = 0.1
#: Positions per step of gradient descent: few at first, more as training goes on.
FIRST_STEP, LAST_STEP = 128, 8192
TEXTS_AT_ONCE = 500
POSITIONS_AT_ONCE = 1 << 15


class Vocabulary(NamedTuple):
    """Known words by hash, the place of each by frequency and, last, that of all others; classes of places."""

    hashes: np.ndarray
    place: np.ndarray
    group: np.ndarray
    first: np.ndarray

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, and which words are not known."""
        at = np.searchsorted(self.hashes, words)
        other = np.append(self.hashes, np.uint64(0))[at] != words
        other |= at == len(self.hashes)
        return self.place[np.where(other, len(self.hashes), at)], other


class Weights(NamedTuple):
    """Matrices of the network; the last column of all but ``inputs`` is the bias."""

    inputs: np.ndarray
    mixing: np.ndarray
    classes: np.ndarray
    members: np.ndarray


def with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(1, keepdims=True))
    return logits


def by_class(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each class that occurs, with its rows."""
    order = np.argsort(groups, kind="stable")
    found, start = np.unique(groups[order], return_index=True)
    return zip(found.tolist(), np.split(order, start[1:]), strict=True)


def masked(texts: list[bytes], none: int, start: int = 0, every: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours and word of every so many positions of each text of places; ``none`` stands for no neighbour."""
    gap = np.full(2, none, np.int32)
    parts, where, at = [gap], [np.zeros(0, int)], 2
    for text in texts:
        ids = np.frombuffer(text, "<i4")
        parts += [ids, gap]
        where.append(np.arange(at + start, at + len(ids), every))
        at += len(ids) + 2
    row, positions = np.concatenate(parts), np.concatenate(where)
    return row[positions[:, None] + AROUND], row[positions]


def log_probabilities(weights: Weights, words: Vocabulary, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each target word between its neighbours."""
    read = with_one(weights.inputs[context].reshape(len(context), -1))
    hidden, groups = with_one(np.tanh(read @ weights.mixing.T)), words.group[target]
    found = log_softmax(hidden @ weights.classes.T)[np.arange(len(target)), groups]
    for group, rows in by_class(groups):
        low, high = words.first[group], words.first[group + 1]
        found[rows] += log_softmax(hidden[rows] @ weights.members[low:high].T)[np.arange(len(rows)), target[rows] - low]
    return found


def descend(weight: np.ndarray, past: np.ndarray, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
    """Move rows of ``weight`` down the gradient, less the more they have moved before."""
    past[rows] += (gradient**2).mean(1, keepdims=True)
    weight[rows] -= RATE * gradient / np.sqrt(past[rows])


def train_step(weights: Weights, past: Weights, words: Vocabulary, context: np.ndarray, target: np.ndarray) -> None:
    """One step of gradient descent, in place."""
    read = with_one(weights.inputs[context].reshape(len(context), -1))
    hidden, groups = with_one(np.tanh(read @ weights.mixing.T)), words.group[target]
    error = np.exp(log_softmax(hidden @ weights.classes.T))
    error[np.arange(len(target)), groups] -= 1
    back = error @ weights.classes
    descend(weights.classes, past.classes, error.T @ hidden)
    for group, rows in by_class(groups):
        own, some = slice(words.first[group], words.first[group + 1]), hidden[rows]
        error = np.exp(log_softmax(some @ weights.members[own].T))
        error[np.arange(len(rows)), target[rows] - own.start] -= 1
        back[rows] += error @ weights.members[own]
        descend(weights.members, past.members, error.T @ some, own)
    back = (back * (1 - hidden**2))[:, :-1]
    below = (back @ weights.mixing)[:, :-1].reshape(-1, WIDTH)
    descend(weights.mixing, past.mixing, back.T @ read)
    order = np.argsort(context, axis=None, kind="stable")
    found, start = np.unique(context.ravel()[order], return_index=True)
    descend(weights.inputs, past.inputs, np.add.reduceat(below[order], start), found)


def words_of(hashes: WordHashes, text: str | None) -> np.ndarray:
    return hashes.of((text or "").encode().lower().split())


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word (its hash) and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            words = [words_of(hashes, text.as_py()) for text in batch.column(0)]
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return staged(texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(words: np.ndarray, counts: np.ndarray) -> Vocabulary:
    """Known words and classes of them; the last of ``counts`` is that of all other words.

    Classes have about the same sum of square roots of counts, which keeps both
    steps of a prediction short.
    """
    by_hash, order = np.argsort(words), np.argsort(-counts, kind="stable")
    weight = np.cumsum(np.sqrt(counts[order] + 1))
    group = np.minimum(CLASSES - 1, weight / weight[-1] * CLASSES).astype(np.int64)
    place = np.empty(len(counts), np.int32)
    place[order] = np.arange(len(counts))
    return Vocabulary(words[by_hash], place[np.append(by_hash, len(words))], group, np.searchsorted(group, np.arange(CLASSES + 1)))


def placed(docs: DataFrame, words: Vocabulary, id_col: str, text_col: str) -> DataFrame:
    """doc_id, the places of each text's words as 32-bit numbers, and its words that are not known."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            places, others = [], []
            for text in batch.column(1):
                found = words_of(hashes, text.as_py())
                place, other = sent.value.places(found)
                places.append(place.astype("<i4").tobytes())
                others.append(found[other].view(np.int64))
            columns = [batch.column(0), pa.array(places, pa.binary()), pa.array(others, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "places", "others"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return staged(rows.mapInArrow(run, "doc_id bigint, places binary, others array<bigint>"), "places")


def untrained(counts: np.ndarray, words: Vocabulary) -> Weights:
    """Small random weights, with biases that give each place its share of ``counts``, sorted from high to low."""
    draw, size = np.random.default_rng(1), len(counts)
    shapes = Weights((size + 1, WIDTH), (WIDTH, len(AROUND) * WIDTH + 1), (CLASSES, WIDTH + 1), (size, WIDTH + 1))
    weights = Weights(*[draw.normal(0, 0.1, shape).astype(np.float32) for shape in shapes])
    weights.members[:, -1] = np.log(np.maximum(counts, 0.5))
    weights.classes[:, -1] = np.log(np.bincount(words.group, counts, CLASSES) + 1e-9)
    return weights


def trained(texts: DataFrame, weights: Weights, words: Vocabulary) -> Weights:
    """Weights after every position of all texts was masked once."""
    context = texts.sparkSession.sparkContext
    # One copy of the network per core, however many files there are.
    texts = texts.coalesce(max(1, context.defaultParallelism))
    for turn in range(ROUNDS):
        sent = context.broadcast((weights, words))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            own, words = Weights(*[w.copy() for w in sent.value[0]]), sent.value[1]
            past, seen = Weights(*[np.ones((len(w), 1), np.float32) for w in own]), 0
            for batch in batches:
                for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    around, target = masked(batch.column(0).slice(i, TEXTS_AT_ONCE).to_pylist(), len(words.group), turn, ROUNDS)
                    at = 0
                    while at < len(target):
                        step = min(LAST_STEP, max(FIRST_STEP, seen // 16))
                        train_step(own, past, words, around[at : at + step], target[at : at + step])
                        done = len(target[at : at + step])
                        at, seen = at + done, seen + done
            if seen:
                parts = [pa.array([w.tobytes()], pa.binary()) for w in own]
                yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), *parts], names=["n", *Weights._fields])

        def weighted(row) -> list:
            return [row[0], *[np.frombuffer(w, np.float32) * np.float32(row[0]) for w in row[1:]]]

        def added(a: list, b: list) -> list:
            return [x + y for x, y in zip(a, b, strict=True)]

        copies = texts.mapInArrow(run, "n bigint, " + ", ".join(f"{name} binary" for name in Weights._fields))
        none = [0, *[np.zeros(w.size, np.float32) for w in weights]]
        n, *total = copies.rdd.map(weighted).treeAggregate(none, added, added)
        if n:
            weights = Weights(*[(t / np.float32(n)).reshape(w.shape) for t, w in zip(total, weights, strict=True)])
    return weights


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, log_likelihood and its mean per word.

    A text without words, or a null one, has a log-likelihood of 0 and no mean.
    """
    table = word_counts(docs.select(F.col(text_col).alias("text")))
    top = table.orderBy(F.desc("n"), "word").limit(KNOWN).toPandas()
    others = (table.agg(F.sum("n")).first()[0] or 0) - int(top.n.sum())
    counts = np.append(top.n.to_numpy(float), others)
    words = vocabulary(top.word.to_numpy(np.int64).view(np.uint64), counts)
    rows = placed(docs, words, id_col, text_col)
    weights = trained(rows.select("places"), untrained(-np.sort(-counts), words), words)
    sent = docs.sparkSession.sparkContext.broadcast((weights, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words = sent.value
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                texts = part.column(2).to_pylist()
                around, target = masked(texts, len(words.group))
                log_p = [np.zeros(0)]
                for j in range(0, len(target), POSITIONS_AT_ONCE):
                    some = slice(j, j + POSITIONS_AT_ONCE)
                    log_p.append(log_probabilities(weights, words, around[some], target[some]))
                size = np.array([len(t) // 4 for t in texts])
                score = np.bincount(np.repeat(np.arange(len(texts)), size), np.concatenate(log_p), len(texts))
                columns = [part.column(0), part.column(1), pa.array(size, pa.int64()), pa.array(score.astype(float))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "n_words", "score"])

    rows = with_row_key(rows, "key")
    single = rows.select("key", F.explode("others").alias("word")).join(table, "word")
    single = single.groupBy("key").agg(F.sum(F.log(F.col("n") / F.lit(float(max(1, others))))).alias("within"))
    key = "key struct<file: bigint, row: bigint>"
    scored = rows.select("key", "doc_id", "places").mapInArrow(run, f"{key}, doc_id bigint, n_words bigint, score double")
    total = F.col("score") + F.coalesce("within", F.lit(0.0))
    mean = F.when(F.col("n_words") > 0, total / F.col("n_words"))
    return scored.join(single, "key", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), mean.alias("mean_log_likelihood")
    )
