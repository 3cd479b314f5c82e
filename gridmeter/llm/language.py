"""Language identification by nearest centroid.

A text is the bag of its letter trigrams, hashed to a fixed number of
dimensions, weighted by TF-IDF and scaled to length 1.  Each language has
several centroids, found by clustering its training texts; a text gets the
language of the centroid with the highest cosine.

Short texts are far from every centroid, also in their own language.  So what
counts as too far depends on the length: excerpts of the training texts show
how near texts of known languages are.

The model is fitted on a bounded sample: at most ``TEXTS_PER_LANGUAGE``
labelled texts of a language, drawn by a hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.staging import staged

#: Labelled texts used per language, at most about this many.
TEXTS_PER_LANGUAGE = 400
DIMENSIONS = 1 << 14
CENTROIDS = 4
ROUNDS = 8
#: A text is too far from all languages below this part of the cosine that all but
#: ``FAR_SHARE`` of the excerpts of its length reach.
MARGIN, FAR_SHARE = 0.7, 0.005
#: Fewer excerpts of a length say nothing about it; the next shorter length counts.
LEAST_EXCERPTS = 200
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter trigrams, words padded by spaces; None without a letter."""
    if not LETTER.search(text or ""):
        return None
    plain = NOT_LETTERS.sub(" ", text).strip().lower()
    codes = np.frombuffer(f" {plain} ".encode("utf-32-le"), "<u4").astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return np.bincount(mixed * np.uint32(0x2C1B3C6D) >> np.uint32(18), minlength=DIMENSIONS)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> int:
    """The binary digits of the number of trigrams."""
    return int(counts.sum()).bit_length()


@dataclass
class LanguageModel:
    """Fitted weights and centroids, each centroid's language, and the least cosine by length of the text."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid and whether that is near; ``und``, 0 and False without letters or languages."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, False
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        score = float(min(1.0, max(0.0, near[best])))
        return self.languages[self.owner[best]], score, score >= self.least[length_class(counts)]


def clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit centroids by spherical k-means, started from far-apart vectors."""
    centers = unit(vectors.mean(0, keepdims=True))
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[(vectors @ centers.T).max(1).argmin()]])
    for _ in range(ROUNDS):
        nearest = (vectors @ centers.T).argmax(1)
        centers = np.array([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centers)])
        centers = unit(centers)
    return centers


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and trigram counts of each text with a letter."""
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            counts = trigram_counts(text.as_py())
            if counts is not None:
                places = np.flatnonzero(counts)
                packed = np.stack([places, counts[places]]).astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "counts": [packed]})


def unpacked(packed: bytes) -> np.ndarray:
    """Counts of all dimensions from the places and values of those above zero."""
    places, values = np.frombuffer(packed, "<u4").reshape(2, -1)
    counts = np.zeros(DIMENSIONS, np.uint32)
    counts[places] = values
    return counts


def least_cosines(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each length class, the cosine below which a text is in no known language."""
    sent = sample.sparkSession.sparkContext.broadcast(model)

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(1).to_pylist():
                sizes = [1 << i for i in range(2, len(text).bit_length())]
                parts = [text[(len(text) - n) // 2 :][:n] for n in sizes]
                found = [(length_class(c), sent.value.predict(x)[1]) for x in parts if (c := trigram_counts(x)) is not None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.float64())],
                    names=["length", "score"],
                )

    scores = sample.mapInArrow(excerpts, "length int, score double").groupBy("length")
    found = scores.agg(F.count("*").alias("n"), F.percentile("score", F.lit(FAR_SHARE)).alias("low")).collect()
    least = np.zeros(64)
    for row in found:
        if row.n >= LEAST_EXCERPTS:
            least[row.length] = MARGIN * row.low
    return np.maximum.accumulate(least)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on rows with a text and a label.

    Every label gets texts, however rare.  An empty table gives a model that
    knows no language.  Few training texts give no measure of what is too far;
    then every text with a letter is near.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.withColumn("draw", F.xxhash64("text").bitwiseAND((1 << 30) - 1))
    # Copies share their draw, so only different texts count.
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    model = LanguageModel([], np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, int), np.zeros(64))
    if not sizes:
        return model
    # Thresholds on the hash: a share of a large language, all of a small one.
    share = F.create_map(*[
        F.lit(x) for lang, n in sizes.items() for x in (lang, min(1 << 30, int((1 << 30) * TEXTS_PER_LANGUAGE / n) + 1))
    ])
    sample = rows.where(F.col("draw") < share[F.col("lang")]).dropDuplicates(["lang", "draw"])
    sample = staged(sample.select("lang", "text"), "language-sample")
    texts = [(r.lang, bytes(r.counts)) for r in sample.mapInArrow(counted, "lang string, counts binary").toLocalIterator()]
    if not texts:
        return model
    texts.sort()
    model.languages = sorted({lang for lang, _ in texts})
    present = sum((unpacked(c) > 0).astype(int) for _, c in texts)
    model.idf = np.log((1 + len(texts)) / (1 + present)) + 0.1
    groups = [
        clustered(np.array([model.vector(unpacked(c)) for name, c in texts if name == lang]), CENTROIDS)
        for lang in model.languages
    ]
    model.centroids = np.vstack(groups).astype(np.float32)
    model.owner = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    model.least = least_cosines(sample, model)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``lang_near`` of each whole text.

    ``lang_pred`` is ``und`` for a null text or one without a letter, else the
    nearest language.  ``lang_near`` is false if even that is too far for a
    text of this length to be in it.  Other columns pass through; columns with
    the added names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_near")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    where = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py()) for t in batch.column(where)]
            new = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            new.append(pa.array([bool(x[2]) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *new], names=[*batch.schema.names, "lang_pred", "score", "lang_near"]
            )

    return docs.mapInArrow(run, schema + ", lang_pred string, score double, lang_near boolean")
