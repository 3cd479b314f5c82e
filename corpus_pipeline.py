"""The corpus pipeline: from raw documents to deduplicated, clean and encoded ones.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns what goes on.  All but the last return the columns of
``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeter.llm import bpe, decontaminate, exact, jaccard, language
from gridmeter.llm.queries import table, tokenizer_file
from gridmeter.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no labelled language."""
    found = language.identify(docs, language.fit_languages(docs))
    return found.where("lang_near").select(docs.columns)


def exact_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles with a similarity of 0.8 or more."""
    return jaccard.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids; ``decoded_ok`` confirms that they decode to its text."""
    return bpe.encode_decode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("known_language", known_language),
    ("exact_deduplication", exact_deduplication),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("token_encoding", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``, each written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
