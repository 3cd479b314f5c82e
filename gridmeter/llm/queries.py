"""The operators on the tables of a data folder, each with its production settings.

Every function takes the session and the folder; tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter.llm import (
    bpe,
    decontaminate,
    exact,
    html_text,
    jaccard,
    language,
    likelihood,
    manifest,
    pii,
    ranking,
    shards,
    substrings,
    token_files,
)
from gridmeter.llm.staging import shared_folder, small


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written to token files and read back: position, token count and checksum of each."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact.exact_duplicates(table(spark, data_dir, "documents")).drop("key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by three-word shingles with a similarity of 0.9 or more."""
    docs = table(spark, data_dir, "documents")
    return jaccard.near_duplicates(docs, words=3, similarity=Fraction(9, 10)).drop("key", "kept")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with each item's place and edits."""
    return decontaminate.item_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    held_out = F.coalesce(held_out, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(docs, model).drop("text")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's words are in their surroundings."""
    return likelihood.score_documents(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = pii.personal_data(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        number = pii.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    base = F.sha2(pii.as_text(F.col("base")), 256)
    return found.select("doc_id", *map(count, pii.KINDS), base.alias("base_sha256"), pii.as_text(F.col("spans")).alias("spans"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words that occur elsewhere, as counts and a digest."""
    found = substrings.remove_repeated_passages(table(spark, data_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe.encode_decode(docs, ranks, ids_col=None, digests=True).drop("text", "decoded_ok")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, equal texts together."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    found = shards.assign_shards(table(spark, data_dir, "documents").select("doc_id", "text", crc), shards=24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, proof and root in a Merkle tree, also recomputed with some lengths changed."""
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    digest = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text")
    tampered = manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaf = F.struct("doc_id", "lang", digest.alias("hash"), F.when(changed, tampered).otherwise(digest).alias("claimed"))
    tree = manifest.build_manifest(table(spark, data_dir, "documents"), "lang", "doc_id", digest, leaf)

    def text(digest: Column, name: str) -> Column:
        return F.lower(F.hex(digest)).alias(name)

    groups = tree.groups.select(F.col("group").alias("g"), F.col("hash").alias("subroot"))
    root = F.lit(tree.root)
    return (
        manifest.recomputed_roots(tree, F.col("leaf.claimed"))
        .join(small(groups), F.col("leaf.lang").eqNullSafe(F.col("g")))
        .select(
            "leaf.doc_id",
            text(F.col("leaf.hash"), "leaf"),
            text(F.col("subroot"), "subroot"),
            text(root, "root"),
            "proof_sha256",
            text(F.col("folded"), "folded_root"),
            (F.col("folded") == root).alias("verified"),
        )
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)
