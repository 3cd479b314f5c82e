"""Exact duplicates by chunk recipes.

Every text is cut into chunks at places that its own content decides, so
equal passages give equal chunks wherever they stand.  A document is then the
ordered list of its chunks' identifiers, its recipe: some hundred times
smaller than its text.  Only recipes are shuffled and compared; no text moves.

Identifiers are 64-bit hashes.  A table of the distinct chunks verifies them
with part of each chunk's SHA-256: should two chunks ever share an
identifier, whole texts are told apart by their SHA-256 as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.staging import small, staged, stored, with_row_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: From 256 characters on, a chunk ends at a rare pair of letters around a space, or after 4,096.
CHUNK = r"(?s).{256,4094}?[aeiouy][bcdfgklm] (?=[a-dA-D])|.{1,4096}"


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: key, doc_id, text_sha256, chunk identifiers and their checks."""
    text = F.regexp_replace(F.coalesce(text_col, F.lit("")), WHITE_SPACE, " ")
    keyed = with_row_key(stored(docs), "_key").select("_key", F.col(id_col).alias("doc_id"), text.alias("text"))
    def check(chunk):
        return F.conv(F.substring(F.sha2(chunk, 256), 1, 15), 16, 10).cast("bigint")

    return keyed.select(
        F.col("_key").alias("key"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
            lambda c: F.struct(F.xxhash64(c).alias("id"), check(c).alias("check")),
        ).alias("chunks"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space
    becomes one space; a null text counts as empty.  The row with the smallest
    id stays.  Null ids come last, and of rows that repeat an id one stays.
    ``key`` names the stored row (see ``with_row_key``).
    """
    recipes = staged(chunk_recipes(docs, id_col, text_col), "recipes")
    chunks = recipes.select(F.explode("chunks").alias("c")).groupBy("c.id")
    shared_ids = chunks.agg(F.min("c.check").alias("low"), F.max("c.check").alias("high")).where("low <> high")
    proof = F.lit("") if shared_ids.isEmpty() else F.col("text_sha256")
    recipes = recipes.select("key", "doc_id", "text_sha256", F.col("chunks.id").alias("recipe"), proof.alias("proof"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    groups = recipes.groupBy("recipe", "proof").agg(first, F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, ["recipe", "proof"]).select(
        "key",
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("first.key")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    docs = stored(docs)
    dropped = staged(exact_duplicates(docs, id_col, text_col).where("NOT kept").select(F.col("key").alias("_dropped")), "dropped")
    return with_row_key(docs, "_key").join(small(dropped), F.col("_key") == F.col("_dropped"), "left_anti").select(docs.columns)
