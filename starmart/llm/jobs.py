"""The operators applied to a folder of Parquet tables: documents, labels and embeddings.

Each job takes a SparkSession and the folder, and returns a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import (credentials, fill_in_middle, lexical_search, mixing, near_duplicates, near_vectors, neighbors,
                          packing, quality, repeated_lines, sharding, surrogates)

# From this score on a text counts as good.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fifth() -> F.Column:
    """The fold of a document: 0 is held out of every fit."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: (doc_id, held_out, score, predicted); a fifth of the labels stays out of the fit."""
    docs = _table(spark, folder, "documents")
    # Without documents there is nothing to fit on, nor to score.
    score = F.lit(0.0) if docs.isEmpty() else quality.fit(docs, _table(spark, folder, "labels").where(_fifth() != 0)).score(F.col("text"))
    return docs.select("doc_id", F.coalesce(_fifth() == 0, F.lit(False)).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector: (query_id, rank, vec_id, score)."""
    return neighbors.search(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, and how many were put in.

    Surrogates depend on the secret SURROGATE_KEY; without it each call draws its own, so that nobody can test guesses.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    replaced = surrogates.replace_personal_data(docs, (os.environ.get("SURROGATE_KEY") or secrets.token_hex()).encode(), "places")
    return replaced.withColumn("replaced", F.size("places")).drop("places")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run of a document's tokens lies in the training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file(), keep_ids=False)


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document: (doc_id, size, source_size, target, taken)."""
    copies = mixing.mix(_table(spark, folder, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                         F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("col")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has, and the number of lines deleted as a whole."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs, report="runs").select(
        "doc_id", "text", F.size("runs").alias("runs"),
        F.expr("aggregate(runs, 0L, (n, r) -> n + r.lines)").alias("lines_removed"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 40 shards of nearly equal bytes."""
    return sharding.shard(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans as kind:start:end."""
    def joined(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    found = _table(spark, folder, "documents").select("doc_id", credentials.find_credentials(F.col("text")).alias("found"))
    count = lambda kind: F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined("filter(found, s -> s.kind <> 'random')"), 256).alias("base_sha256"),
                        joined("found").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over 4-word shingles: (doc_id, n_shingles, component_id, kept)."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of vectors with equal labels: (vec_id, n_links, component_id, kept)."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"), 0.98).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def middle_filling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, told by the digests of the new text and of the one rebuilt from it."""
    fim = fill_in_middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"), seed=7).select("doc_id", "fim.*")
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return fim.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(rebuilt, 256).alias("restored_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item: (item_id, rank, doc_id, score)."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
