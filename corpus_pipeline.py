"""From raw documents to training sequences: filter, deduplicate, mix and pack.

STAGES lists the steps; each takes the session, the documents so far and the folder of tables, and
returns the documents for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import jobs, mixing, near_duplicates, packing, quality, repeated_lines
from starmart.session import checkpoint_dir, materialize


# Bytes of documents that go to a Python worker at a time.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let batches of documents for Python end by their bytes, not only by their rows, as documents can be long.

    It holds for the rest of the session, because Spark runs a stage only when its result is written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are judged as an empty text, repeated rows alike; an empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    bound_batches(spark)
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= jobs.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document has; documents left without words go."""
    bound_batches(spark)
    left = repeated_lines.remove_repeated_lines(docs)
    return left.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the smallest doc_id, and of the smallest text hash in it.

    Rows are told apart by themselves, not by doc_id: repeated rows and copies without doc_id go too, and another text
    that shares its doc_id with a copy stays.  A row without doc_id stays only if its whole group has none.
    """
    bound_batches(spark)
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.xxhash64("doc.text").alias("text_hash"), "row")
    kept = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(
        F.min("order").alias("first")).select("first.row")
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target weights.

    Rows without a source form a source of their own, and repeated rows are taken equally often.  Documents without
    words add nothing to a source and may go.
    """
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048; null and empty texts give an end mark alone."""
    bound_batches(spark)
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [("quality", keep_good), ("repeated lines", drop_repeated_lines), ("near-duplicates", drop_near_duplicates),
          ("mix", mix_sources), ("pack", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents; each result is stored in the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
