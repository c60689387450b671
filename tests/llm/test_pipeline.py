"""The steps from raw documents to training sequences, on small made-up rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, b)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=lambda r: r[1]) == [(1, a), (2, b), (None, c)]


def test_stages_keep_the_columns_and_pack_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("row", F.lit("a name that stages use too"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, small)
        assert after.columns == docs.columns
        left = corpus_pipeline.materialize(after)
    assert 0 < left.select("doc_id").distinct().count() < docs.count()
    assert left.join(docs, "doc_id", "left_anti").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, left, small)
    assert packed.select("doc_id").distinct().count() == left.select("doc_id").distinct().count()


def test_pipeline_over_nothing(spark, small, workdir):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{small}/{table}.parquet").where("false").write.parquet(os.path.join(workdir, f"{table}.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 0
