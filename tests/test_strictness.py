"""Strict JSON texts, first pages that can be written, and refused loads."""

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs, store
from starmart.functions import json_values
from starmart.functions.keys import raw_key
from starmart.operators.conform import conform


def test_text_after_a_value_is_rejected(spark):
    # Deliberately corrupted texts, made up for the test.
    good = ['{"a":1}', ' [1, 2]\n', "null", '"x"', "1", '[]', '{"a":[{"b":null}]}']
    bad = ['{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]}', "[1] [2]", "1 2", "1,2", "", "[1", '{"a":1} junk', "1],[2", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.v for r in rows.select("t", json_values.strict_json(F.col("t")).isNotNull().alias("v")).collect()}
    assert all(got[t] for t in good) and not any(got[t] for t in bad)


def test_elements_of_long_arrays_follow_the_same_rules(spark):
    # Deliberately corrupted texts, made up for the test.
    texts = ['[{"a":1},2,"x",null]', " [ ]\n", "[[1],[2]]", '[{"a":1}', '[{"a":1},', "[1] [2]", "[1],[2]", "[1]]", "[01]", "[NaN]", "['a']",
             '[{"a":1,"a":2}]', '[{"a":tru}]', '{"a":[1]}', "1", "", "[1,]", '["a\nb"]', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    short = F.to_json(F.try_variant_get(json_values.strict_json(F.col("t")), "$", "array<variant>"))
    long = F.to_json(json_values.element_values(F.col("t")))
    assert [r.long for r in rows.select(long.alias("long")).collect()] == [r.short for r in rows.select(short.alias("short")).collect()]


def test_first_pages_can_be_written(spark, small, workdir):
    pages = jobs.region_first_pages(spark, small)
    pages.write.parquet(os.path.join(workdir, "pages"))
    assert {"region_option", "Region"} <= set(pages.columns)


def test_a_refused_load_keeps_the_earlier_table(spark, workdir):
    rows = spark.createDataFrame([(1, "ab")], "id int, name string")
    store.replace_typed_table(spark, "refused_load", rows, "id INT, name VARCHAR(3)", workdir)
    with pytest.raises(Exception):
        store.replace_typed_table(spark, "refused_load", rows.withColumn("name", F.lit("long")), "id INT, name VARCHAR(3)", workdir)
    assert [tuple(r) for r in spark.table("refused_load").collect()] == [(1, "ab")]
    store.replace_typed_table(spark, "refused_load", rows.withColumn("id", F.lit(2)), "id INT, name VARCHAR(3)", workdir)
    assert spark.table("refused_load").first().id == 2
    spark.sql("DROP TABLE refused_load")


def test_all_digits_of_a_number_count(spark):
    texts = ["1", "1.0", "1.00000000001", "1.00000000001000", "1e0", "20", "2e1", "20.50", "20.5", "-20.5", "100", "12345678901234567890123"]
    keys = spark.createDataFrame([(t,) for t in texts], "t string").select("t", raw_key(F.parse_json("t")).alias("k")).collect()
    by_key = {}
    for r in keys:
        by_key.setdefault(r.k, set()).add(r.t)
    assert sorted(map(sorted, by_key.values())) == sorted(map(sorted, [
        ["1", "1.0", "1e0"], ["1.00000000001", "1.00000000001000"], ["20", "2e1"], ["20.50", "20.5"], ["-20.5"], ["100"], ["12345678901234567890123"]]))


def test_integers_have_nothing_behind_the_point(spark):
    texts = ["1.0000000000000000001", "1.000", "7", "-3.", "0.9999999999999999999", "1.5e1", "1.55e1", "3e9"]
    rows = conform(spark.createDataFrame([(t, t) for t in texts], "t string, n string"), [("n", "int")], keep=["t"]).collect()
    assert [(r.n, [v.rule for v in r.violations]) for r in rows] == [
        (None, ["type"]), (1, []), (7, []), (-3, []), (None, ["type"]), (15, []), (None, ["type"]), (None, ["overflow"])]
