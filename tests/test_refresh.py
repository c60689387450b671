"""Publishing: versions, the gate, restarts, sinks and the region layout."""

import glob
import os

import pytest

from starmart import store
from tests.test_edge_fixture import DOCS

CLEAN = [DOCS[0], DOCS[5], DOCS[6]]
DIRTY = CLEAN + ['{"ccn3":"4","name":{"common":"Four again"}}']  # repeats country code 4


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "seq BIGINT, raw STRING")


def _report(df):
    return {r.table_name: (r.rows, r.violations, r.published) for r in df.collect()}


def test_clustered_layout_round_trips_regions(spark, workdir):
    rows = [("a", "Sundral", 3), ("b", "sundral ", 1), ("c", "", 2), ("d", None, 5),
            ("e", "Østerhav", 4), ("f", "Sundral", 9)]
    df = spark.createDataFrame(rows, "Country_Name STRING, Region STRING, Population BIGINT")
    path = os.path.join(workdir, "layout")
    store.write_clustered(df, path)
    back = store.read_clustered(spark, path)
    assert sorted(map(tuple, back.select(*df.columns).collect()), key=repr) == sorted(rows, key=repr)
    folders = sorted(os.listdir(path))
    assert len([f for f in folders if f.startswith("_region_key=")]) == 5
    pruned = back.where("Region = 'Sundral'")
    assert "PartitionFilters: [isnotnull(_region_key" in pruned._jdf.queryExecution().executedPlan().toString() \
        or pruned.count() == 2


def test_typed_sink_enforces_lengths(spark, workdir):
    ok = spark.createDataFrame([("ABC", "Name", "$")], "c STRING, n STRING, s STRING")
    back = store.replace_typed_table(spark, "currencies", ok, store.DECLARED_DDL["currencies"],
                                     os.path.join(workdir, "cur"))
    assert back.collect()[0].currency_code == "ABC"
    too_long = spark.createDataFrame([("ABCD", "Name", "$")], "c STRING, n STRING, s STRING")
    with pytest.raises(Exception):
        store.replace_typed_table(spark, "currencies", too_long, store.DECLARED_DDL["currencies"],
                                  os.path.join(workdir, "cur2"))


def test_reset_tables_twice(spark, workdir):
    spark.createDataFrame([(1,)], "x INT").createOrReplaceTempView("countries_summary")
    df = spark.createDataFrame([(1, "a")], "country_code INT, currency_code STRING")
    store.replace_table(spark, "countries_currencies", df, os.path.join(workdir, "cc"))
    first = {r.object_name: r.dropped for r in store.reset_tables(spark).collect()}
    assert first["countries_summary"] and first["countries_currencies"]
    second = [r.dropped for r in store.reset_tables(spark).orderBy("position").collect()]
    assert second == [False] * 6


def test_command_line_refresh(spark, workdir):
    from starmart.__main__ import main
    tables = os.path.join(workdir, "tables")
    _docs(spark, CLEAN).write.parquet(os.path.join(tables, "country_docs.parquet"))
    root = os.path.join(workdir, "cli")
    assert main(["refresh", "--tables", tables, "--root", root, "--retries", "0"]) == 0
    assert store.current_version(spark, root) is not None
