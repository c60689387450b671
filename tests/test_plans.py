"""Physical plans: JVM-side operators, partial aggregation, pruned scans, partition pruning."""

import os

import pytest

from starmart import jobs, store
from starmart.operators.dedup import first_orders
from starmart.plans import checks
from starmart.plans.countries import keyed_documents
from starmart.sources.documents import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["countries_summary", "constraint_gate", "browse_requests_batch",
                                  "dedup_first", "check_foreign_key", "region_first_pages"])
def test_no_python_or_cartesian_operators(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_winner_pass_combines_before_the_shuffle_and_prunes_the_scan(spark, small):
    plan = _plan(first_orders(keyed_documents(read_table(spark, small, "country_docs")),
                              "rkey", "seq"))
    assert "partial_min" in plan
    assert "ReadSchema: struct<seq:bigint,raw:string>" in plan


def test_gate_reads_each_table_once(spark, small):
    star = jobs.country_star(spark, small)
    star.store()
    plan = _plan(checks.gate_report(star))
    # The keys of three tables, the links of two, and the two parents of each link.
    assert plan.count("FileScan parquet") == 3 + 2 + 4


def test_summary_aggregates_partially(spark, small):
    plan = _plan(jobs.countries_summary(spark, small))
    assert "partial_collect_set" in plan


def test_region_filter_prunes_layout_folders(spark, small, workdir):
    path = os.path.join(workdir, "layout")
    mart = jobs.mart(spark, small)
    store.write_clustered(mart, path)
    region = mart.where("Region IS NOT NULL").select("Region").first().Region
    one = store.read_region(spark, path, region)
    assert "PartitionFilters: [isnotnull(_region_key" in _plan(one)
    assert one.count() == mart.where(mart.Region == region).count()
    assert store.read_region(spark, path, None).count() == mart.where("Region IS NULL").count()
