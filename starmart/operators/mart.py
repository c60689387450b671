"""The summary mart: facts grouped on their attributes, with label lists from two bridges.

The straightforward form joins the fact to both bridges and both dimensions and then groups,
which multiplies every country by (currencies x languages) rows before ``DISTINCT`` removes the
repeats.  Here each bridge is first reduced to one row per country key holding the set of its
names (aggregation before the join), so the fact is joined to two narrow tables, one row per key.
Sets are built with ``collect_set``, which aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "
NOT_AVAILABLE = "N/A"


def resolve(bridge: DataFrame, dim: DataFrame, code: str, name: str, scope: Sequence[str] = ()) -> DataFrame:
    """Bridge rows with the dimension's ``name`` attached (NULL for an unknown code)."""
    return bridge.join(dim.select(*scope, code, name), [*scope, code], "left")


def label_sets(bridge: DataFrame, dim: DataFrame, key: str, code: str, name: str,
               alias: str, scope: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key`` and scope: the set of distinct non-NULL names over its links."""
    named = resolve(bridge.where(F.col(key).isNotNull()), dim, code, name, scope)
    return named.groupBy(*scope, key).agg(F.collect_set(name).alias(alias))


def sorted_list(names: Column) -> Column:
    """Distinct names sorted by code point and joined with ', '; NULL when there are none."""
    return F.when(F.size(names) > 0, F.array_join(F.array_sort(names), LIST_SEPARATOR))


def with_default(text: Column, default: str = NOT_AVAILABLE) -> Column:
    """``text``, or the default when it is NULL."""
    return F.coalesce(text, F.lit(default))


def attach_sets(fact: DataFrame, key: str | list[str], sets: Sequence[DataFrame]) -> DataFrame:
    """Left-join each per-key set table to the fact."""
    out = fact
    for s in sets:
        out = out.join(s, key, "left")
    return out


def group_lists(facts: DataFrame, group_by: Sequence[str], set_columns: Sequence[str]) -> DataFrame:
    """Group rows on ``group_by`` (NULL equals NULL) and merge each array column into one set."""
    aggs = [F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in set_columns]
    return facts.groupBy(*group_by).agg(*aggs)
