"""Integrity rules as queries that return their violations.

Parquet tables have no enforced keys, so each database constraint becomes a query: primary and
composite keys group on the key (a hash aggregate that combines map-side), foreign keys are
anti-joins against the distinct parent keys, and row rules are filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are incomplete (a NULL part) or held by more than one row, with ``rows``."""
    incomplete = F.lit(False)
    for k in keys:
        incomplete = incomplete | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(incomplete | (F.col("rows") > 1))


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; NULL references never break."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")


def not_true(pred: Column) -> Column:
    """A CHECK fails only when its predicate is false; NULL passes."""
    return ~F.coalesce(pred, F.lit(True))


def cascade(parent: DataFrame, key: str, deleted_keys: DataFrame) -> DataFrame:
    """Parent rows that survive a delete of ``deleted_keys`` (one column named ``key``)."""
    return parent.join(deleted_keys.where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def keep_linked(child: DataFrame, key: str, deleted_keys: DataFrame) -> DataFrame:
    """Child links whose ``key`` was not deleted (links with a NULL key stay)."""
    return child.join(deleted_keys.where(F.col(key).isNotNull()).distinct(), key, "left_anti")
