"""Browsing a table: filters, total orders, positions and pages.

Positions over a whole table are computed without a single-partition window: the table is sorted
(range-partitioned by Spark), every row gets its index inside its partition from
``monotonically_increasing_id`` (which numbers rows in partition order), and each partition's
offset comes from a count per partition (one small row per partition, broadcast back).  The
sorted table is checkpointed first so the count and the numbering see the same partitions.

A single page near the top is served as a top-k (``orderBy().offset().limit()``), which Spark
plans as a bounded per-partition selection instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import cut_lineage

PAGE_SIZE = 15
# Pages up to this depth are served with a bounded top-k; deeper pages number the whole order.
TOP_K_MAX_ROWS = 100_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def order_columns(sort: str | None, descending: bool, tie_breakers: Sequence[str]) -> list[Column]:
    """A total order: the sort column (NULLs last either way), then every tie-breaker ascending."""
    cols = []
    if sort is not None:
        c = F.col(sort)
        cols.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    cols += [F.col(t).asc_nulls_last() for t in tie_breakers]
    return cols


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based place of each row in ``order`` over the whole table (BIGINT)."""
    mid = F.monotonically_increasing_id()
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded table, so a plain window and a broadcast are safe
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.select(*[F.col(c) for c in df.columns],
                      (F.col("_offset") + F.col("_local")).alias(name))


def page_rows(df: DataFrame, order: Sequence[Column], page: int | None,
              size: int = PAGE_SIZE) -> DataFrame:
    """The rows of one page in display order, with ``position`` 0..size-1 inside the page.

    A negative page is empty.  Pages near the top use a top-k; deeper ones number all rows.
    """
    page = 0 if page is None else page
    if page < 0:
        return df.limit(0).withColumn("position", F.lit(0))
    start = page * size
    if start + size <= TOP_K_MAX_ROWS:
        top = df.orderBy(*order).offset(start).limit(size)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
    numbered = positions(df, order, "_pos")
    return (numbered.where((F.col("_pos") >= start) & (F.col("_pos") < start + size))
            .withColumn("position", (F.col("_pos") - start).cast("int")).drop("_pos"))


def filter_value(df: DataFrame, column: str, value: str | None, all_value: str = "all") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (NULL matches NULL); ``all_value`` keeps all."""
    if value == all_value:
        return df
    return df.where(F.col(column).eqNullSafe(F.lit(value)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def numbered_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values ascending by code point, NULL last, with a 0-based ``position``."""
    values = distinct_values(df, column)
    return positions(values, [F.col(column).asc_nulls_last()]).select(
        F.col("position").cast("int").alias("position"), column)


def format_caption(template: str, *cols: Column, default: str = "N/A") -> Column:
    """``format_string`` with every argument shown as ``default`` when NULL."""
    return F.format_string(template, *[F.coalesce(c, F.lit(default)) for c in cols])
