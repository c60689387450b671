"""First-wins deduplication on a distributed table.

"First" needs an explicit order column: input order has no meaning once a table is split into
partitions.  The winner of each key is found with a hash aggregate (``min`` of the order column),
which combines map-side, so a key holding a third of all rows still ships one value per partition.
The winners are then marked on the full table by joining on the order column, which is unique and
therefore free of skew.  That join broadcasts the winner list when a count shows it is small, and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import cut_lineage

# Winner lists up to this many rows (one long each) are broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def first_orders(df: DataFrame, key: str, order: str, scope: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` (the NULL key included) and scope: the smallest ``order`` among its rows.

    The NULL group is not filtered here: a filter on a computed key would be pushed below the
    projection that computes it and repeat that work; callers ignore the NULL-key winner instead.
    """
    return df.groupBy(*scope, key).agg(F.min(order).alias(order)).select(order)


def mark_first(df: DataFrame, key: str, order: str, flag: str = "is_first",
               broadcast_max_rows: int = BROADCAST_MAX_ROWS, scope: Sequence[str] = ()) -> DataFrame:
    """Add boolean ``flag``: true on the row with the smallest ``order`` of each ``key``.

    Rows whose key is NULL take no part and get false.  ``order`` must be unique.  Rows that differ in a
    ``scope`` column don't compete.
    """
    winners = cut_lineage(first_orders(df, key, order, scope))
    right = winners.withColumn(flag, F.lit(True))
    if winners.count() <= broadcast_max_rows:
        right = F.broadcast(right)
    return (df.join(right, order, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)) & F.col(key).isNotNull()))


def first_per_key(df: DataFrame, key: str, order: str, values: list[str], scope: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` and scope with the ``values`` of its row of smallest ``order``.

    All values come from that one row, NULLs included (a later row never fills a NULL).
    ``min_by`` aggregates partially before the shuffle, so hot keys do not pile up in one task.
    """
    packed = F.struct(*[F.col(v) for v in values])
    return (df.groupBy(*scope, key)
            .agg(F.min_by(packed, F.col(order)).alias("_first"))
            .select(*scope, key, *[F.col(f"_first.{v}").alias(v) for v in values]))
