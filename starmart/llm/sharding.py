"""Shards of nearly equal bytes from a k-d tree over document metadata.

The tree splits all documents at a weighted median along the dimension in which they spread widest,
and goes on with both parts until each is one shard.  So a shard holds documents that are alike in
source, language and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.operators.browse import positions
from starmart.session import materialize

BINS = 1024
STEPS = 1 << 30
# Rows that one task numbers at most, on average.
NUMBERED = 10_000
# Copies of a text stay in one shard up to this share of its bytes.
TOGETHER = 0.5


def _with_rank(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the place of each value of ``column`` among its distinct values, nulls last, instead of the value."""
    places = positions(rows.select(F.col(column).alias("value")).distinct(), [F.col("value").asc_nulls_last()], "place")
    return rows.join(places, F.col(column).eqNullSafe(F.col("value"))).drop("value", column).withColumnRenamed("place", column)


def _pick(values: list, at: str) -> Column:
    return F.element_at(F.lit(values), F.col(at) + 1)


def _cuts(points: DataFrame, goals: dict[int, tuple[int, float]]) -> dict[int, int]:
    """For each node the key below which its rows hold the goal's bytes: {node: (dimension, bytes)} -> {node: key}.

    Each pass adds up the bytes in bins of the keys still in question and narrows them to the bin with the goal.
    """
    n = max(goals) + 1
    axis = [goals[i][0] if i in goals else 0 for i in range(n)]
    rows = points.where(F.col("node").isin(list(goals))).select(
        "node", "size", F.element_at("keys", _pick(axis, "node") + 1).alias("key"))
    low, high = [0] * n, [1 << 62] * n
    below, cuts = [0] * n, {}
    while len(cuts) < len(goals):
        width = [(h - l) // BINS + 1 for l, h in zip(low, high)]
        found = (rows.where(F.col("node").isin([i for i in goals if i not in cuts]))
                 .where(F.col("key").between(_pick(low, "node"), _pick(high, "node")))
                 .withColumn("bin", F.floor((F.col("key") - _pick(low, "node")) / _pick(width, "node")))
                 .groupBy("node", "bin").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
                 .orderBy("node", "bin").collect())
        for node in [i for i in goals if i not in cuts]:
            goal = goals[node][1]
            for b in (r for r in found if r.node == node):
                if below[node] + b.bytes < goal:
                    below[node] += b.bytes
                    continue
                if b.low == b.high:  # one key: the nearer side of it
                    cuts[node] = b.low + (goal - below[node] > below[node] + b.bytes - goal)
                low[node], high[node] = b.low, b.high
                break
            else:
                cuts[node] = 1 << 62
    return cuts


def shard(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
          dimensions: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The shard of every document: (doc_id, size, text_crc32, shard, slot).

    ``docs`` has (doc_id, text) and the string columns ``dimensions``; the length is a dimension too.  The
    number of shards is given, or follows from the bytes that each should reach.  A document's size is its
    text's UTF-8 bytes and 16 more; a null text has none.  Slots number the rows of a shard from 0
    without gaps.  Equal texts come into one shard, unless all copies together would take more than half of it.
    An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    raw = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), *[F.col(d).alias(f"own{i}") for i, d in enumerate(dimensions)])
    raw = materialize(raw, "sizes")
    own = [f"own{i}" for i in range(len(dimensions))]
    for column in own:
        raw = _with_rank(raw, column)
    raw = raw.withColumn("own", F.array(*[F.col(c).cast("double") for c in own])).drop(*own)
    total = raw.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, -(-total // target_bytes))
    # Copies of a text share the metadata of one of them, so that no split parts them, unless they are too many.
    shared = raw.groupBy("text_hash", "size").agg(
        F.min("own").alias("own"), (F.sum("size") > TOGETHER * total / shards).alias("many"))
    raw = materialize(raw.drop("own").join(shared, ["text_hash", "size"]).select(
        "doc_id", "size", "text_crc32", F.concat("own", F.array(F.log2(F.col("size").cast("double")))).alias("values"),
        # Rows with equal values are told apart by text, and many copies by id.
        (F.pmod("text_hash", F.lit(1 << 18)) * (1 << 14)
         + F.when(F.col("many"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 14))).otherwise(0)).alias("tie")), "metadata")
    n = len(dimensions) + 1
    one = [f(F.col("values")[i]).alias(f"{name}{i}") for i in range(n) for name, f in (("low", F.min), ("high", F.max))]
    whole = raw.agg(F.count("*").alias("rows"), *one).first()

    def key(i: int) -> Column:
        span = (whole[f"high{i}"] or 0) - (whole[f"low{i}"] or 0)
        at = F.floor((F.col("values")[i] - (whole[f"low{i}"] or 0)) / span * (STEPS - 1)) if span else F.lit(0)
        return at.cast("long") * (1 << 32) + F.col("tie")

    points = materialize(raw.select("doc_id", "size", "text_crc32", F.array(*[key(i) for i in range(n)]).alias("keys"),
                                    F.lit(0).alias("node")), "points")
    # A node is named by its first shard.
    nodes = {0: shards}
    while whole.rows and any(count > 1 for count in nodes.values()):
        width = [(F.max(F.col("keys")[i]) - F.min(F.col("keys")[i])).alias(f"width{i}") for i in range(n)]
        spread = {r.node: r for r in points.groupBy("node").agg(F.sum("size").alias("bytes"), *width).collect()}
        goals = {first: (max(range(n), key=lambda i: spread[first][f"width{i}"]),
                         spread[first].bytes * (count // 2) / count)
                 for first, count in nodes.items() if count > 1 and first in spread}
        if not goals:
            break
        cuts = _cuts(points, goals)
        top = shards
        axis = [goals[i][0] if i in goals else 0 for i in range(top)]
        cut = [cuts.get(i, 1 << 62) for i in range(top)]
        half = [nodes[i] // 2 if i in goals else 0 for i in range(top)]
        moved = F.element_at("keys", _pick(axis, "node") + 1) >= _pick(cut, "node")
        points = materialize(points.withColumn(
            "node", F.when(moved, F.col("node") + _pick(half, "node")).otherwise(F.col("node"))), "points")
        nodes = {k: v for first, count in nodes.items() for k, v in (
            ((first, count // 2), (first + count // 2, count - count // 2)) if first in goals else ((first, count),))}
    return _numbered(points, 1 + (whole.rows or 0) // (shards * NUMBERED))


def _numbered(points: DataFrame, parts: int) -> DataFrame:
    """Number the rows of each shard from 0, in ``parts`` pieces of it side by side."""
    rows = points.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
