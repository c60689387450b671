"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors is linked into a nearest-neighbour graph, the graph is cut into balanced
parts that keep neighbours together, and a small classifier learns the part of a vector.  Every
vector of the table is stored under its most probable part; a query visits its most probable parts
and ranks all vectors found there by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from starmart.session import materialize

# Vectors and queries that meet in one task at most, before they are split into more blocks.
BLOCK_ROWS = 8192


@dataclass
class Router:
    """Linear softmax over the parts, and how many parts a query has to visit."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        scores = np.c_[vectors, np.ones(len(vectors), np.float32)] @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    out = []
    for i in range(0, len(queries), 256):
        s = queries[i:i + 256] @ vectors.T
        if own is not None:
            s[np.arange(len(s)), own[i:i + 256]] = -np.inf
        out.append(np.argpartition(-s, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def _balanced_parts(vectors: np.ndarray, links: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few links between them.

    It starts from repeated halving along the direction of largest spread, then moves vertices to
    the part of most of their neighbours while that part has room.
    """
    part = np.zeros(len(vectors), np.int64)

    def halve(rows: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            part[rows] = low
            return
        centred = vectors[rows] - vectors[rows].mean(0) if len(rows) else vectors[rows]
        axis = rng.normal(size=vectors.shape[1])
        for _ in range(12):
            axis = centred.T @ (centred @ axis)
            axis /= np.linalg.norm(axis) + 1e-12
        order, middle = rows[np.argsort(centred @ axis, kind="stable")], (low + high) // 2
        cut = len(rows) * (middle - low) // (high - low)
        halve(order[:cut], low, middle)
        halve(order[cut:], middle, high)

    halve(np.arange(len(vectors)), 0, parts)
    room = int(1.05 * len(vectors) / parts) + 1
    here = np.arange(len(vectors))
    for _ in range(12):
        votes = _votes(links, part, parts)
        best = votes.argmax(1)
        gain = votes[here, best] - votes[here, part]
        size = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[best[i]] < room:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
    return part


def _votes(links: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """How many neighbours, in either direction, each vertex has in each part."""
    n, k = links.shape
    source, target = np.repeat(np.arange(n), k), links.ravel()
    flat = np.concatenate([source * parts + part[target], target * parts + part[source]])
    return np.bincount(flat, minlength=n * parts).reshape(n, parts).astype(float)


def fit(vectors: np.ndarray, parts: int = 64, k: int = 20, recall: float = 0.95, seed: int = 0) -> Router:
    """Learn the parts from a sample of vectors.

    A quarter of the sample stays out of the graph and serves as queries: the router visits as many
    parts as these need to find the share ``recall`` of their nearest neighbours.
    """
    rng = np.random.default_rng(seed)
    vectors = vectors[rng.permutation(len(vectors))].astype(np.float32)
    held = vectors[:len(vectors) // 4][:2000]
    known = vectors[len(held):]
    parts = max(1, min(parts, len(known) // 4))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1), np.float32), 1)
    links = _nearest(known, known, min(10, len(known) - 1), np.arange(len(known)))
    part = _balanced_parts(known, links, parts, rng)
    target = _votes(links, part, parts)
    target[np.arange(len(known)), part] += 1
    target /= target.sum(1, keepdims=True)
    x = np.c_[known, np.ones(len(known), np.float32)]
    w, mean, square, step = np.zeros((x.shape[1], parts)), 0.0, 0.0, 0
    for _ in range(12):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 512):
            rows = order[i:i + 512]
            z = x[rows] @ w
            p = np.exp(z - z.max(1, keepdims=True))
            slope = x[rows].T @ (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope * slope
            w -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    router = Router(w.astype(np.float32), parts)
    near = _nearest(held, known, min(k, len(known)))
    at = router.ranked(known, 1)[:, 0][near]
    place = np.argsort(router.ranked(held, parts), axis=1)
    found = np.sort(np.take_along_axis(place, at, axis=1).ravel())
    router.probes = int(found[min(len(found) - 1, int(np.ceil(recall * len(found))))]) + 1
    return router


def search(vectors: DataFrame, is_query: str, k: int = 20, sample_rows: int = 8_000, parts: int = 64,
           recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: (query_id, rank, vec_id, score).

    ``vectors`` has (vec_id, embedding); rows that meet the SQL condition ``is_query`` are queries,
    and all rows but the query's own are candidates.  Ties go to the smaller vec_id.  The router is
    fitted on at most ``sample_rows`` vectors.  Vectors that are null, zero, of another length than
    most, or hold null or non-finite components take no part, nor do rows without vec_id; of rows
    that repeat a vec_id the smallest vector counts.
    """
    spark = vectors.sparkSession
    usable = ("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
              " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", "embedding").where(usable)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = materialize(rows.where(F.size("embedding") == length.n).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                       .agg(F.min("embedding").alias("embedding")), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toPandas()
    router = fit(np.stack(sample["embedding"].to_numpy()), parts, k, recall)

    # Of equal vectors only the k + 1 smallest ids can be among the nearest, whatever the query, and
    # equal queries share one search.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = _routed(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                     .select("vec_id", "embedding"), router, 1)
    queries = rows.where(is_query)
    distinct = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    asked = _routed(distinct, router, router.probes)
    stored, asked = materialize(stored, "stored"), materialize(asked, "asked")
    # One row for each part: how many blocks its vectors and its queries make.
    n_stored, n_asked = ({r.part: 1 + r["count"] // BLOCK_ROWS for r in t.groupBy("part").count().collect()}
                         for t in (stored, asked))

    def block(counts: dict[int, int]):
        return F.element_at(F.lit([counts.get(p, 1) for p in range(len(router.weights[0]))]), F.col("part") + 1)

    own = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), block(counts) - 1))
    left = asked.withColumn("query_block", own % block(n_asked)).withColumn("block", every(n_stored))
    right = stored.withColumn("block", own % block(n_stored)).withColumn("query_block", every(n_asked))
    keys = ["part", "block", "query_block"]

    def meet(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        return best_matches(ask, have, k + 1)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        meet, "asked_id long, vec_id long, score double")
    order = [F.desc("score"), "vec_id"]
    top = found.withColumn("place", F.row_number().over(Window.partitionBy("asked_id").orderBy(*order))).where(
        F.col("place") <= k + 1).drop("place")
    members = queries.join(distinct.withColumnRenamed("vec_id", "asked_id"), "embedding").select(
        F.col("vec_id").alias("query_id"), "asked_id")
    return (members.join(top, "asked_id").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _routed(rows: DataFrame, router: Router, count: int) -> DataFrame:
    """Each vector once for each of its ``count`` most probable parts."""
    def parts(batches):
        for batch in batches:
            if len(batch):
                ranked = router.ranked(np.stack(batch["embedding"].to_numpy()), count)
                yield batch.assign(part=list(ranked))
    return rows.mapInPandas(parts, "vec_id long, embedding array<float>, part array<int>").withColumn(
        "part", F.explode("part"))


def best_matches(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``, by inner product, then vec_id."""
    out = []
    if len(queries) and len(vectors):
        q = np.stack(queries["embedding"].to_numpy()).astype(float)
        v = np.stack(vectors["embedding"].to_numpy()).astype(float)
        ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        longest = np.linalg.norm(v, axis=1).max()
        for i in range(0, len(q), 512):
            rough = q[i:i + 512] @ v.T
            # Matrix products may round equal vectors apart, so what comes near the limit is ranked
            # by a sum that is the same for equal vectors.
            limit = (np.partition(rough, -k, axis=1)[:, -k] if len(v) > k else np.full(len(rough), -np.inf))
            slack = 1e-12 * longest * np.linalg.norm(q[i:i + 512], axis=1)
            row, column = np.nonzero(rough >= (limit - slack)[:, None])
            score = (q[i + row] * v[column]).sum(1)
            order = np.lexsort((ids[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            keep = place < k
            out.append(pd.DataFrame({"asked_id": asked[i + row[keep]], "vec_id": ids[column[keep]],
                                     "score": score[keep]}))
    return pd.concat(out) if out else pd.DataFrame({"asked_id": [], "vec_id": [], "score": []}).astype(
        {"asked_id": "int64", "vec_id": "int64", "score": float})
