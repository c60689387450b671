"""Exact ranked search for texts, with ball trees over sparse term vectors.

A document is a vector with one integer for each term of the items searched for, and its score for an item is an inner
product.  Documents that share their heaviest terms are brought together and form subtrees of balls: a centre, and a
radius that holds all vectors below.  No document in a ball scores more than the inner product with its centre plus the
radius times the item's length.  Sparse vectors lie far apart in terms that an item doesn't have, so a ball also has a
radius along each term, which bounds the same score by the item's own terms.  Each item visits the most promising balls
first and stops once no ball can beat what it has.  Scores are then computed in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.text import LOWER, hash_spans, row_blocks, word_spans
from starmart.session import materialize

# Bytes between terms: ASCII but letters and digits.
GAPS = np.ones(256, bool)
GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False
# Terms of all items answered in one pass over the documents.
BLOCK_TERMS = 50_000
# Documents that give every item a first limit.
SAMPLE = 20_000
# Vector entries in a subtree, and documents in a leaf.
TREE_ENTRIES, LEAF = 400_000, 32
RESULT = "item int, doc_id long, score long"


def term_counts(text: Column) -> Column:
    """Number of terms in a text, and its different terms, as hashes, with their counts.

    Terms are runs of letters, digits and characters outside ASCII; only A to Z are lower-cased.
    """
    @F.arrow_udf("struct<n: long, terms: array<long>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        lengths, terms, counts, sizes = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [[0]]
        for _, data, bounds in row_blocks(texts):
            data = LOWER[data]
            starts, ends, row = word_spans(data, bounds, GAPS)
            words = hash_spans(data, starts, ends).view(np.int64)
            order = np.lexsort([words, row])
            words, row = words[order], row[order]
            first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[:len(words)])
            lengths.append(np.bincount(row, minlength=len(bounds) - 1))
            terms.append(words[first])
            counts.append(np.diff(np.append(first, len(words))).astype(np.int32))
            sizes.append(np.bincount(row[first], minlength=len(bounds) - 1))
        at = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        lengths = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(lengths), pa.ListArray.from_arrays(at, pa.array(np.concatenate(terms))),
             pa.ListArray.from_arrays(at, pa.array(np.concatenate(counts)))], ["n", "terms", "counts"])
    return counted(text)


class Vectors:
    """Sparse vectors: entries ``at[i]`` to ``at[i + 1]`` are the terms and values of document i; none is empty."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, at: np.ndarray, ids: np.ndarray):
        self.terms, self.values, self.at, self.ids = terms, values, at, ids

    def take(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.at)[rows]
        at = np.append(0, np.cumsum(size))
        entries = np.repeat(self.at[rows] - at[:-1], size) + np.arange(at[-1])
        return Vectors(self.terms[entries], self.values[entries], at, self.ids[rows])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.at[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        part = slice(self.at[row], self.at[row + 1])
        out[self.terms[part]] = self.values[part]
        return out


class BallTree:
    """Balls over documents: ``centres``, ``radii``, radii along each term, and the two halves or the vectors below."""

    def __init__(self, vectors: Vectors, width: int):
        self.width, self.centres, self.radii, self.along, self.below = width, [], [], [], []
        self._grow(vectors)
        # One row for each term, so that an item reads only its own.
        self.centres, self.along, self.radii = np.array(self.centres).T.copy(), np.array(self.along).T.copy(), np.array(self.radii)

    def _grow(self, own: Vectors) -> int:
        values = own.values.astype(float)
        centre = np.bincount(own.terms, values, self.width) / len(own.ids)
        squares = np.add.reduceat(values * values, own.at[:-1])
        away = squares - 2 * own.dot(centre) + centre @ centre
        # The sums may round low by far less than this share of the squares.
        radius = math.sqrt(max(0.0, away.max()) + 1e-12 * (squares.max() + centre @ centre))
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(radius)
        # Items have no negative terms, so only what lies above the centre counts.
        top = np.zeros(self.width)
        np.maximum.at(top, own.terms, values)
        self.along.append(top - centre)
        self.below.append(own)
        if len(own.ids) > LEAF:
            one = own.dense(int(away.argmax()), self.width)
            other = own.dense(int((squares - 2 * own.dot(one)).argmax()), self.width)
            order = np.argsort(own.dot(other - one), kind="stable")
            half = len(order) // 2
            self.below[node] = (self._grow(own.take(order[:half])), self._grow(own.take(order[half:])))
        return node

    def best(self, terms: np.ndarray, counts: np.ndarray, found: list[tuple[int, int]], limit: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc_id) of ``found`` and the documents here that reach ``limit``, best first."""
        length = math.sqrt(float(counts @ counts))
        bounds = (counts @ self.centres[terms] + np.minimum(length * self.radii, counts @ self.along[terms])) * (1 + 1e-9)
        wanted = None
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= limit:
            below = self.below[heapq.heappop(queue)[1]]
            if isinstance(below, tuple):
                for node in below:
                    heapq.heappush(queue, (-bounds[node], node))
                continue
            if wanted is None:
                wanted = np.zeros(self.width, np.int64)
                wanted[terms] = counts
            scores = below.dot(wanted)
            good = np.flatnonzero(scores >= limit)
            if len(good):
                found = sorted(found + list(zip((-scores[good]).tolist(), below.ids[good].tolist())),
                               key=lambda x: (x[0], x[1] is None, x[1]))[:k]
                if len(found) == k:
                    limit = max(limit, -found[-1][0])
        return found


def _searched(vectors: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], limits: np.ndarray, width: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item, as far as they reach the item's limit."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[] for _ in items]
        for batch in batches:
            terms, values = batch["terms"].flatten().to_numpy(), batch["scores"].flatten().to_numpy()
            at = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy())).astype(np.int64)
            ids = np.array(batch["doc_id"].to_pylist(), object)
            whole, first = Vectors(terms, values, at, ids), 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(at, at[first] + TREE_ENTRIES, "right")) - 1)
                tree = BallTree(whole.take(np.arange(first, last)), width)
                for i, (wanted, counts) in enumerate(items):
                    full = len(found[i]) == k
                    limit = max(int(limits[i]), -found[i][-1][0] if full else 1)
                    found[i] = tree.best(wanted, counts, found[i], limit, k)
                first = last
        rows = [(i, doc, -score) for i, best in enumerate(found) for score, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["item", "doc_id", "score"])
    return vectors.select("doc_id", "terms", "scores").mapInArrow(search, RESULT)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of the highest scores above 0 for each item: (item_id, rank, doc_id, score).

    ``docs`` has (doc_id, text) and ``items`` (item_id, text).  A term weighs the more the fewer documents hold it, and
    counts less the more often it repeats in a document and the longer the document is.  Equal scores rank by doc_id, those
    without doc_id last.  Every row of either table counts for itself, also where ids repeat; null and empty texts have no
    terms and match nothing.  Items are answered in blocks of a bounded number of terms.
    """
    spark = docs.sparkSession
    index = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), term_counts(F.col("text")).alias("t"))
                        .select("doc_id", "t.*").where("n > 0"), "terms")
    asked = materialize(items.select("item_id", term_counts(F.col("text")).alias("t")).select("item_id", "t.*").where("n > 0"), "items")
    n_docs, n_terms = index.agg(F.count("*"), F.sum("n")).first()
    n_asked = asked.agg(F.sum(F.size("terms"))).first()[0]
    result = spark.createDataFrame([], asked.select("item_id").schema).selectExpr(
        "item_id", "0 as rank", "0L as doc_id", "0L as score")
    if not n_docs or not n_asked:
        return result
    blocks = -(-n_asked // BLOCK_TERMS)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                          f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
            found = _search_block(index, rows, n_docs, n_terms, k)
            result = result.unionAll(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return result


def _search_block(index: DataFrame, rows: list, n_docs: int, n_terms: int, k: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([r.terms for r in rows]).astype(np.int64))
    width = len(vocabulary)

    @F.arrow_udf("struct<terms: array<int>, counts: array<int>>")
    def known(terms: pa.Array, counts: pa.Array) -> pa.Array:
        flat, size = terms.flatten().to_numpy(), terms.value_lengths().to_numpy()
        place = np.minimum(np.searchsorted(vocabulary, flat), width - 1)
        keep = vocabulary[place] == flat
        row = np.repeat(np.arange(len(size)), size)[keep]
        at = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=len(size)))).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(at, pa.array(place[keep].astype(np.int32))),
             pa.ListArray.from_arrays(at, pa.array(counts.flatten().to_numpy()[keep]))], ["terms", "counts"])

    docs = materialize(index.select("doc_id", "n", known("terms", "counts").alias("t")).select("doc_id", "n", "t.*")
                       .where(F.size("terms") > 0), "known-terms")
    # At most one row for each term of the block.
    holders = docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(width, np.int64)
    for r in holders:
        weights[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))

    @F.arrow_udf("struct<lead: long, scores: array<long>>")
    def weighed(terms: pa.Array, counts: pa.Array, length: pa.Array) -> pa.Array:
        flat, size = terms.flatten().to_numpy(), terms.value_lengths().to_numpy()
        tf = counts.flatten().to_numpy().astype(np.int64)
        score = weights[flat] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length.to_numpy(), size)))
        at = np.append(0, np.cumsum(size))
        # The two heaviest terms tell documents of one kind.
        order = np.lexsort([-score, np.repeat(np.arange(len(size)), size)])
        first, second = flat[order[at[:-1]]].astype(np.int64), flat[order[np.minimum(at[:-1] + 1, at[1:] - 1)]]
        return pa.StructArray.from_arrays(
            [pa.array(first * width + second), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(score))],
            ["lead", "scores"])

    length = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L")
    vectors = docs.select("doc_id", "terms", weighed("terms", "counts", length).alias("w")).select("doc_id", "terms", "w.*")
    place = {int(t): i for i, t in enumerate(vocabulary)}
    items = [(np.array([place[t] for t in r.terms]), np.array(r.counts, np.int64)) for r in rows]
    # The k-th best of some documents is a limit that the k-th best of all can't stay below.
    share = max(1, n_docs // SAMPLE)
    some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    limits = np.ones(len(items), np.int64)
    for r in _ranked(_searched(some, items, limits, width, k), k).where(F.col("rank") == k).select("item", "score").collect():
        limits[r.item] = r.score
    together = vectors.repartitionByRange("lead", F.xxhash64("doc_id")).sortWithinPartitions("lead")
    return _ranked(_searched(together, items, limits, width, k), k)
