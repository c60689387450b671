"""Near-duplicate vectors by a pigeonhole join over low-dimensional blocks, confirmed by their exact cosine.

Vectors of length 1 with a cosine of at least c differ by a squared distance of at most 2 - 2c.  Once they are rotated and
split into blocks, at least one block must keep within its share of that distance.  So each block is joined on its own:
space is cut into cells, a vector lives in one cell and visits those within reach, and the pairs that keep the
budget are confirmed on the whole vectors.  Tasks put out link counts and groups, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from starmart.operators.graph import components
from starmart.session import materialize

BLOCKS = 4
# Vectors of a cell that meet in one task from each side, and vectors compared with them at a time.
TILE, STRIP = 4096, 256
# Vectors that tell where cells are cut.
SAMPLE = 10_000
KEYS = ["label", "block", "cell", "left_tile", "right_tile"]


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums of the rows, column by column: equal rows have equal sums wherever they are computed."""
    out = x[:, 0].copy()
    for i in range(1, x.shape[1]):
        out += x[:, i]
    return out


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, turned by random signs and a Hadamard transform; their width grows to a power of 2."""
    x = vectors / np.sqrt(_sums(vectors * vectors))[:, None]
    width = max(BLOCKS, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x * np.random.default_rng(4).choice([-1.0, 1.0], x.shape[1]), ((0, 0), (0, width - x.shape[1])))
    step = 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
        step *= 2
    return x / math.sqrt(width)


def cells(block: np.ndarray, cuts: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells and whether the row only visits the cell.

    Bit k of a cell says on which side of ``cuts[k]`` it lies.  A row visits the cells within ``budget`` that lie above
    its own at the first cut between them, so that two rows of different cells meet once.
    """
    above = block[:, :len(cuts)] > cuts
    gaps = (block[:, :len(cuts)] - cuts) ** 2
    row = np.arange(len(block))
    cell, away, guest = np.zeros(len(block), np.int64), np.zeros(len(block)), np.zeros(len(block), bool)
    for k in range(len(cuts)):
        crosses = (away + gaps[row, k] <= budget * (1 + 1e-6)) & (guest | ~above[row, k])
        there = (cell | (above[row, k].astype(np.int64) << k))
        row, cell, away, guest = (np.append(row, row[crosses]), np.append(there, there[crosses] ^ (1 << k)),
                                  np.append(away, (away + gaps[row, k])[crosses]), np.append(guest, np.ones(crosses.sum(), bool)))
    return row, cell, guest


def _places(embedding: Column, cuts: np.ndarray, budget: float) -> Column:
    """All (block, cell, guest) of each vector; ``cuts`` has a row for each block."""
    @F.pandas_udf("array<struct<block: int, cell: long, guest: boolean>>")
    def places(vectors: pd.Series) -> pd.Series:
        out = [[] for _ in range(len(vectors))]
        if len(vectors):
            parts = np.split(rotated(np.stack(vectors.to_numpy()).astype(float)), BLOCKS, axis=1)
            for b, part in enumerate(parts):
                for row, cell, guest in zip(*(x.tolist() for x in cells(part, cuts[b], budget))):
                    out[row].append({"block": b, "cell": cell, "guest": guest})
        return pd.Series(out)
    return places(embedding)


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of all links (a, b) the same, smallest group."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        if (apart := low < high).any():
            np.minimum.at(group, high[apart], low[apart])
            while (group[group] != group).any():
                group[:] = group[group]
        else:
            return


def linked(left: pd.DataFrame, right: pd.DataFrame, block: int, same_tile: bool, cosine: float) -> pd.DataFrame:
    """Links between two tiles of a cell that no earlier block finds: (id, links, part) for each linked vector.

    ``links`` counts the copies of its partners, and ``part`` is one vector of those that the links connect.
    """
    ids = np.append(left["id"].to_numpy(), right["id"].to_numpy())
    copies = np.append(left["copies"].to_numpy(), right["copies"].to_numpy())
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    u, v = (np.stack(t["embedding"].to_numpy()).astype(float) for t in (left, right))
    x, y = rotated(u), rotated(v)
    u, v = (w / np.sqrt(_sums(w * w))[:, None] for w in (u, v))
    size = x.shape[1] // BLOCKS
    budget = (2 - 2 * cosine) / BLOCKS * (1 + 1e-9)
    own = slice(block * size, (block + 1) * size)
    squares = _sums(y[:, own] ** 2)
    for start in range(0, len(x), STRIP):
        part = x[start:start + STRIP, own]
        near = _sums(part ** 2)[:, None] + squares - 2 * (part @ y[:, own].T) <= budget + 1e-9
        if same_tile:
            near &= ids[start:start + len(part), None] < ids[len(x):]
        rows, columns = np.nonzero(near)
        for at in range(0, len(rows), 1 << 16):
            i, j = start + rows[at:at + (1 << 16)], columns[at:at + (1 << 16)]
            for b in range(block + 1):
                other = slice(b * size, (b + 1) * size)
                inside = _sums((x[i, other] - y[j, other]) ** 2) <= budget
                i, j = (i[inside], j[inside]) if b == block else (i[~inside], j[~inside])
            good = (u[i] * v[j]).sum(1) >= cosine
            i, j = i[good], j[good] + len(x)
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            _joined(group, i, j)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "part": ids[group[found]]})


def near_duplicates(vectors: DataFrame, cosine: float) -> DataFrame:
    """Groups of near-duplicates: (vec_id, n_links, component_id), one row per row of ``vectors``.

    ``vectors`` has (vec_id, embedding, label).  Two vectors are linked if their labels are equal and not null and their
    cosine is at least ``cosine``; n_links counts the others that a vector is linked with, and component_id is the
    smallest vec_id that links lead to.  Vectors that are null, zero, of another length than most, or hold null or
    non-finite components are linked with nothing.  Rows that repeat a vec_id count as vectors of their own; those
    without vec_id take part but never name a group that has one.
    """
    usable = ("label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
              " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", "label", "embedding")
    length = rows.where(usable).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    # Equal vectors form one class; all further work is on classes.
    classes = materialize(
        rows.where(usable).where(F.size("embedding") == length.n).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), "classes")
    links = materialize(_links(classes, cosine), "links")
    groups = components(links.where("id <> part").select(F.col("id").alias("a"), F.col("part").alias("b")).distinct())
    named = groups.join(classes.select("id", "first_id"), "id")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.join(names, "component"), "id", "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    middle = np.median(rotated(np.stack(sample.to_numpy()).astype(float)), axis=0).reshape(BLOCKS, -1)
    # One cut for each doubling of the largest label beyond a tile.
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    cuts = middle[:, :max(0, math.ceil(math.log2(largest / TILE)))]
    places = materialize(
        classes.select("label", "id", "copies", "embedding",
                       F.explode(_places(F.col("embedding"), cuts, (2 - 2 * cosine) / BLOCKS)).alias("place"))
        .select("label", "id", "copies", "embedding", "place.*"), "cells")
    sizes = places.groupBy("label", "block", "cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / TILE).cast("int").alias("right_tiles"),
        F.ceil(F.count_if("guest") / TILE).cast("int").alias("guest_tiles")).where("right_tiles > 0")
    placed = places.join(sizes, ["label", "block", "cell"])
    own = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    # Vectors at home are compared with those of their own and of later tiles, guests with all at home.
    tile = (own % F.col("right_tiles")).cast("int")
    left = placed.withColumn("left_tile", F.when(F.col("guest"), -1 - (own % F.col("guest_tiles")).cast("int")).otherwise(tile)).withColumn(
        "right_tile", F.explode(F.sequence(F.greatest("left_tile", F.lit(0)), F.col("right_tiles") - 1)))
    right = placed.where("not guest").withColumn("right_tile", tile).withColumn(
        "left_tile", F.explode(F.sequence(-F.col("guest_tiles"), F.col("right_tile"))))

    def meet(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "links": [], "part": []}, dtype="int64")
        return linked(a, b, int(key[1]), key[3] == key[4], cosine)

    columns = [*KEYS, "id", "copies", "embedding"]
    # Both sides come from one table; new names for its columns tell them apart.
    homes = right.select(*columns).toDF(*columns)
    return left.select(*columns).groupBy(*KEYS).cogroup(homes.groupBy(*KEYS)).applyInPandas(
        meet, "id long, links long, part long")
