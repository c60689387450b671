"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

Two permutations give all coordinates of a signature: the first scatters the shingles over a large
ring, the second ranks the places of the ring, and coordinate k is the smallest rank after the ring
has turned by k places.  Bands of coordinates bring similar documents together, and every link is
confirmed by the exact similarity of the full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, functions as F

from starmart.operators.graph import components
from starmart.llm.text import FACTORS, give_back_memory, mix, row_blocks, shingles
from starmart.session import materialize

# With 48 bands of 7 coordinates, documents that share 80% of their shingles meet with a
# probability of 0.99999, and those that share a third with less than 0.03.
BANDS, ROWS = 48, 7
RING_BITS = 22
# One bit of each of so many coordinates, in words of 64, estimates a similarity of 0.8 within 0.02.
BITS = 1024
SKETCH = [f"w{i}" for i in range(BITS // 64)]
# A pair is worth its full sets if it comes within four times that error.
ERRORS = 4


@lru_cache(1)
def _ring(length: int) -> np.ndarray:
    """Ranks of the places of the ring; row i holds those of places i to i + length."""
    ranks = np.random.default_rng(3).permutation(1 << RING_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate([ranks, ranks[:length]]), length)


def signature(hashes: np.ndarray, length: int = BITS) -> np.ndarray:
    """The circulant MinHash signature of a set of at least one 64-bit hash."""
    place = (mix(hashes ^ FACTORS[60]) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    ring = _ring(length)
    return np.min([ring[place[i:i + 256]].min(0) for i in range(0, len(place), 256)], axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = coordinates[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * FACTORS[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64) * FACTORS[61]).view(np.int64)


def _sets(column: pa.Array, width: int):
    """The sorted shingle set of each text."""
    for _, data, bounds in row_blocks(column):
        hashes, at = shingles(data, bounds, width)
        for i in range(len(bounds) - 1):
            yield np.unique(hashes[at[i]:at[i + 1]])


def sketches(text: Column, width: int) -> Column:
    """Size of the shingle set, a 128-bit hash of it in two halves, its band keys and then its bits."""
    @F.arrow_udf("struct<n: long, a: long, b: long, bands: array<long>>")
    def sketched(texts: pa.Array) -> pa.Array:
        n, a, b, bands, at = [], [], [], [], [0]
        for s in _sets(texts, width):
            n.append(len(s))
            a.append(int(mix(s ^ FACTORS[62]).sum().view(np.int64)))
            b.append(int(mix(s ^ FACTORS[63]).sum().view(np.int64)))
            if len(s):
                coordinates = signature(s)
                bits = np.packbits((coordinates & 1).astype(np.uint8)).view(np.int64)
                bands += [band_keys(coordinates), bits]
            at.append(at[-1] + (BANDS + len(SKETCH)) * bool(len(s)))
        flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
        keys = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat))
        give_back_memory()
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), keys], ["n", "a", "b", "bands"])
    return sketched(text)


def shingle_sets(text: Column, width: int) -> Column:
    """The shingle set of each text, as an array of hashes."""
    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        found = list(_sets(texts, width))
        at = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
        flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
        del found
        give_back_memory()
        return pa.ListArray.from_arrays(pa.array(at), pa.array(flat))
    return sets(text)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: (doc_id, n_shingles, component_id), one row per document.

    ``docs`` has (doc_id, text).  Two documents are linked if their sets of ``width``-word shingles
    share at least ``percent`` of all shingles in either; component_id is the smallest doc_id
    that links lead to.  Texts without words have an empty set and are linked with nothing.  Rows
    without doc_id take part, but never name a group that has a doc_id.
    """
    rows = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketches(F.col("text"), width).alias("s"))
                       .select("doc_id", "text_hash", "s.*"), "sketches")
    # Documents with equal sets form one class; all further work is on classes.
    classes = materialize(
        rows.where("n > 0").groupBy("a", "b", "n")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash", "bands")).alias("one"))
        .select(F.monotonically_increasing_id().alias("id"), "a", "b", "n", "first_id", "one.*"), "classes")
    members = classes.select("id", "n", F.explode(F.slice("bands", 1, BANDS)).alias("band"))

    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(sizes, "band"), "shared")
    # In each band the member that met most others is the hub: copies gather around their common source.
    central = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    shared = shared.select("band", "id", "n").join(central, "id")
    hubs = shared.groupBy("band").agg(F.max(F.struct("weight", "id", "n")).alias("hub"))
    met = materialize(shared.join(hubs, "band").select("band", "id", "n", F.col("hub.id").alias("hub"),
                                                       F.col("hub.n").alias("hub_n")), "met")
    similar_size = f"100 * least(n, {{0}}) >= {percent} * greatest(n, {{0}})"
    tried = materialize(met.where("id <> hub").where(similar_size.format("hub_n"))
                        .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct(), "pairs")
    # Full sets are needed only of documents that met another one.
    wanted = met.select("id").distinct().join(classes.select("id", "doc_id", "text_hash"), "id")
    key = F.coalesce("doc_id", F.lit(-1)).alias("doc_key")
    sets = materialize(
        docs.select(key, F.xxhash64("text").alias("text_hash"), "text")
        .join(wanted.select("id", key, "text_hash").hint("shuffle_hash"), ["doc_key", "text_hash"])
        .select("id", shingle_sets(F.col("text"), width).alias("shingles")), "sets")

    links = confirmed(tried, sets, percent)
    groups = components(links)
    # A hub may miss links between other members.  Where a band still holds several groups, members of
    # different groups are compared as well, if their bits leave a chance.
    now = met.join(groups, "id", "left").select("band", "id", "n", F.coalesce("component", "id").alias("component"))
    split = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    bits = classes.select("id", F.slice("bands", 1, BANDS).alias("bands"), *[F.col("bands")[BANDS + i].alias(w) for i, w in enumerate(SKETCH)])
    open_bands = materialize(now.join(split.select("band"), "band").join(bits, "id"), "open")
    x, y = open_bands.alias("x"), open_bands.alias("y")
    equal = (1 + percent / 100) / 2
    apart = BITS * (1 - equal) + ERRORS * (BITS * equal * (1 - equal)) ** 0.5
    differing = " + ".join(f"bit_count(x.{w} ^ y.{w})" for w in SKETCH)
    chance = F.expr(f"x.band = y.band and x.id > y.id and x.component <> y.component and "
                    f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and {differing} <= {apart} "
                    # Each pair comes once, from the first of the bands it shares.
                    "and array_min(array_intersect(x.bands, y.bands)) = x.band")
    more = x.join(y, chance).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = more.join(tried, ["a", "b"], "left_anti")
    late = confirmed(materialize(more, "pairs"), sets, percent)
    if not late.isEmpty():
        groups = components(links.unionAll(late))
    named = groups.join(classes.select("id", "first_id"), "id")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.select("id", "a", "b", "n", "first_id").join(
        named.select("id", "component").join(names, "component").select("id", "component_id"), "id", "left")
    found = found.select("a", "b", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.select("doc_id", "a", "b", "n").join(found, ["a", "b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return materialize(both.where(f"100 * common >= {percent} * (total - common)").select("a", "b").distinct(), "links")
