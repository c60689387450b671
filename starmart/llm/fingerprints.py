"""Order-independent document fingerprints that can be updated.

A fingerprint is a sum of one vector for each paragraph (line), so the order of paragraphs doesn't
matter, and adding or deleting a paragraph adds or subtracts its vector.  The first lanes sum a
cryptographic hash of the paragraph modulo 2^64: equal sums mean equal multisets of paragraphs.
The other lanes sum signs of the paragraph's word triples modulo 2^32; from them two fingerprints
tell how much wording their texts share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from starmart.llm.text import row_blocks, shingles

EXACT_LANES, LIKE_LANES, WORDS = 8, 256, 3
EXACT_BYTES, NEWLINE = 8 * EXACT_LANES, 10


def lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact (uint64) and the likeness (int32) lanes of each text; a null is an empty text."""
    exact = np.zeros((len(column), EXACT_LANES), np.uint64)
    like = np.zeros((len(column), LIKE_LANES), np.int32)
    for first, data, bounds in row_blocks(column):
        n_rows = len(bounds) - 1
        breaks = np.flatnonzero(data == NEWLINE)
        edges = np.sort(np.concatenate([bounds, breaks + 1]))
        paragraphs = 1 + np.diff(np.searchsorted(breaks, bounds))
        row = np.repeat(np.arange(n_rows), paragraphs)
        # All but the last paragraph of a text end with a line break, which isn't part of them.
        ends = edges[1:] - 1
        ends[np.cumsum(paragraphs) - 1] += 1
        raw = data.tobytes()
        digests = b"".join(hashlib.blake2b(raw[s:e], digest_size=EXACT_BYTES).digest()
                           for s, e in zip(edges[:-1].tolist(), ends.tolist()))
        np.add.at(exact, first + row, np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES))
        hashed, at = shingles(data, edges, WORDS)
        lane = np.repeat(row, np.diff(at)) * LIKE_LANES + (hashed & np.uint64(LIKE_LANES - 1)).astype(np.int64)
        sign = 1.0 - 2.0 * (hashed >> np.uint64(63)).astype(float)
        sums = np.bincount(lane, sign, n_rows * LIKE_LANES).astype(np.int64)
        like[first:first + n_rows] = sums.reshape(-1, LIKE_LANES).astype(np.int32)
    return exact, like


def pack_lanes(exact: np.ndarray, like: np.ndarray) -> list[bytes]:
    """Fingerprints as bytes, little-endian, exact lanes first."""
    both = np.concatenate([exact.astype("<u8").view(np.uint8), like.astype("<i4").view(np.uint8)], axis=1)
    return [row.tobytes() for row in both]


def unpack_lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lanes of fingerprints that hold no null."""
    both = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return (np.ascontiguousarray(both[:, :EXACT_BYTES]).view("<u8"),
            np.ascontiguousarray(both[:, EXACT_BYTES:]).view("<i4"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as binary; null and empty texts have the same."""
    @F.arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(pack_lanes(*lanes(texts)), pa.binary())
    return fingerprints(text)


def add_fingerprints(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of both texts' paragraphs together; with ``sign`` -1, of those left without ``right``'s."""
    @F.arrow_udf("binary")
    def summed(a: pa.Array, b: pa.Array) -> pa.Array:
        (ax, al), (bx, bl) = unpack_lanes(a), unpack_lanes(b)
        return pa.array(pack_lanes(ax + bx if sign > 0 else ax - bx, al + bl if sign > 0 else al - bl), pa.binary())
    return summed(left, right)


def likeness(left: Column, right: Column) -> Column:
    """The share of wording that two fingerprints have in common, 0 to 1.

    It estimates twice the common word triples over those of both texts, with an error of some 0.06.
    Equal fingerprints give exactly 1.
    """
    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        (ax, al), (bx, bl) = unpack_lanes(a), unpack_lanes(b)
        al, bl = al.astype(float), bl.astype(float)
        size = (al * al).sum(1) + (bl * bl).sum(1)
        share = 2 * (al * bl).sum(1) / np.maximum(size, 1)
        return pa.array(np.where((ax == bx).all(1), 1.0, np.clip(share, 0, 1)))
    return alike(left, right)
