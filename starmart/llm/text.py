"""Words of whole text columns as NumPy arrays: spans and 64-bit hashes, many texts at a time.

The functions work on the UTF-8 bytes of an Arrow column, in runs of rows of a bounded size.  A
text longer than that bound is handled on its own.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Rows converted at a time.
ROWS = 1000
# Bytes hashed with one prefix sum; the tables of powers have this length.
WINDOW = 1 << 19
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = np.random.default_rng(2).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on between tasks, and what they keep for themselves is missing to the other processes of an executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(WINDOW + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return of(BASE), of(pow(BASE, -1, 1 << 64))


def row_blocks(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of rows that hold at most ``limit`` bytes, or one row.

    Row ``first + i`` is ``bytes[bounds[i]:bounds[i + 1]]``; a null is an empty text.
    """
    for start in range(0, len(column), ROWS):
        part = pc.fill_null(column.slice(start, ROWS).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield start + first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words: longest runs in a row without ``gaps``, by default ASCII white space."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    tails = bounds[1:][bounds[1:] > 0] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    power, inverse = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + WINDOW, "right"))
        if j <= i:  # a single word longer than the window
            digest = hashlib.blake2b(data[low:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        codes = CODES[data[low:ends[j - 1]]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * inverse[s])
        i = j
    return out


def shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, row after row, and the bounds of the rows in them.

    ASCII capitals count as small letters.  A row with fewer words gives one hash of all of them,
    a row without words none.
    """
    data = LOWER[data]
    starts, ends, row = word_spans(data, bounds)
    words = hash_spans(data, starts, ends)
    n_rows = len(bounds) - 1
    count = np.bincount(row, minlength=n_rows)
    begin = np.concatenate([[0], np.cumsum(count)])
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * FACTORS[k]
    whole = row[:len(runs)] == row[width - 1:]
    out, of = mix(runs[whole]), row[:len(runs)][whole]
    if (few := np.flatnonzero((count > 0) & (count < width))).size:
        short = np.array([(words[begin[r]:begin[r + 1]] * FACTORS[:count[r]]).sum() for r in few], np.uint64)
        short += FACTORS[32 + count[few]]
        order = np.argsort(np.concatenate([of, few]), kind="stable")
        out, of = np.concatenate([out, mix(short)])[order], np.concatenate([of, few])[order]
    return out, np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n_rows))])
