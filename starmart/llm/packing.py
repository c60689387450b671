"""Packing tokenised documents into sequences of one length, without padding and with few cuts.

Each task packs its documents in large blocks.  Whole windows are cut off long documents first.  Of
what remains, the lengths form a histogram; all combinations of two or three lengths that fill a
window exactly are enumerated, non-negative least squares finds how often to repeat each so that
the histogram is used up, and the rounded solution packs whole pieces.  Pieces left over fill
further windows greedily, largest first, and only there a piece may be cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from functools import cached_property, lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from starmart.llm.text import LOWER, give_back_memory, hash_spans, row_blocks, word_spans

# Punctuation that never joins the letters before it in one token.
MARKS = np.zeros(256, bool)
MARKS[list(b".,!*&$%#|")] = True
# ASCII letters; with the lead byte 0xC3, UTF-8 has the accented ones of Western Europe and two signs.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True


class WordTokenizer:
    """Token ids of whole columns for a tokenizer that drops white space and never joins words.

    Texts repeat their words, so each word is tokenised once and then looked up.
    """

    def __init__(self, definition: str, remembered: int = 600_000):
        self.definition, self.remembered = definition, remembered
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __getstate__(self):
        return {"definition": self.definition, "remembered": self.remembered}

    def __setstate__(self, state):
        self.__init__(**state)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def ends_word(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        out = np.zeros(max(vocabulary.values()) + 1, bool)
        out[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        return out

    def _learn(self, words: list[str], keys: list[int]) -> None:
        # A word of Latin letters ends with exactly one token that closes a word, so many can be
        # tokenised as one text.
        plain = [w.isalpha() and (w.isascii() or max(w) < "\u0180") for w in words]
        joined = self.tokenizer.encode(" ".join(compress(words, plain)), add_special_tokens=False).ids
        joined = np.array(joined, np.int32)
        cuts = np.flatnonzero(self.ends_word[joined]) + 1
        if len(cuts) != sum(plain):
            plain, joined, cuts = [False] * len(words), joined[:0], cuts[:0]
        others = [not p for p in plain]
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(list(compress(words, others)), add_special_tokens=False)]
        first = len(self.ends) - 1
        self.places.update(zip(chain(compress(keys, plain), compress(keys, others)), range(first, first + len(keys))))
        self.ids = np.concatenate([self.ids, joined, np.fromiter(chain.from_iterable(rest), np.int32)])
        lengths = np.concatenate([np.diff(cuts, prepend=0), np.array([len(x) for x in rest], np.int64)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows after one another, and the bounds of the rows in them."""
        starts, ends, row = word_spans(data, bounds)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        folded = data
        # Only special tokens tell capitals from small letters and join them with punctuation.
        if b"<|" not in data.tobytes():
            folded = LOWER[data]
            # Words split off the punctuation after them, so that fewer different ones remain.
            letter = LETTERS[data]
            letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            extra = np.flatnonzero(MARKS[data[1:]] & letter[:-1]) + 1
            extra = extra[~np.isin(extra, bounds)]
            starts, ends = np.sort(np.concatenate([starts, extra])), np.sort(np.concatenate([ends, extra]))
            row = np.searchsorted(bounds, starts, "right") - 1
        inverse, keys = pd.factorize(hash_spans(folded, starts, ends))
        first = np.empty(len(keys), np.int64)
        first[inverse[::-1]] = np.arange(len(inverse))[::-1]
        if len(self.places) > self.remembered:
            self._forget()
        known = keys.tolist()
        if new := [i for i, k in enumerate(known) if k not in self.places]:
            at, raw = first[new], folded.tobytes()
            words = [raw[s:e].decode("utf-8") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            self._learn(words, [known[i] for i in new])
        place = np.fromiter(map(self.places.__getitem__, known), np.int64, len(known))[inverse]
        begin = self.ends[place]
        length = self.ends[place + 1] - begin
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(row, np.arange(len(bounds)))]


@lru_cache(1)
def combinations(window: int) -> np.ndarray:
    """All ways to fill a window with two or three lengths, as columns; 0 stands for no third."""
    pairs = np.arange(1, window // 2 + 1)
    out = [np.stack([np.zeros_like(pairs), pairs, window - pairs])]
    for a in range(1, window // 3 + 1):
        b = np.arange(a, (window - a) // 2 + 1)
        out.append(np.stack([np.full_like(b, a), b, window - a - b]))
    return np.concatenate(out, axis=1).astype(np.int32)


def repeat_counts(histogram: np.ndarray, steps: int = 25) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and non-negative repeat counts whose lengths come near the histogram.

    ``histogram[n]`` counts the pieces of length n; its size is the window's.  The least squares
    problem is solved by multiplicative updates, which keep every count non-negative.
    """
    fill = combinations(len(histogram))
    there = histogram > 0
    there[0] = True
    fill = fill[:, there[fill].all(0)]
    goal = histogram.astype(float)
    goal[0] = 0
    pull = goal[fill].sum(0)
    uses = np.maximum(1, sum(np.bincount(f, minlength=len(goal)) for f in fill))
    x = (goal / uses)[fill[1:]].min(0)
    for _ in range(steps):
        now = sum(np.bincount(f, x, len(goal)) for f in fill)
        now[0] = 0
        x *= pull / np.maximum(now[fill].sum(0), 1e-12)
    return fill, x


def whole_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Round the repeat counts: (lengths, repeats) that use no length more often than there is."""
    left, out = histogram.copy(), []
    fill, x = repeat_counts(histogram)
    order = np.argsort(-x, kind="stable")
    while len(order):
        before = len(out)
        for i in order[:20_000]:
            lengths = [int(n) for n in fill[:, i] if n]
            repeats = min(int(left[n]) // lengths.count(n) for n in lengths)
            if repeats := min(repeats, max(1, round(float(x[i])))):
                out.append((tuple(lengths), repeats))
                for n in lengths:
                    left[n] -= repeats
        there = left > 0
        there[0] = True
        order = order[there[fill[:, order]].all(0)]
        if len(out) == before:
            order = order[20_000:]
    return out


class Packer:
    """Packs pieces (document number, start, length) into numbered sequences."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: list[tuple[int, int, int]] = []
        self.placed: list[tuple[int, int, int, int, int]] = []

    def add(self, document: int, length: int) -> None:
        whole = length - length % self.window
        for start in range(0, whole, self.window):
            self._emit([(document, start, self.window)])
        if length > whole:
            self.pool.append((document, whole, length - whole))

    def _emit(self, pieces: list[tuple[int, int, int]]) -> None:
        offset = 0
        for document, start, length in pieces:
            self.placed.append((document, start, length, self.sequence, offset))
            offset += length
        self.sequence += 1

    def pack(self, last: bool) -> None:
        """Pack the pool; less than a window stays in it, unless this is the last block."""
        by_length: dict[int, list] = defaultdict(list)
        for piece in self.pool:
            by_length[piece[2]].append(piece)
        histogram = np.zeros(self.window, np.int64)
        for n, pieces in by_length.items():
            histogram[n] = len(pieces)
        for lengths, repeats in whole_windows(histogram):
            for _ in range(repeats):
                self._emit([by_length[n].pop() for n in lengths])
        lengths = sorted(n for n, pieces in by_length.items() if pieces)

        def take(at: int) -> tuple[int, int, int]:
            n = lengths[at]
            piece = by_length[n].pop()
            if not by_length[n]:
                lengths.pop(at)
            return piece

        row, room = [], self.window
        while lengths:
            at = bisect_right(lengths, room) - 1
            document, start, length = take(max(at, -1))
            if length > room:  # nothing fits: cut the longest
                if not by_length[length - room]:
                    insort(lengths, length - room)
                by_length[length - room].append((document, start + room, length - room))
                length = room
            row.append((document, start, length))
            room -= length
            if not room:
                self._emit(row)
                row, room = [], self.window
        self.pool = row
        if last:
            self._emit_rest()

    def _emit_rest(self) -> None:
        """Lay out the last tokens in sequences whose lengths are powers of two, largest first."""
        rest = self.window - 1 & sum(p[2] for p in self.pool)
        pieces = self.pool[::-1]
        while rest:
            room = 1 << rest.bit_length() - 1
            rest -= room
            row = []
            while room:
                document, start, length = pieces.pop()
                if length > room:
                    pieces.append((document, start + room, length - room))
                    length = room
                row.append((document, start, length))
                room -= length
            self._emit(row)
        self.pool = []


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, keep_ids: bool = True,
         block_tokens: int = 8_000_000) -> DataFrame:
    """Pieces of documents (doc_id, text) in sequences of ``window`` ids, a power of two.

    Each row is a run of a document's ids: doc_id, start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset (its
    place in the sequence) and, with ``keep_ids``, the ids.  ``end_id`` closes every document; a null
    or empty text is that id alone.  Every sequence is full, but for at most log2(window) of each
    task, whose lengths are smaller powers of two.  Repeated documents are packed as often as they
    occur, and an empty table gives no rows.  Other columns are ignored.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
             ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    kinds += [("ids", pa.list_(pa.int32()))] * keep_ids

    def packed(batches):
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        number = tokens = 0

        def rows() -> pa.RecordBatch:
            placed, packer.placed = packer.placed, []
            parts = [held[d][1][start:start + n] for d, start, n, _, _ in placed]
            columns = [[held[p[0]][0] for p in placed], [p[1] for p in placed], [p[2] for p in placed],
                       [zlib.crc32(x) for x in parts], [len(held[p[0]][1]) for p in placed],
                       [p[3] for p in placed], [p[4] for p in placed]]
            arrays = [pa.array(c, t) for c, (_, t) in zip(columns, kinds)]
            if keep_ids:
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
                flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)))
            for d in held.keys() - {p[0] for p in packer.pool}:
                del held[d]
            return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in kinds])

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, data, bounds in row_blocks(batch.column("text")):
                ids, at = words.encode(data, bounds)
                for i in range(len(bounds) - 1):
                    held[number] = names[first + i], np.append(ids[at[i]:at[i + 1]], np.int32(end_id)).astype("<i4")
                    packer.add(number, len(held[number][1]))
                    tokens += len(held[number][1])
                    number += 1
                if tokens >= block_tokens:
                    packer.pack(last=False)
                    yield rows()
                    tokens = 0
                    give_back_memory()
        packer.pack(last=True)
        yield rows()
        held.clear()
        words._forget()
        give_back_memory()

    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name, _ in kinds)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, schema)
