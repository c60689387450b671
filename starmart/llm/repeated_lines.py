"""Removing passages that an earlier document already has, within lines and across them.

A passage is repeated where each of its runs of 50 words is.  Prefix doubling names the runs: the name of 2k words
comes from the names of their halves, and equal runs have equal names.  To name and compare all of them would
move many times the corpus, so each run first gets an anchor, the smallest name among the shorter runs in it.
Equal runs have equal anchors, and neighbours mostly share theirs.  Such neighbours form a stretch, one for some
twenty words.  Equal stretches, as inside copies, are compared as a whole.  Only where an anchor has different ones, at
the edges of passages, are runs named and compared one by one, and then those of the first of equal stretches.
All copies of a run but the first are deleted; overlapping ones join into maximal passages.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from starmart.llm.text import FACTORS, give_back_memory, hash_spans, mix, row_blocks, word_spans
from starmart.session import delete_folder, materialize

NEWLINE = 10
RUNS = "array<struct<first_line: long, last_line: long, lines: long, words: long>>"


def _key():
    """Documents in order; rows that repeat both id and text are one document."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc")


def _doubled(x: np.ndarray, width: int, both: Callable) -> np.ndarray:
    """A value for each run of ``width`` items, from those of two shorter runs that cover it."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x = both(x[:max(0, len(x) - step)], x[step:])
        reach += step
    return x


def _part(width: int) -> int:
    """Words of the shorter runs that name and anchor a run of ``width`` words."""
    return max(1, width // 3)


def _part_names(words: np.ndarray, width: int, lane: int = 0) -> np.ndarray:
    return _doubled(words, _part(width), lambda a, b: mix(a * FACTORS[lane] + b))


def _names(parts: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Names of the runs of ``width`` words that begin ``at`` these words, from the names of the shorter runs that cover them."""
    part = _part(width)
    names = parts[at]
    for step in range(part, width, part):
        names = mix(names * FACTORS[2] + parts[at + min(step, width - part)])
    return names


def _counted(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` numbers in a row from each ``first`` on."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _lists(values: pa.Array, counts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], *counts]).cumsum().astype(np.int32)), values)


def _spans_in(lists: pa.Array, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts, the first runs and the numbers of runs in lists of (at, n), one list for each text; ``row`` has the text of each word."""
    own = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    at, n = (lists.flatten().field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("at", "n"))
    return own, np.searchsorted(row, own) + at, n


def stretches_of(texts: pa.Array, width: int) -> pa.Array:
    """The stretches of each text: anchor, number of the first word, number of runs, and a hash of all their words."""
    found, counts = [[np.zeros(0, t)] for t in (np.uint64, np.int64, np.int64, np.uint64)], []
    for _, data, bounds in row_blocks(texts):
        starts, ends, row = word_spans(data, bounds)
        parts = _part_names(hash_spans(data, starts, ends), width)
        anchors = _doubled(parts, width - _part(width) + 1, np.minimum)
        whole = row[:len(anchors)] == row[width - 1:]
        new = whole.copy()
        new[1:] &= (anchors[1:] != anchors[:-1]) | (row[1:len(anchors)] != row[:max(0, len(anchors) - 1)])
        first = np.flatnonzero(new)
        size = np.add.reduceat(whole, first, dtype=np.int64) if len(first) else first
        # The first and the last run hold all words of a stretch, unless it has more runs than a run has words.
        h = mix(_names(parts, first, width) * FACTORS[3] + _names(parts, first + size - 1, width) * FACTORS[4] + size.astype(np.uint64))
        if (long := np.flatnonzero(size > width)).size:
            order = _counted(np.zeros(len(long), np.int64), size[long]).astype(np.uint64)
            names = mix(_names(parts, _counted(first[long], size[long]), width) + order * FACTORS[3])
            h[long] = np.add.reduceat(names, np.cumsum(size[long]) - size[long])
        for column, values in zip(found, (anchors[first], first - np.searchsorted(row, row[first]), size, h)):
            column.append(values)
        counts.append(np.bincount(row[first], minlength=len(bounds) - 1))
    anchor, at, size, h = map(np.concatenate, found)
    return _lists(pa.StructArray.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(h.view(np.int64))],
        ["anchor", "at", "n", "h"]), counts)


def runs_of(texts: pa.Array, stretches: pa.Array, width: int) -> pa.Array:
    """Place and name of each run of ``width`` words in the ``stretches`` of each text, ``n`` runs from the word ``at`` on."""
    ats, names, checks, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
    for top, data, bounds in row_blocks(texts):
        starts, ends, row = word_spans(data, bounds)
        words = hash_spans(data, starts, ends)
        own, first, n = _spans_in(stretches.slice(top, len(bounds) - 1), row)
        runs, own = _counted(first, n), np.repeat(own, n)
        ats.append(runs - np.searchsorted(row, own))
        names.append(_names(_part_names(words, width), runs, width))
        checks.append(_names(_part_names(mix(words), width, 1), runs, width))
        counts.append(np.bincount(own, minlength=len(bounds) - 1))
    return _lists(pa.StructArray.from_arrays(
        [pa.array(np.concatenate(ats).astype(np.int32)), pa.array(np.concatenate(names).view(np.int64)),
         pa.array(np.concatenate(checks).view(np.int64))], ["at", "h", "g"]), counts)


def without_runs(texts: pa.Array, gone: pa.Array, width: int) -> pa.Array:
    """Each text without the runs of ``width`` words in ``gone``, ``n`` from the word ``at`` on, and the passages deleted.

    Lines without any word left go as a whole; where a passage ends within a line, the rest of the line stays.
    """
    left, found, counts = [pa.array([], pa.large_string())], [np.zeros((4, 0), np.int64)], []
    for top_row, data, bounds in row_blocks(texts):
        starts, ends, row = word_spans(data, bounds)
        own, first, n = _spans_in(gone.slice(top_row, len(bounds) - 1), row)
        order = np.argsort(first, kind="stable")
        own, first, end = own[order], first[order], np.maximum.accumulate((first + n + width - 1)[order])
        # Runs that overlap or touch are one passage.
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] > end[:-1]) | (own[1:] != own[:-1])
        own, first, last = own[new], first[new], end[np.append(new[1:], True)[:len(new)]] - 1

        breaks = np.flatnonzero(data == NEWLINE)
        top, bottom = np.searchsorted(breaks, starts[first]), np.searchsorted(breaks, starts[last])
        line_begin = np.maximum(np.append(-1, breaks)[top] + 1, bounds[own])
        line_end = np.minimum(np.append(breaks, len(data))[bottom], bounds[own + 1])
        word_before, word_after = np.append(0, ends)[first], np.append(starts, len(data))[last + 1]
        before, after = word_before > line_begin, word_after < line_end
        at_end = line_end == bounds[own + 1]
        # A last line that goes takes the break before it along.
        begin = np.where(before, word_before, line_begin - (~before & ~after & at_end & (line_begin > bounds[own])))
        end = np.where(after, word_after, line_end + (~before & ~at_end))
        between = before & after
        data = data.copy()
        data[begin[between]] = np.where(top == bottom, ord(" "), NEWLINE)[between]
        edges = np.zeros(len(data) + 1, np.int8)
        np.add.at(edges, begin + between, 1)
        np.add.at(edges, end, -1)
        stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
        offsets = np.append(0, np.cumsum(stays))[bounds]
        left.append(pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])))
        above = np.searchsorted(breaks, bounds[own])
        found.append(np.stack([top - above, bottom - above, np.maximum(0, bottom - top + 1 - before - after), last - first + 1]))
        counts.append(np.bincount(own, minlength=len(bounds) - 1))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["first_line", "last_line", "lines", "words"])
    return pa.StructArray.from_arrays([pa.concat_arrays(left).cast(pa.string()), _lists(runs, counts)], ["text", "runs"])


def _repeats(docs: DataFrame, width: int) -> DataFrame:
    """The runs of ``width`` words that occurred before: (doc, gone), each ``n`` runs from the word ``at`` on."""
    @F.arrow_udf("array<struct<anchor: long, at: int, n: int, h: long>>")
    def stretches(texts: pa.Array) -> pa.Array:
        try:
            return stretches_of(texts, width)
        finally:
            give_back_memory()

    @F.arrow_udf("array<struct<at: int, h: long, g: long>>")
    def runs(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return runs_of(texts, edges, width)

    made: list[str] = []
    earlier = f"(doc <> origin.doc or at - origin.at >= {width})"
    texts = docs.select(_key(), "text")
    places = materialize(texts.select("doc", F.inline(stretches("text"))), "stretches", made)
    # Only a stretch with more runs than a run has words can repeat itself.
    common = places.groupBy("anchor").agg(
        F.count("*").alias("copies"), ((F.min("h") != F.max("h")) | (F.max("n") > width)).alias("differ")).where("copies > 1 or differ")
    known = materialize(places.join(common.drop("copies"), "anchor"), "repeated-stretches", made)
    delete_folder(docs.sparkSession, made.pop(0))
    first = known.groupBy("anchor", "h").agg(F.min(F.struct("doc", "at")).alias("origin"))
    judged = materialize(known.join(first, ["anchor", "h"]).selectExpr("doc", "at", "n", "differ", f"{earlier} as again").where(
        "again or differ"), "judged-stretches", made)
    delete_folder(docs.sparkSession, made.pop(0))
    later = judged.where("again").select("doc", "at", "n")

    edges = judged.where("not again").groupBy("doc").agg(F.collect_set(F.struct("at", "n")).alias("edges"))
    found = materialize(texts.join(edges.hint("shuffle_hash"), "doc").select("doc", F.inline(runs("text", "edges"))), "runs", made)
    origins = found.groupBy("h", "g").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at")).alias("origin")).where("copies > 1")
    single = found.join(origins, ["h", "g"]).where(earlier).select("doc", "at", F.lit(1).alias("n"))
    gone = materialize(later.unionByName(single).groupBy("doc").agg(F.collect_set(F.struct("at", "n")).alias("gone")), "gone")
    for folder in made:
        delete_folder(docs.sparkSession, folder)
    return gone


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, report: str | None = None) -> DataFrame:
    """``docs`` without the passages that an earlier document, or the same before, already has.

    ``docs`` has (doc_id, text).  A passage counts from ``min_words`` words, wherever in a line it begins or ends; white
    space makes no difference.  The first copy is that of the smallest doc_id, and within a document the first
    that doesn't overlap.  All columns stay as they are but text.  ``report`` names a column to add, with the
    removed passages: first and last line, lines gone as a whole, words.  Null texts stay null; a document whose
    lines are all copies keeps an empty text.
    """
    @F.arrow_udf(f"struct<text: string, runs: {RUNS}>")
    def edited(texts: pa.Array, gone: pa.Array) -> pa.Array:
        return without_runs(texts, gone, min_words)

    whole = docs.select(_key(), F.struct("*").alias("row")).join(_repeats(docs, min_words).hint("shuffle_hash"), "doc", "left")
    # Only texts that lose something go through Python.
    whole = whole.select("row", "gone", edited(F.when(F.col("gone").isNotNull(), F.col("row.text")), "gone").alias("edited"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.col("edited.text"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return whole.select(*columns, *([F.col("edited.runs").alias(report)] if report else []))
