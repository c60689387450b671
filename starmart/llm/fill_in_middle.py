"""Fill-in-the-middle training texts: a document is cut in three and its middle moves to the end.

Cuts are found in the UTF-8 bytes, where slices are cheap, but are drawn and reported in code points.  An index of
exceptions converts between the two: it records only the characters of several bytes, so that in spans of ASCII
both counts differ by a constant.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.text import row_blocks

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
NEWLINE = 10


class Exceptions:
    """Places of the characters of several bytes in a UTF-8 text, and the bytes that they have in excess."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        heads = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (heads >= 0xE0) + (heads >= 0xF0))]).astype(np.int64)
        self.chars = self.bytes - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte offsets of code-point offsets."""
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Code-point offsets of byte offsets at which characters begin."""
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]


def cuts(data: np.ndarray, unit: str, first: int, second: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of units in a text, and its two cuts in bytes and in code points.

    Each draw, modulo one more than the number of units, is the number of units before a cut.
    """
    index = Exceptions(data)
    if unit == "chars":
        n = len(data) - int(index.excess[-1])
        chars = np.sort([first % (n + 1), second % (n + 1)])
        return n, index.to_bytes(chars), chars
    ends = np.flatnonzero(data == NEWLINE) + 1
    if len(data) and data[-1] != NEWLINE:
        ends = np.append(ends, len(data))
    n = len(ends)
    at = np.append(0, ends)[np.sort([first % (n + 1), second % (n + 1)])]
    return n, at, index.to_chars(at)


def _arranged(text: Column, form: Column, first: Column, second: Column, unit: str, marks: tuple[str, str, str]) -> Column:
    before, after, middle = (m.encode() for m in marks)

    @F.arrow_udf("struct<form: string, n: long, prefix_chars: long, middle_chars: long, output: string>")
    def arranged(texts: pa.Array, forms: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        forms, one, two = forms.to_pylist(), one.to_pylist(), two.to_pylist()
        counts, heads, middles, outputs = [], [], [], []
        for start, data, bounds in row_blocks(texts):
            for i in range(len(bounds) - 1):
                row, own = start + i, data[bounds[i]:bounds[i + 1]]
                n, (a, b), (head, tail) = cuts(own, unit, one[row], two[row])
                raw, plain = own.tobytes(), forms[row] == "plain"
                counts.append(n)
                heads.append(None if plain else int(head))
                middles.append(None if plain else int(tail - head))
                if plain:
                    outputs.append(raw)
                elif forms[row] == "psm":
                    outputs.append(b"".join([before, raw[:a], after, raw[b:], middle, raw[a:b]]))
                else:
                    outputs.append(b"".join([after, raw[b:], before, raw[:a], middle, raw[a:b]]))
        return pa.StructArray.from_arrays(
            [pa.array(forms, pa.string()), pa.array(counts, pa.int64()), pa.array(heads, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
            ["form", "n", "prefix_chars", "middle_chars", "output"])
    return arranged(text, form, first, second)


def fill_in_middle(docs: DataFrame, seed: int, unit: str = "lines", percent: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with a column ``fim``, replacing any of that name: (form, n, prefix_chars, middle_chars, output).

    ``docs`` has (doc_id, text).  A text is cut twice between its ``n`` units, lines with their line ends or single
    characters ("chars").  ``percent`` of the documents are rearranged, and ``suffix_first`` percent of these as "spm"
    (suffix, prefix, middle), the others as "psm".  The rest is "plain", as are empty and null texts (both give an empty
    output) and texts that already contain a mark; plain texts have no character counts.  All draws depend on the seed
    and doc_id alone, so repeated rows give equal results; rows without doc_id share their draws.
    """
    if unit not in ("lines", "chars"):
        raise ValueError(f"unknown unit {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | text.contains(mark)
    form = F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain").when(
        draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    return docs.withColumn("fim", _arranged(text, form, draws[0], draws[1], unit, marks))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a rearranged output was made of."""
    part = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
