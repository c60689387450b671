"""Credentials in text: known forms, and strings that are too random to be written language.

Long strings over an encoding's alphabet go through a battery of randomness tests: chi-squared
uniformity of the alphabet, the runs test and serial correlation.  A string that none of them
rejects is weighed against the wording around it: the likelihood ratio of random characters to the
text's own ones grows with the length, and false discoveries among all strings tested in a text are
held below a given share.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, functions as F

# Name, pattern, and the least length of the whole match (of group 2 for assignments).
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]

STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the smallest alphabet to the largest; the first that holds a string is its own.
ENCODINGS = ["0123456789abcdef", "0123456789ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]
PLACES = [{c: i for i, c in enumerate(alphabet)} for alphabet in ENCODINGS]
# Before a text has shown its own characters: nine in ten are small letters.
PRIOR = {**dict.fromkeys(LOWER, 0.9 / 26), **dict.fromkeys(UPPER + DIGITS + "+/_-", 0.1 / 40)}
PRIOR_WEIGHT = 200


def looks_random(text: str, place: dict[str, int], level: float = 0.001) -> bool:
    """Whether no test of the battery rejects uniform, independent characters at ``level``."""
    n, m = len(text), len(place)
    at = [place[c] for c in text]
    chi = sum(k * k for k in Counter(at).values()) * m / n - n
    tests = [(chi - (m - 1)) / math.sqrt(2 * (m - 1) * (n - 1) / n)]
    high = [2 * i >= m for i in at]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    tests.append(abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    mean = (m - 1) / 2
    serial = sum((a - mean) * (b - mean) for a, b in zip(at, at[1:])) / ((m * m - 1) / 12)
    tests.append(abs(serial) / math.sqrt(n - 1))
    return all(math.erfc(z / math.sqrt(2)) * len(tests) >= level for z in tests)


def random_strings(text: str, share: float = 0.01) -> list[tuple[int, int]]:
    """Spans of strings more random than the text around them, with at most ``share`` false ones expected."""
    found = [m.span() for m in STRING.finditer(text)]
    if not found:
        return []
    seen = Counter(text)
    for s, e in found:
        seen.subtract(text[s:e])
    total = sum(seen[c] for c in PRIOR) + PRIOR_WEIGHT
    evidence = []
    for s, e in found:
        string = text[s:e]
        place = next((p for p in PLACES if all(c in p for c in string)), None)
        if place is None or string.isdigit() or not looks_random(string, place):
            continue
        # Writing in capitals only isn't random: one case is weighed against the letters in either.
        forms = [{c.lower(), c.upper()} if string.isupper() or string.islower() else {c} for c in string]
        weight = sum(math.log(total / len(place) / sum(seen[c] + PRIOR_WEIGHT * PRIOR[c] for c in form)) for form in forms)
        evidence.append((weight, s, e))
    evidence.sort(reverse=True)
    # exp(weight) has mean 1 for strings of the text's own characters, so it is an e-value, and the
    # k largest are discoveries if each is at least (strings tested) / (share * k).
    kept = max((k for k, (w, _, _) in enumerate(evidence, 1) if w >= math.log(len(found) / (share * k))), default=0)
    return [(s, e) for _, s, e in evidence[:kept]]


def spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) in code points, in this order of sorting: start, kind, end."""
    out = [(*m.span(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    out += [(*m.span(), 1) for m in ACCESS_KEY.finditer(text)] + [(*m.span(), 2) for m in HEX.finditer(text)]
    known = list(out)
    out += [(s, e, 3) for s, e in random_strings(text) if not any(a < e and s < b for a, b, _ in known)]
    return sorted(out, key=lambda x: (x[0], x[2], x[1]))


def find_credentials(text: Column) -> Column:
    """All spans of a text column: array of (kind, start, end), in code points, end exclusive.

    Kinds are assign (a named password, token or key with its value), access (cloud access key ids),
    hex (long hexadecimal strings) and random.  A null or empty text has none.
    """
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in spans(t.as_py() or "")] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))
    return found(text)
