"""Replacing personal data by made-up data of the same type.

Email addresses, phone numbers, card numbers, social security numbers, IP addresses and names after a form of address are
found in the text.  Where a document names someone after a form of address, that name is also replaced where it stands
alone.  Each part of a name is an entity, so full and short forms agree.  Each entity gets a surrogate from a keyed hash, so the same entity has the same
surrogate in every document, in whatever format it is written.  A surrogate that another entity
has, or that is itself an entity of the corpus, is drawn again, so different entities stay different.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.session import materialize

EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
NUMBERS = [
    ("ip", re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)", re.ASCII)),
    ("card", re.compile(r"(?<![\w-])[1-9]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])", re.ASCII)),
    ("ssn", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", re.ASCII)),
    ("phone", re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])|"
                         r"(?<!\w)\+\d(?:[ .-]?\d){7,13}(?!\w)", re.ASCII)),
]
# Forms of address by the gender they tell, and syllables and endings of surrogate names by script.
ADDRESS = {"m": "Mr Herr Monsieur Señor Signor Господин Κύριος", "f": "Mrs Ms Miss Frau Madame Señora Signora Госпожа Κυρία"}
GENDER = {word: gender for gender, words in ADDRESS.items() for word in words.split()}
PART = r"[A-ZÀ-ÞΑ-ΩА-Я][^\W\d_]+"
NAME = re.compile(rf"\b({'|'.join(GENDER)})\.? ([^\W\d_]+(?:-{PART})*(?: {PART}(?:-{PART})*){{0,2}})")
WORD = re.compile(r"[^\W\d_]+")
SYLLABLES = {"latin": "ba den fi gor ha jo kel li mar no pe ros sa tin va wel".split(),
             "greek": "βα δε φι γο κα λε μα νι πα ρο σα τι".split(),
             "cyrillic": "ба ве го да зи ка ле ма но па ро са ти".split()}
ENDINGS = {"latin": {"m": "o", "f": "a"}, "greek": {"m": "ος", "f": "α"}, "cyrillic": {"m": "ов", "f": "ова"}}


def _names(text: str) -> list[tuple[int, int, str, str]]:
    """Parts of names after a form of address, and their bare repeats anywhere in the text.

    A repeat has a capital, as the name has; it takes the gender of the last such name before it, or else of the first.
    """
    found = [(m.start(2) + part.start(), m.start(2) + part.end(), f"name-{GENDER[m[1]]}", part[0].lower())
             for m in NAME.finditer(text) for part in WORD.finditer(m[2])]
    addressed = {start: kind for start, end, kind, _ in found if text[start].isupper() and end - start > 1}
    kinds = {name: addressed[start] for start, _, _, name in reversed(found) if start in addressed}
    for m in WORD.finditer(text) if kinds else ():
        name = m[0].lower()
        if m.start() in addressed:
            kinds[name] = addressed[m.start()]
        elif name in kinds and m[0][0].isupper():
            found.append((*m.span(), kinds[name], name))
    return found


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Mentions that don't overlap: (start, end, kind, entity); one entity may be written in several ways."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    for kind, pattern in NUMBERS:
        for m in pattern.finditer(text):
            if kind != "ip" or all(int(part) < 256 for part in m[0].split(".")):
                found.append((*m.span(), kind, re.sub(r"[^\d.]" if kind == "ip" else r"\D", "", m[0])))
    found += _names(text)
    out, end = [], 0
    for mention in sorted(found, key=lambda x: (x[0], -x[1])):
        if mention[0] >= end:
            out.append(mention)
            end = mention[1]
    return out


def _passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def surrogate(kind: str, entity: str, attempt: int, key: bytes) -> str:
    """A made-up entity of the same kind and shape; other attempts give other ones.

    Later attempts draw from ever more values, also of other shapes, so that however many entities share a
    short shape, each finds a free one.  Only the formats of IP addresses and social security numbers end this.
    """
    drawn = int.from_bytes(b"".join(hmac.digest(key, f"{kind}|{entity}|{attempt}|{i}".encode(), hashlib.sha256)
                                    for i in range(1 + (len(entity) + attempt) // 32)))

    def draw(n: int) -> int:
        nonlocal drawn
        drawn, got = divmod(drawn, n)
        return got

    if kind.startswith("name"):
        script = "greek" if re.search("[α-ωά-ώ]", entity) else "cyrillic" if re.search("[а-яё]", entity) else "latin"
        syllables = SYLLABLES[script]
        return "".join(syllables[draw(len(syllables))] for _ in range(3 + attempt)) + ENDINGS[script][kind[-1]]
    if kind == "ip":
        if attempt > 1:
            return ".".join(str(draw(256)) for _ in range(4))
        low = {1: 1, 2: 10, 3: 100}
        return ".".join(str(low[len(p)] + draw({1: 9, 2: 90, 3: 155}[len(p)])) for p in entity.split("."))
    if kind == "email":
        local, _, domain = entity.rpartition("@")
        host, _, top = domain.rpartition(".")
        shaped = "".join(chr(97 + draw(26)) if c.isalpha() else str(draw(10)) if c.isdigit() else c for c in f"{local}@{host}")
        return "".join(chr(97 + draw(26)) for _ in range(attempt)) + f"{shaped}.{top}"
    digits = (entity[0] if attempt < 2 else str(1 + draw(9))) + "".join(str(draw(10)) for _ in entity[1:])
    if kind == "phone":
        digits += "".join(str(draw(10)) for _ in range(attempt // 8))
    if kind == "card" and _passes_luhn(entity):
        digits = next(d for d in (digits[:-1] + str(i) for i in range(10)) if _passes_luhn(d))
    return digits


def dress(mention: str, kind: str, value: str) -> str:
    """Write a surrogate in the format of a mention: its separators, or its capitals."""
    if kind in ("card", "ssn", "phone"):
        digits = iter(value)
        return "".join(next(digits) if c.isascii() and c.isdigit() else c for c in mention) + "".join(digits)
    if mention.isupper() and len(mention) > 1:
        return value.upper()
    return value.title() if kind.startswith("name") else value


def replace_personal_data(docs: DataFrame, key: bytes, report: str | None = None) -> DataFrame:
    """``docs`` with surrogates for all personal data in the column text; all other columns stay as they are.

    ``report`` names a column to add, with the kind and place of each surrogate in the old text.  The same
    key gives the same surrogates.  Null texts stay null.  Rows that repeat doc_id and text are treated alike.
    """
    @F.arrow_udf("array<struct<start: int, end: int, kind: string, entity: string, mention: string>>")
    def mentions(texts: pa.Array) -> pa.Array:
        kinds = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("entity", pa.string()),
                           ("mention", pa.string())])
        rows = [[(s, e, k, x, t[s:e]) for s, e, k, x in entities(t)] for t in (v.as_py() or "" for v in texts)]
        return pa.array([[dict(zip(("start", "end", "kind", "entity", "mention"), m)) for m in r] for r in rows], pa.list_(kinds))

    @F.udf("string")
    def drawn(kind, entity, attempt):
        return surrogate(kind, entity, attempt, key)

    @F.udf("string")
    def dressed(mention, kind, value):
        return dress(mention, kind, value)

    doc = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc")
    found = materialize(docs.select(doc, mentions(F.col("text")).alias("found")).where(F.size("found") > 0)
                        .select("doc", F.explode("found").alias("m")).select("doc", "m.*").distinct(), "mentions")
    named = _distinct_surrogates(found.select("kind", "entity").distinct(), drawn)
    edits = (found.join(named, ["kind", "entity"])
             .select("doc", F.struct("start", "end", "kind", dressed("mention", "kind", "surrogate").alias("text")).alias("edit"))
             .groupBy("doc").agg(F.array_sort(F.collect_list("edit")).alias("edits")))

    @F.arrow_udf("string")
    def edited(texts: pa.Array, edits: pa.Array) -> pa.Array:
        out = []
        for text, changes in zip(texts, edits):
            if changes.is_valid:
                old, at, parts = text.as_py(), 0, []
                for e in changes.as_py():
                    parts += [old[at:e["start"]], e["text"]]
                    at = e["end"]
                out.append("".join(parts) + old[at:])
            else:
                out.append(text.as_py())
        return pa.array(out, pa.string())

    whole = docs.select(doc, F.struct("*").alias("row")).join(edits.hint("shuffle_hash"), "doc", "left")
    columns = [edited(F.col("row.text"), F.col("edits")).alias(c) if c == "text" else F.col("row").getField(c).alias(c)
               for c in docs.columns]
    places = F.transform(F.coalesce("edits", F.expr("array()")), lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end")))
    return whole.select(*columns, *([places.alias(report)] if report else []))


def _distinct_surrogates(named: DataFrame, drawn) -> DataFrame:
    """(kind, entity, surrogate) without two equal surrogates of a kind, or one that is an entity itself."""
    left = materialize(named.withColumn("attempt", F.lit(0)), "entities")
    originals = left.select("kind", F.col("entity").alias("surrogate"))
    done = None
    while True:
        tried = materialize(left.withColumn("surrogate", drawn("kind", "entity", "attempt")), "surrogates")
        taken = originals if done is None else originals.unionAll(done.select("kind", "surrogate"))
        good = materialize(tried.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(
            taken, ["kind", "surrogate"], "left_anti").select("kind", "entity", "surrogate"), "surrogates")
        done = good if done is None else done.unionAll(good)
        left = materialize(tried.join(good, ["kind", "entity"], "left_anti").select(
            "kind", "entity", (F.col("attempt") + 1).alias("attempt")), "entities")
        if left.isEmpty():
            return done
