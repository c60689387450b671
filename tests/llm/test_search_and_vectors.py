"""Fill-in-the-middle texts, ranked search and near-duplicate vectors against brute force, on small made-up rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import fill_in_middle, lexical_search, near_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RNG = random.Random(7)
LETTERS = "abcdeéßж漢😀"


def wild_text(n):
    """Made-up text of n pieces: words of one to four bytes a character, line ends and odd blanks."""
    return "".join(RNG.choice(["".join(RNG.choices(LETTERS, k=RNG.randint(1, 5))), " ", "\n", "\n\n", "A1-", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with nulls, empty and long ones, marks of the format, repeated rows and a missing id."""
    rows = [(i, wild_text(RNG.randint(1, 60))) for i in range(120)]
    return rows + [(200, None), (201, ""), (202, "\n"), (203, "a <S> b\nc"), (204, "x<"), (205, "<\nP>"), (206, wild_text(40_000)),
                   (3, rows[3][1]), (None, "no\nid\nhere")]


def expected_middle(doc_id, text, unit, percent=100, spm=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(units)
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    head, middle, tail = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm:
        return n, "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return n, "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


@pytest.mark.parametrize("unit, percent", [("lines", 100), ("chars", 60)])
def test_middles_move_and_come_back(spark, texts, unit, percent):
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as form").repartition(3)
    rows = fill_in_middle.fill_in_middle(docs, 7, unit, percent)
    assert rows.columns == ["doc_id", "text", "n", "form", "fim"]
    got = rows.select("doc_id", "text", "fim.*", fill_in_middle.restored(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(got) == len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_middle(r.doc_id, r.text, unit, percent)
        assert r.back == (r.text or "")


def test_middles_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(none, 7).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(none, 7, "pages")


def test_offsets_convert_both_ways():
    text = "aé漢😀b" * 3 + "plain"
    index = fill_in_middle.Exceptions(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    offsets = np.array([len(text[:c].encode()) for c in chars])
    assert index.to_bytes(chars).tolist() == offsets.tolist() and index.to_chars(offsets).tolist() == chars.tolist()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_ranking(docs, items, k):
    counts = [(i, collections.Counter(TERM.findall(lower(t)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), collections.Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        wanted = TERM.findall(lower(text))
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * len(counts) // total
            s = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if s > 0:
                scores.append((-s, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block, sample, leaf", [(50_000, 20_000, 64), (40, 50, 4)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, sample, leaf):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "SAMPLE", sample)
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", 100 * leaf)
    words = [f"W{i}é" for i in range(300)]
    some = lambda n: " ".join(RNG.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, some(RNG.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(15)] + [(900, None), (901, ""), (902, "--!"), (903, some(5000)), (7, docs[7][1])]
    items = [(i, some(RNG.randint(1, 20))) for i in range(12)] + [(50, docs[5][1]), (51, "unheard"), (52, None), (53, ""), (54, "W1É")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms", "3 as score").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 as rank", "2 as item")
    got = sorted(tuple(r) for r in lexical_search.search(frame, asked).collect())
    assert got == sorted(expected_ranking(docs, items, 10))


def test_search_over_nothing(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(none, one).count() == 0
    assert lexical_search.search(one.withColumnRenamed("item_id", "doc_id"), one.where("false")).count() == 0


def expected_groups(rows, cosine, width=24):
    usable = [(k, i, l, np.array(e, float)) for k, (i, e, l) in enumerate(rows)
              if l is not None and e and len(e) == width and None not in e and np.isfinite(e).all() and any(e)]
    links, group = collections.Counter(), list(range(len(rows)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for n, (a, _, la, ea) in enumerate(usable):
        for b, _, lb, eb in usable[:n]:
            if la == lb and ea @ eb / np.sqrt((ea @ ea) * (eb @ eb)) >= cosine:
                links.update([a, b])
                group[root(a)] = root(b)
    first = {}
    for k, (i, _, _) in enumerate(rows):
        if i is not None:
            first[root(k)] = min(first.get(root(k), i), i)
    return sorted(((i, links[k], first.get(root(k))) for k, (i, _, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("tile, strip", [(4096, 256), (40, 16)])
def test_near_vectors_against_all_pairs(spark, monkeypatch, tile, strip):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    monkeypatch.setattr(near_vectors, "STRIP", strip)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    x = [centres[rng.integers(20)] * rng.uniform(.5, 2) + rng.normal(size=24) * rng.choice([0.02, 0.12, 0.2, 1]) for _ in range(350)]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 3 == 0)) for i, v in enumerate(x)]
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(30)] + [(5, rows[5][1], rows[5][2]), (None, rows[9][1], rows[9][2])]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [1.0, 2.0], 1), (904, [], 0), (905, rows[7][1], None),
             (906, [None] + [1.0] * 23, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr(
        "*", "1 as id", "2 as block", "3 as links").repartition(3)
    got = sorted((tuple(r) for r in near_vectors.near_duplicates(frame, 0.98).collect()), key=str)
    assert got == expected_groups(rows, 0.98)


def test_near_vectors_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_duplicates(none, 0.98).count() == 0
    one = spark.createDataFrame([(1, [1.0, 0.0], 2)], none.schema)
    assert [tuple(r) for r in near_vectors.near_duplicates(one, 0.98).collect()] == [(1, 0, 1)]
