"""Jobs that look across endpoints, codes and regions against brute-force versions of their rules."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from starmart.plans.countries import COUNTRY_COLUMNS
from tests import model

T0 = datetime(2026, 5, 1)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def docs(odd):
    return sorted(_table(odd, "country_docs"), key=lambda d: d["seq"])


@pytest.fixture(scope="module")
def built(docs):
    return model.star([(d["seq"], d["raw"]) for d in docs])


def _late(docs):
    top, out = {}, []
    for d in sorted(docs, key=lambda d: d["seq"]):
        t, before = d["fetched_at"], top.get(d["endpoint_id"])
        if t is not None:
            if before is not None and t < before - timedelta(hours=24):
                out.append((d["seq"], d["endpoint_id"], t, before))
            top[d["endpoint_id"]] = max(before or t, t)
    return Counter(out)


def test_field_profile(spark, odd, docs):
    wanted = {e["endpoint_id"]: e["fields"] and {f.strip() for f in e["fields"].split(",")} for e in _table(odd, "endpoints")}
    seen, objects = defaultdict(list), Counter()
    for d in docs:
        v = model.parse(d["raw"].strip(" \t\n\r"))
        if model.kind(v) == "object":
            e, names = d["endpoint_id"], wanted.get(d["endpoint_id"])
            objects[e] += 1
            for k, x in v:
                seen[e, k, model.kind(x), names is None or k in names].append(d["fetched_at"])
            for k in (names or set()) - {k for k, _ in v}:
                seen[e, k, "missing", True].append(d["fetched_at"])
    want = Counter()
    for key, times in seen.items():
        known = [t for t in times if t is not None]
        want[*key, len(times), min(known, default=None), max(known, default=None)] += 1
    got = _rows(jobs.field_profile(spark, odd))
    assert got == want
    for (e, names) in wanted.items():
        for f in names or ():
            assert sum(r[4] for r in got if r[:2] == (e, f)) == objects[e]


def test_source_conflicts(spark, odd, docs):
    enabled = {e["endpoint_id"] for e in _table(odd, "endpoints") if e["enabled"]}
    speaks = {}
    for d in docs:
        if d["endpoint_id"] in enabled and d["fetched_at"] is not None:
            for c in model.star([(d["seq"], d["raw"])])["countries"]:
                key, at = (c["country_code"], d["endpoint_id"]), d["fetched_at"]
                if key[0] is not None and (key not in speaks or at > speaks[key][0]):
                    speaks[key] = (at, c)
    want = Counter()
    for column in COUNTRY_COLUMNS[1:]:
        values = defaultdict(dict)
        for (code, endpoint), (at, c) in speaks.items():
            if c[column] is not None:
                values[code][endpoint] = (str(c[column]), at)
        for code, said in values.items():
            if len({v for v, _ in said.values()}) > 1:
                want.update((code, column, e, v, at) for e, (v, at) in said.items())
    assert _rows(jobs.source_conflicts(spark, odd)) == want != Counter()


def test_currency_and_language_reach(spark, odd, built):
    first = {}
    for c in sorted(built["countries"], key=lambda c: c["seq"]):
        if c["country_code"] is not None:
            first.setdefault(c["country_code"], (c["region"], max(0, c["population"] or 0)))
    total = Counter()
    for region, people in first.values():
        total[False, region] += people
        total[True, None] += people
    entries = {"currency": (built["currency_entries"], lambda v: model.kind(v) == "object", lambda v: model.scalar_text(model.get(v, "name"))),
               "language": (built["language_entries"], lambda v: model.kind(v) == "string", lambda v: v)}
    want = {}
    for kind, (rows, fits, name_of) in entries.items():
        links, names = set(), {}
        for _, code, _, k, v in sorted(rows, key=lambda r: r[0]):
            if fits(v):
                names.setdefault(k, name_of(v))
                if code is not None:
                    links.add((code, k))
        reached = defaultdict(list)
        for code, k in links:
            region, people = first[code]
            reached[kind, k, False, region].append(people)
            reached[kind, k, True, None].append(people)
        for key, people in reached.items():
            whole = total[key[2], key[3]]
            want[key] = (names[key[1]], len(people), Decimal(sum(people)), sum(people) / whole if whole else None)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.currency_language_reach(spark, odd).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key][:3] == row[:3] and got[key][3] == pytest.approx(row[3])


def _plain(text):
    return unicodedata.normalize("NFC", text).lower().strip() if text else text


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:] if a != b else True


def _same(rows):
    """Codes with their group, from (code, name, capital, area), comparing all pairs."""
    group = {r[0]: r[0] for r in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    linked = set()
    for n, (a, name, capital, area) in enumerate(rows):
        for b, other, place, size in rows[:n]:
            if (name and other and capital and capital == place and area and size and min(area, size) > 0
                    and 100 * abs(area - size) <= max(area, size) and _one_edit(name, other)):
                linked |= {a, b}
                low, high = sorted([root(a), root(b)])
                group[high] = low
    return {c: root(c) for c in linked}


def test_same_country_over_documents(spark, odd, built):
    first = {}
    for c in sorted(built["countries"], key=lambda c: c["seq"]):
        if c["country_code"] is not None:
            first.setdefault(c["country_code"], c)
    want = _same([(k, _plain(c["country_name"]), _plain(c["capital"]), c["area"]) for k, c in first.items()])
    got = jobs.same_country(spark, odd).collect()
    assert {r.country_code: r.entity_code for r in got} == want
    assert all(r.country_name == first[r.country_code]["country_name"] for r in got)
