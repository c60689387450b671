"""Integrity checks and per-field queries against brute-force versions, on whole test tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from tests import model


@pytest.fixture(scope="module")
def case(spark, odd):
    rows = [(r["seq"], r["raw"]) for r in
            pq.read_table(f"{odd}/country_docs.parquet", columns=["seq", "raw"]).to_pylist()]
    deletions = pq.read_table(f"{odd}/country_deletions.parquet").to_pylist()
    return odd, model.star(rows), rows, deletions


def _key_groups(values):
    c = Counter(values)
    return {k: n for k, n in c.items() if n > 1 or (k is None or (isinstance(k, tuple) and None in k))}


def test_primary_keys(spark, case):
    folder, m, _, _ = case
    got = {(r.table_name, r.key_value): r.rows for r in jobs.check_primary_key(spark, folder).collect()}
    want = {}
    for table, key in (("countries", "country_code"), ("currencies", "currency_code"),
                       ("languages", "language_code")):
        for k, n in _key_groups(r[key] for r in m[table]).items():
            want[(table, None if k is None else str(k))] = n
    assert got == want


def test_composite_keys(spark, case):
    folder, m, _, _ = case
    got = {(r.table_name, r.country_code, r.code): r.rows
           for r in jobs.check_composite_key(spark, folder).collect()}
    want = {}
    for table in ("countries_currencies", "countries_languages"):
        for k, n in _key_groups(m[table]).items():
            want[(table, k[0], k[1])] = n
    assert got == want


def _deleted(deletions):
    countries, currencies, languages = set(), set(), set()
    for d in deletions:
        t, k = d["target"], d["target_key"]
        if k is None:
            continue
        if t == "countries" and re.fullmatch(r"[0-9]+", k):
            countries.add(int(k))
        elif t == "currencies":
            currencies.add(k)
        elif t == "languages":
            languages.add(k)
    return countries, currencies, languages


def test_foreign_keys_after_deletions(spark, case):
    folder, m, _, deletions = case
    dc, dcur, dlang = _deleted(deletions)
    countries = {r["country_code"] for r in m["countries"]} - dc - {None}
    cur = {r["currency_code"] for r in m["currencies"]} - dcur
    lang = {r["language_code"] for r in m["languages"]} - dlang
    want = Counter()
    for table, parents, dim in (("countries_currencies", cur, "currencies"),
                                ("countries_languages", lang, "languages")):
        for code, k in m[table]:
            if code is not None and code not in countries:
                want[(table, "countries", code, k)] += 1
            if k is not None and k not in parents:
                want[(table, dim, code, k)] += 1
    got = Counter((r.table_name, r.parent, r.country_code, r.code)
                  for r in jobs.check_foreign_key(spark, folder).collect())
    assert got == want


def test_cascade_delete_counts(spark, case):
    folder, m, _, deletions = case
    dc, dcur, dlang = _deleted(deletions)
    after = {
        "countries": [r for r in m["countries"] if r["country_code"] not in dc],
        "currencies": [r for r in m["currencies"] if r["currency_code"] not in dcur],
        "languages": [r for r in m["languages"] if r["language_code"] not in dlang],
        "countries_currencies": [x for x in m["countries_currencies"]
                                 if x[0] not in dc and x[1] not in dcur],
        "countries_languages": [x for x in m["countries_languages"]
                                if x[0] not in dc and x[1] not in dlang],
    }
    got = {r.table_name: (r.rows, r.removed) for r in jobs.cascade_delete(spark, folder).collect()}
    assert got == {t: (len(after[t]), len(m[t]) - len(after[t])) for t in after}


def test_range_checks(spark, case):
    folder, m, _, _ = case
    area = sorted((r.country_code, r.area) for r in jobs.check_area_positive(spark, folder).collect())
    assert area == sorted((r["country_code"], r["area"]) for r in m["countries"]
                          if r["area"] is not None and r["area"] <= 0)
    pop = sorted(r.country_code or -1 for r in jobs.check_population_non_negative(spark, folder).collect())
    assert pop == sorted(r["country_code"] or -1 for r in m["countries"]
                         if r["population"] is not None and r["population"] < 0)
    gini = [r for r in jobs.check_gini_range(spark, folder).collect()]
    assert len(gini) == sum(1 for r in m["countries"]
                            if r["gini"] is not None and not 0 <= r["gini"] <= 100)


def _violations(m):
    """(table, row, column, rule) of every value that its declared type refuses."""
    want = set()
    for r in model.accepted(m["classified"]):
        _, rules = model.conform_country(model.flatten(r["doc"]))
        want |= {("countries", str(r["seq"]), c, rule) for c, rule in rules}
    seen_cur, seen_lang = {}, {}
    for seq, _, _, k, v in sorted(m["currency_entries"]):
        if model.kind(v) == "object":
            seen_cur.setdefault(k, (model.scalar_text(model.get(v, "name")),
                                    model.scalar_text(model.get(v, "symbol"))))
    for seq, _, _, k, v in sorted(m["language_entries"]):
        if model.kind(v) == "string":
            seen_lang.setdefault(k, v)
    for k, (n, s) in seen_cur.items():
        for col, text, limit in (("currency_code", k, 3), ("currency_name", n, 50),
                                 ("currency_symbol", s, 15)):
            if text is not None and len(text.rstrip(" ")) > limit:
                want.add(("currencies", k, col, "length"))
    for k, n in seen_lang.items():
        for col, text, limit in (("language_code", k, 3), ("language_name", n, 50)):
            if len(text.rstrip(" ")) > limit:
                want.add(("languages", k, col, "length"))
    return want


def test_conform_violations(spark, case):
    folder, m, _, _ = case
    assert {tuple(r) for r in jobs.conform_violations(spark, folder).collect()} == _violations(m)


def _surplus(values):
    return sum(n if k is None or (isinstance(k, tuple) and None in k) else n - 1
               for k, n in _key_groups(values).items())


def test_gate_counts(spark, case):
    folder, m, _, _ = case
    keys = {"countries": "country_code", "currencies": "currency_code", "languages": "language_code"}
    refused = Counter(table for table, _ in {v[:2] for v in _violations(m)})
    want = {}
    for table, key in keys.items():
        want[table, "primary_key"] = _surplus(r[key] for r in m[table])
        want[table, "conform"] = refused[table]
    for rule, column, fits in (("area_positive", "area", lambda v: v > 0),
                               ("population_non_negative", "population", lambda v: v >= 0),
                               ("gini_range", "gini", lambda v: 0 <= v <= 100)):
        want["countries", rule] = sum(r[column] is not None and not fits(r[column]) for r in m["countries"])
    for bridge, dim in (("countries_currencies", "currencies"), ("countries_languages", "languages")):
        want[bridge, "composite_key"] = _surplus(m[bridge])
        for i, table in enumerate(("countries", dim)):
            parents = {r[keys[table]] for r in m[table]}
            want[bridge, f"foreign_key_{table}"] = sum(
                link[i] is not None and link[i] not in parents for link in m[bridge])
    assert {(r.table_name, r.rule): r.violations for r in jobs.constraint_gate(spark, folder).collect()} == want


def test_field_queries(spark, case):
    folder, m, rows, _ = case
    objects = {seq: model.parse(raw.strip(" \t\n\r")) for seq, raw in rows}
    objects = {s: v for s, v in objects.items() if model.kind(v) == "object"}
    got = {r.seq: (r.is_digit) for r in jobs.is_digit_key_job(spark, folder).collect()}
    assert got == {s: model.valid_key(model.get(v, "ccn3")) for s, v in objects.items()}
    codes = {r.seq: r.country_code for r in jobs.key_to_int(spark, folder).collect()}
    want = {}
    for s, v in objects.items():
        c = model.get(v, "ccn3")
        if model.valid_key(c):
            n = int(model.digits(c))
            want[s] = n if n <= 2147483647 else None
    assert codes == want
    nested = {r.seq: (r.name_common, r.flag_png) for r in jobs.nested_field(spark, folder).collect()}
    assert nested == {s: (model.scalar_text(model.get(model.get(v, "name"), "common")),
                          model.scalar_text(model.get(model.get(v, "flags"), "png")))
                      for s, v in objects.items()}
    caps = {r.seq: r.capital for r in jobs.first_array_element(spark, folder).collect()}
    want_caps = {}
    for s, v in objects.items():
        cap = model.get(v, "capital")
        first = cap[0] if model.kind(cap) == "array" and cap else None
        want_caps[s] = model.scalar_text(first) if model.kind(first) in ("string", "number", "boolean") else None
    assert {s: c for s, c in caps.items() if c is None or not c.startswith(("[", "{"))} == \
        {s: c for s, c in want_caps.items() if s in caps and (caps[s] is None or not caps[s].startswith(("[", "{")))}
