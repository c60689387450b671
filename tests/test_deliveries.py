"""Outages, changes between responses, undone deletions, measures and salvage against brute-force versions."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from starmart.plans.checks import gate_report
from starmart.plans.countries import COUNTRY_COLUMNS
from starmart.plans.salvage import salvage_refresh
from tests import model

ATTRIBUTES = COUNTRY_COLUMNS[1:]
T0 = datetime(2026, 5, 1)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(folder):
    return sorted(_table(folder, "country_docs"), key=lambda d: d["seq"])


def _outages(rows):
    """From (endpoint, time, response, outcome)."""
    good, down, out = {}, {}, []
    for e, t, r, outcome in sorted(rows):
        if outcome != "ok":
            down.setdefault(e, [r, t, good.get(e), []])[3].append(outcome)
        else:
            if e in down:
                first, since, last, seen = down.pop(e)
                out.append((e, first, since, t, last, len(seen), sorted(set(seen))))
            good[e] = t
    return sorted(out + [(e, first, since, None, last, len(seen), sorted(set(seen))) for e, (first, since, last, seen) in down.items()])


def test_outages_over_stored_responses(spark, folder):
    outcome = {r.response_id: r.outcome for r in jobs.response_check(spark, folder).collect()}
    rows = [(r["endpoint_id"], r["requested_at"], r["response_id"], outcome[r["response_id"]]) for r in _table(folder, "api_responses")]
    assert sorted(map(tuple, jobs.endpoint_outages(spark, folder).collect())) == _outages(rows) != []


def _changes(responses, elements):
    """From (endpoint, time, response) and the (pos, raw) of each usable response."""
    before, out = {}, []
    for e, _, r in sorted(responses):
        new = {}
        for c in sorted(model.star(elements[r])["countries"], key=lambda c: c["seq"]):
            if c["country_code"] is not None:
                new.setdefault(c["country_code"], tuple(c[a] for a in ATTRIBUTES))
        if new:
            old = before.get(e, {})
            for code in new.keys() | old.keys():
                if code not in new:
                    out.append((r, e, code, "removed", None, *[None] * 8))
                elif code not in old:
                    out.append((r, e, code, "added", None, *new[code]))
                elif new[code] != old[code]:
                    differ = [a for a, x, y in zip(ATTRIBUTES, new[code], old[code]) if x != y]
                    out.append((r, e, code, "changed", differ, *new[code]))
            before[e] = new
    return sorted(out, key=repr)


def test_changes_over_stored_responses(spark, folder):
    elements = defaultdict(list)
    for r in jobs.json_array_scan(spark, folder).collect():
        elements[r.response_id].append((r.pos, r.raw))
    responses = [(r["endpoint_id"], r["requested_at"], r["response_id"]) for r in _table(folder, "api_responses")]
    assert sorted(map(tuple, jobs.response_changes(spark, folder).collect()), key=repr) == _changes(responses, elements) != []


def test_undone_deletions(spark, folder, docs):
    runs = defaultdict(list)
    for d in docs:
        t = d["fetched_at"]
        if t is not None:
            runs[t.replace(hour=t.hour // 12 * 12, minute=0, second=0, microsecond=0)].append((d["seq"], d["raw"]))
    held = defaultdict(list)
    for at in sorted(runs):
        star = model.star(runs[at])
        for table, key in (("countries", "country_code"), ("currencies", "currency_code"), ("languages", "language_code")):
            for k in {r[key] for r in star[table]} - {None}:
                held[table, k].append(at)
    want = {}
    for d in _table(folder, "country_deletions"):
        key = d["target_key"]
        if d["target"] == "countries":
            key = int(key) if key and key.isascii() and key.isdigit() else None
        later = [at for at in held.get((d["target"], key), []) if at > d["requested_at"]]
        if later:
            want[d["deletion_id"]] = (d["deletion_id"], d["target"], d["target_key"], d["requested_at"], later[0], len(later))
    got = jobs.undone_deletions(spark, folder).collect()
    assert len(got) == len(want) > 0 and {r.deletion_id: tuple(r) for r in got} == want


def _implausible(rows, factor):
    """From (seq, code, column, value)."""
    values = defaultdict(list)
    for _, code, column, v in rows:
        values[code, column].append(v)
    out = []
    for seq, code, column, v in rows:
        known = sorted(values[code, column])
        usual = known[(len(known) - 1) // 2]
        if len(known) >= 3 and (v > factor * usual or factor * v < usual):
            out.append((seq, code, column, v, usual, len(known)))
    return sorted(out)


def _trend(rows):
    """From (region, population, {year: gini})."""
    years = [y for _, _, g in rows for y in g]
    sums = defaultdict(list)
    for year in range(min(years), max(years) + 1):
        for region, people, g in rows:
            past = [y for y in g if y <= year]
            if past and (people or 0) > 0:
                for key in ((year, False, region), (year, True, None)):
                    sums[key].append((people, g[max(past)]))
    return {k: (len(v), float(sum(p * g for p, g in v) / sum(p for p, _ in v))) for k, v in sums.items()}


def test_inequality_trend(spark, folder, docs):
    built, first = model.star([(d["seq"], d["raw"]) for d in docs]), {}
    gini = {r["seq"]: model.entries(r["doc"], "gini") for r in built["classified"]}
    for c in built["countries"]:
        if c["country_code"] is not None:
            first.setdefault(c["country_code"], c)
    rows = []
    for c in first.values():
        values = {int(k): model.conform_value(model.scalar_text(v), "decimal(4,2)")[0] for k, v in gini[c["seq"]]
                  if len(k) == 4 and k.isascii() and k.isdigit()}
        rows.append((c["region"], c["population"], {y: v for y, v in values.items() if v is not None and 0 <= v <= 100}))
    want = _trend(rows)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.inequality_trend(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == n and got[k][1] == pytest.approx(g) for k, (n, g) in want.items())


def _salvaged(built):
    """Rows that stay in each table, by the rules one after another."""
    countries = {}
    for r in model.accepted(built["classified"]):
        row, rules = model.conform_country(model.flatten(r["doc"]))
        broken = rules or (row["area"] is not None and row["area"] <= 0) or (row["population"] or 0) < 0 or not 0 <= (row["gini"] or 0) <= 100
        if row["country_code"] is not None and not broken:
            countries.setdefault(row["country_code"], row)
    kept = {"countries": len(countries)}
    names = {"currencies": ("currency_entries", "countries_currencies", (50, 15)), "languages": ("language_entries", "countries_languages", (50,))}
    for table, (entries, links, sizes) in names.items():
        first, codes = {}, set()
        for _, _, _, k, v in sorted(built[entries], key=lambda r: (r[0], r[2])):
            if table == "currencies" and model.kind(v) == "object":
                first.setdefault(k, [model.scalar_text(model.get(v, n)) for n in ("name", "symbol")])
            elif table == "languages" and model.kind(v) == "string":
                first.setdefault(k, [v])
        for k, texts in first.items():
            if len(k.rstrip(" ")) <= 3 and all(t is None or len(t.rstrip(" ")) <= n for t, n in zip(texts, sizes)):
                codes.add(k[:3])
        kept[table] = len(codes)
        kept[links] = len({(c, k) for c, k in built[links] if c in countries and k in codes})
    return kept
