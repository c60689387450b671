"""The document rules on Spark against a brute-force model, on whole test tables."""

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from tests import model

FOLDERS = ["odd", "small"]


def _rows(folder):
    t = pq.read_table(f"{folder}/country_docs.parquet", columns=["seq", "raw"]).to_pylist()
    return [(r["seq"], r["raw"]) for r in t]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, model.star(_rows(folder))


def test_quarantine_matches_model(spark, case):
    folder, m = case
    got = sorted((r.seq, r.severity, r.reason) for r in jobs.quarantine_records(spark, folder).collect())
    want = []
    for r in m["classified"]:
        if r["reject"]:
            want.append((r["seq"], "reject", r["reject"]))
        else:
            want += [(r["seq"], "warn", w) for w in r["warnings"]]
    assert got == sorted(want)


def test_dedup_winners_match_model(spark, case):
    folder, m = case
    got = sorted(r.seq for r in jobs.dedup_first(spark, folder).collect())
    assert got == sorted(r["seq"] for r in m["classified"] if r["winner"])


def test_countries_match_model(spark, case):
    folder, m = case
    cols = ["country_code", "country_name", "official_country_name", "capital", "region",
            "flag_url", "area", "population", "gini"]
    got = sorted(tuple(r[c] for c in ["seq"] + cols) for r in jobs.conform_schema(spark, folder).collect())
    want = sorted(tuple(r[c] for c in ["seq"] + cols) for r in m["countries"])
    assert got == want


def test_flatten_text_matches_model(spark, case):
    folder, m = case
    got = {r.seq: (r.country_name, r.capital, r.area, r.population, r.gini)
           for r in jobs.flatten_entity(spark, folder).collect()}
    want = {}
    for r in model.accepted(m["classified"]):
        f = model.flatten(r["doc"])
        want[r["seq"]] = (f["country_name"], f["capital"], f["area"], f["population"], f["gini"])
    assert got == want


def test_dimensions_and_bridges_match_model(spark, case):
    folder, m = case
    star = jobs.country_star(spark, folder)
    got_cur = sorted(tuple(r) for r in star.currencies.collect())
    want_cur = sorted((r["currency_code"], r["currency_name"], r["currency_symbol"])
                      for r in m["currencies"])
    assert got_cur == want_cur
    got_lang = sorted(tuple(r) for r in star.languages.collect())
    assert got_lang == sorted((r["language_code"], r["language_name"]) for r in m["languages"])
    key = lambda t: (t[0] is None, t[0] or 0, t[1])
    assert sorted((tuple(r) for r in star.countries_currencies.collect()), key=key) == \
        sorted(m["countries_currencies"], key=key)
    assert sorted((tuple(r) for r in star.countries_languages.collect()), key=key) == \
        sorted(m["countries_languages"], key=key)


def test_summary_matches_model(spark, case):
    folder, m = case
    got = sorted((tuple(r) for r in jobs.countries_summary(spark, folder).collect()), key=repr)
    assert got == sorted(model.summary(m), key=repr)


def test_entry_positions_are_document_order(spark, case):
    folder, m = case
    got = sorted((r.seq, r.pos, r.currency_code) for r in jobs.unnest_currencies(spark, folder).collect())
    want = sorted((seq, pos, k) for seq, _, pos, k, _ in m["currency_entries"])
    assert got == want


def test_key_collisions_match_model(spark, case):
    folder, m = case
    got = {r.country_code: r.documents for r in jobs.key_collisions(spark, folder).collect()}
    counts = {}
    for c in m["countries"]:
        counts[c["country_code"]] = counts.get(c["country_code"], 0) + 1
    assert got == {k: n for k, n in counts.items() if n > 1}


def test_name_conflicts_match_model(spark, case):
    folder, m = case
    got = {(r.kind, r.code): r.names for r in jobs.dimension_name_conflicts(spark, folder).collect()}
    names = {}
    for _, _, _, k, v in m["currency_entries"]:
        if model.kind(v) == "object":
            n = model.scalar_text(model.get(v, "name"))
            names.setdefault(("currency", k), set()).update([n] if n is not None else [])
    for _, _, _, k, v in m["language_entries"]:
        if model.kind(v) == "string":
            names.setdefault(("language", k), set()).add(v)
    assert got == {k: len(v) for k, v in names.items() if len(v) > 1}
