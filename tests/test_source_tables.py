"""Source queries over whole test tables against brute-force Python versions."""

import json

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from tests import model


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


def _docs(folder):
    return pq.read_table(f"{folder}/country_docs.parquet").to_pylist()


def test_parse_documents(spark, folder):
    got = {r.seq: r for r in jobs.parse_documents_job(spark, folder).collect()}
    rows = _docs(folder)
    assert len(got) == len(rows)
    for d in rows:
        v = model.parse(d["raw"].strip(" \t\n\r"))
        r = got[d["seq"]]
        assert r.parsed == (model.kind(v) == "object")
        if not r.parsed:
            assert r.ccn3 is None and r.currency_codes is None
            continue
        cur, lang = model.get(v, "currencies"), model.get(v, "languages")
        assert r.currency_codes == ([k for k, _ in cur] if model.kind(cur) == "object" else None)
        assert r.language_codes == ([k for k, _ in lang] if model.kind(lang) == "object" else None)
        name = model.get(v, "name")
        common = model.get(name, "common")
        assert r.name_common == (common if model.kind(common) == "string" else None)
        pop = model.get(v, "population")
        want_pop = (int(pop.text) if model.kind(pop) == "number" and pop.integer_literal
                    and -(2 ** 63) <= int(pop.text) < 2 ** 63 else None)
        assert r.population == want_pop
        gini = model.get(v, "gini")
        if model.kind(gini) == "object":
            assert [g.year for g in r.gini] == [k for k, _ in gini]


def test_first_gini_value(spark, folder):
    got = {r.seq: r.gini for r in jobs.first_map_value(spark, folder).collect()}
    want = {}
    for d in _docs(folder):
        v = model.parse(d["raw"].strip(" \t\n\r"))
        if model.kind(v) != "object":
            continue
        g = model.get(v, "gini")
        first = g[0][1] if model.kind(g) == "object" and g else model.MISSING
        want[d["seq"]] = first
    assert set(got) == set(want)
    for seq, first in want.items():
        if first is model.MISSING:
            assert got[seq] is None
        else:
            assert model.to_plain(model.parse(got[seq])) == model.to_plain(first), seq


def test_responses(spark, folder):
    rows = pq.read_table(f"{folder}/api_responses.parquet").to_pylist()
    checked = {r.response_id: (r.outcome, r.documents)
               for r in jobs.response_check(spark, folder).collect()}
    scanned = {}
    for r in jobs.json_array_scan(spark, folder).collect():
        scanned.setdefault(r.response_id, {})[r.pos] = r.raw
    for r in rows:
        body = model.parse(r["body"].strip(" \t\n\r")) if r["body"] is not None else model.MISSING
        if r["status"] is None:
            want = ("no_response", None)
        elif r["status"] != 200:
            want = ("http_error", None)
        elif body is model.MISSING:
            want = ("malformed", None)
        elif model.kind(body) != "array":
            want = ("not_array", None)
        else:
            want = ("ok", len(body))
        assert checked[r["response_id"]] == want, r["response_id"]
        if want[0] == "ok":
            got = scanned.get(r["response_id"], {})
            assert sorted(got) == list(range(len(body)))
            for pos, element in enumerate(body):
                assert model.to_plain(model.parse(got[pos])) == model.to_plain(element)


def test_approx_distinct_keys_within_five_percent(spark, folder):
    exact = {}
    for d in _docs(folder):
        v = model.parse(d["raw"].strip(" \t\n\r"))
        if model.kind(v) != "object" or model.kind(model.get(v, "ccn3")) in ("array", "object"):
            continue
        exact.setdefault(d["endpoint_id"], set()).add(model.raw_key(model.get(v, "ccn3")))
    got = {r.endpoint_id: r.distinct_keys for r in jobs.approx_distinct_keys(spark, folder).collect()}
    for endpoint, keys in exact.items():
        assert abs(got[endpoint] - len(keys)) <= 0.05 * len(keys), (endpoint, got[endpoint], len(keys))


def test_snapshot_documents_keep_key_order(spark, folder):
    bodies = {r["response_id"]: r["body"] for r in
              pq.read_table(f"{folder}/api_responses.parquet").to_pylist()}
    checked = 0
    for r in jobs.current_snapshot(spark, folder).collect():
        original = model.parse(bodies[r.response_id].strip(" \t\n\r"))[r.pos]
        copy = model.parse(r.raw)
        if model.kind(original) == "object":
            assert [k for k, _ in copy] == [k for k, _ in original]
            g, h = model.get(original, "gini"), model.get(copy, "gini")
            if model.kind(g) == "object":
                assert [k for k, _ in h] == [k for k, _ in g]
                checked += 1
    assert checked > 0
