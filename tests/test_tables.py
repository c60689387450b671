"""Entries, joins, groupings and stored tables against a brute-force model, on whole test tables."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from starmart.plans.countries import STAR_TABLES
from starmart.plans.summary import SUMMARY_COLUMNS, VISIBLE_COLUMNS
from tests import model


@pytest.fixture(scope="module")
def m(odd):
    docs = pq.read_table(f"{odd}/country_docs.parquet", columns=["seq", "raw"]).to_pylist()
    return model.star([(r["seq"], r["raw"]) for r in docs])


@pytest.fixture(scope="module")
def star(spark, odd):
    """Stored once, for the queries that differ only in what they read from it."""
    star = jobs.country_star(spark, odd)
    star.store()
    return star


@pytest.fixture()
def on_star(monkeypatch, star):
    monkeypatch.setattr(jobs, "country_star", lambda spark, folder, materialize=True: star)


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _dimension(rows, code):
    found = defaultdict(list)
    for r in rows:
        found[r[code]].append(tuple(v for k, v in r.items() if k != code))
    return found


def _left(rows, key, found, width):
    """Each row once for every match of its column ``key``, or once with None."""
    none = [(None,) * width]
    return [r + x for r in rows for x in (found.get(r[key]) or none if r[key] is not None else none)]


def _links(pairs):
    found = defaultdict(list)
    for country, code in pairs:
        found[country].append((code,))
    return found


def test_valid_keys(spark, odd, m):
    want = {r["seq"]: model.digits(model.get(r["doc"], "ccn3")) for r in m["classified"]
            if r["winner"] and model.valid_key(model.get(r["doc"], "ccn3"))}
    assert {r.seq: r.ccn3 for r in jobs.valid_key_filter(spark, odd).collect()} == want


def test_diagnostics_and_their_counts(spark, odd, m, star):
    want = Counter((r["seq"], "reject", r["reject"], r["raw"]) for r in m["classified"] if r["reject"])
    want += Counter((r["seq"], "warn", w, r["raw"]) for r in m["classified"] if not r["reject"] for w in r["warnings"])
    assert _rows(star.diagnostics) == want
    counts = Counter((severity, reason) for _, severity, reason, _ in want)
    assert {(r.severity, r.reason): r.rows for r in jobs.quarantine_summary(spark, odd).collect()} == counts


def test_entries(spark, odd, m, on_star):
    want = Counter((seq, "currency", k, model.kind(v) == "object") for seq, _, _, k, v in m["currency_entries"])
    want += Counter((seq, "language", k, model.kind(v) == "string") for seq, _, _, k, v in m["language_entries"])
    assert _rows(jobs.typed_entry_filter(spark, odd)) == want
    got = {(r.seq, r.pos): (r.language_code, model.to_plain(model.parse(r.entry)))
           for r in jobs.unnest_languages(spark, odd).collect()}
    assert got == {(seq, pos): (k, model.to_plain(v)) for seq, _, pos, k, v in m["language_entries"]}


def test_joins(spark, odd, m, on_star):
    currencies, languages = _dimension(m["currencies"], "currency_code"), _dimension(m["languages"], "language_code")
    rows = [(c["country_code"], c["country_name"]) for c in m["countries"]]
    rows = _left(rows, 0, _links(m["countries_currencies"]), 1)
    assert _rows(jobs.join_currency_bridge(spark, odd)) == Counter(rows)
    rows = _left(rows, 2, currencies, 2)
    assert _rows(jobs.join_currency_dimension(spark, odd)) == Counter(rows)
    rows = _left([r[:4] for r in rows], 0, _links(m["countries_languages"]), 1)
    assert _rows(jobs.join_language_bridge(spark, odd)) == Counter(rows)
    assert _rows(jobs.join_language_dimension(spark, odd)) == Counter(_left(rows, 4, languages, 1))


def test_names_of_each_country(spark, odd, m, on_star):
    codes = {c["country_code"] for c in m["countries"]} - {None}
    known = []
    for links, table, code, name in (("countries_currencies", "currencies", "currency_code", "currency_name"),
                                     ("countries_languages", "languages", "language_code", "language_name")):
        names = defaultdict(set)
        for r in m[table]:
            if r[name] is not None:
                names[r[code]].add(r[name])
        known.append([(country, names[k]) for country, k in m[links] if names.get(k)])
    counts = [Counter(country for country, _ in links) for links in known]
    assert _rows(jobs.count_non_null(spark, odd)) == Counter((c, counts[0][c], counts[1][c]) for c in codes)

    lists = []
    for links in known:
        sets = defaultdict(set)
        for country, names in links:
            sets[country] |= names
        lists.append({country: ", ".join(sorted(names)) for country, names in sets.items()})
    assert _rows(jobs.distinct_string_agg(spark, odd)) == Counter((c, lists[0].get(c), lists[1].get(c)) for c in codes)
    assert _rows(jobs.empty_list_default(spark, odd)) == Counter(
        (c, lists[0].get(c, "N/A"), lists[1].get(c, "N/A")) for c in codes)


def test_country_projections(spark, odd, m, on_star):
    rows = [tuple(c[a] for a in model.ATTRS) for c in m["countries"]]
    assert _rows(jobs.display_projection(spark, odd)) == Counter(rows)
    assert _rows(jobs.null_default(spark, odd)) == Counter(
        (c["country_code"], c["country_name"], "N/A" if c["capital"] is None else c["capital"]) for c in m["countries"])
    groups = defaultdict(list)
    for row, c in zip(rows, m["countries"]):
        groups[row].append(c["country_code"])
    want = Counter(row + (tuple(sorted(codes, key=lambda c: (c is not None, c))), len(codes))
                   for row, codes in groups.items())
    assert _rows(jobs.group_by_attributes(spark, odd)) == want


def test_mart_queries(spark, odd, m, on_star):
    rows = model.summary(m)
    flag = SUMMARY_COLUMNS.index("flag_url")
    shown = jobs.visible_columns(spark, odd)
    assert shown.columns == VISIBLE_COLUMNS
    assert [f.metadata["label"] for f in shown.schema] == [c.replace("_", " ") for c in VISIBLE_COLUMNS]
    assert _rows(shown) == Counter(r[:flag] + r[flag + 1:] for r in rows)
    assert _rows(jobs.summary_view(spark, odd)) == Counter(rows) == _rows(spark.table("countries_summary"))
    kept = jobs.summary_scan(spark, odd)
    assert kept.is_cached and _rows(kept) == Counter(rows)
    kept.unpersist()

    regions = {r[3] for r in rows}
    assert _rows(jobs.distinct_regions(spark, odd)) == Counter((r,) for r in regions)
    ordered = sorted(regions, key=lambda r: (r is None, r or ""))
    assert [tuple(r) for r in jobs.region_options(spark, odd).orderBy("position").collect()] == [
        (0, "All Regions", "all"), *[(i, r, r) for i, r in enumerate(ordered, 1)]]

    def text(value):
        return "N/A" if value is None else value
    assert _rows(jobs.detail_captions(spark, odd)) == Counter(
        (r[0], r[2], r[3], f"Flag of {text(r[0])}.", f"Capital: {text(r[2])} | Region: {text(r[3])}") for r in rows)


def test_stored_tables(spark, odd, m):
    counts = {t: len(m[t]) for t in STAR_TABLES}
    assert {r.table_name: r.rows for r in jobs.normalize_star(spark, odd).collect()} == counts
    counts["countries_summary"] = len(model.summary(m))
    assert {r.table_name: r.rows for r in jobs.versioned_publish(spark, odd).collect()} == counts
    assert _rows(jobs.inferred_table_sink(spark, odd)) == Counter(
        (t, *link) for t in ("countries_currencies", "countries_languages") for link in m[t])


def test_refresh_from_responses(spark, odd):
    snapshot = [(r.seq, r.raw) for r in jobs.current_snapshot(spark, odd).select("seq", "raw").collect()]
    built = model.star(snapshot)
    want = {t: len(built[t]) for t in STAR_TABLES} | {"countries_summary": len(model.summary(built))}
    report = jobs.endpoint_refresh(spark, odd).collect()
    assert {r.table_name: r.rows for r in report} == want
    clean = want["countries"] > 0 and not any(r.violations for r in report)
    assert {r.published for r in report} == {clean}


def test_stored_documents_keep_only_noted_texts_and_are_deleted(spark, small):
    star = jobs.country_star(spark, small)
    noted = "(reject is not null or size(warnings) > 0)"
    assert star.judged.where(f"{noted} <> (raw is not null)").isEmpty()
    star.store()
    folders = list(star.made)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def left():
        return [f for f in folders
                if path(f).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path(f))]
    assert len(left()) == 6
    star.release()
    assert not left()
