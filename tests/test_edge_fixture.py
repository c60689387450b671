"""Thirteen hand-written documents whose expected tables were derived by reading the rules.

All names and codes are made up for the test.
"""

from decimal import Decimal

import pytest

from starmart.plans import summary
from starmart.plans.countries import CountryStar

DOCS = [
    '{"ccn3":"004","name":{"common":"Arvel","official":"Republic of Arvel"},"flags":{"png":"f/4.png"},"population":1000,"capital":["Ash","Birch"],"region":"North","area":1.005,"gini":{"2019":31.5,"2001":40.0},"currencies":{"ZED":{"name":"Zed","symbol":"z"},"ALF":{"name":"Alf","symbol":"a"}},"languages":{"bbb":"Bee","aaa":"Aye"}}',
    '{"ccn3":"004","name":{"common":"Arvel again"},"currencies":{"DUP":{"name":"Dup"}}}',
    '{"ccn3":"","name":{"common":"Empty code"}}',
    '{"name":{"common":"No code"}}',
    '{"ccn3":"12a","name":{"common":"Bad code"}}',
    '{"ccn3":"000","name":{"common":"Nullia"},"population":0,"capital":[],"region":"South","area":0.5,"gini":{},"currencies":{},"languages":{}}',
    '{"ccn3":20,"name":{"common":"Borea"},"population":3000000000,"capital":["Cedar"],"region":"North","area":200,"currencies":{"ZED":{"name":"Other Zed"},"BAD":"text","NON":{}},"languages":{"aaa":"Other Aye","num":7,"ccc":"Aye"}}',
    '{"ccn3":"030","name":{"common":"Null flags"},"flags":null}',
    '{"ccn3":"030","name":{"common":"Blocked"}}',
    '{"ccn3":"040","name":{"common":"Corin"},"region":"South","currencies":null,"languages":{"ddd":"Dee"}}',
    '{"ccn3":"050","name":{"common":"Dunmar"},"currencies":{"NON":{"name":"Named late"}},"languages":null}',
    '{"ccn3":"060","name":{"common":"Twin"},"region":"East","currencies":{"ALF":{"name":"Alf"}}}',
    '{"ccn3":"061","name":{"common":"Twin"},"region":"East","currencies":{"ZED":{"name":"Zed"}}}',
]


@pytest.fixture(scope="module")
def star(spark):
    docs = spark.createDataFrame(list(enumerate(DOCS)), "seq BIGINT, raw STRING")
    return CountryStar(docs)


def test_tables(star):
    assert sorted(r.country_code for r in star.countries.collect()) == [0, 4, 20, 40, 50, 60, 61]
    assert sorted(tuple(r) for r in star.currencies.collect()) == [
        ("ALF", "Alf", "a"), ("NON", None, None), ("ZED", "Zed", "z")]
    assert sorted(tuple(r) for r in star.languages.collect()) == [
        ("aaa", "Aye"), ("bbb", "Bee"), ("ccc", "Aye")]
    assert sorted(tuple(r) for r in star.countries_currencies.collect()) == [
        (4, "ALF"), (4, "ZED"), (20, "NON"), (20, "ZED"), (50, "NON"), (60, "ALF"), (61, "ZED")]
    assert sorted(tuple(r) for r in star.countries_languages.collect()) == [
        (4, "aaa"), (4, "bbb"), (20, "aaa"), (20, "ccc")]


def test_diagnostics(star):
    got = sorted((r.seq, r.severity, r.reason) for r in star.diagnostics.collect())
    assert got == [(1, "reject", "duplicate"), (2, "reject", "invalid_key"),
                   (3, "reject", "invalid_key"), (4, "reject", "invalid_key"),
                   (7, "reject", "bad_flags"), (8, "reject", "duplicate"),
                   (9, "warn", "bad_currencies"), (10, "warn", "bad_languages")]


def test_summary(star):
    rows = {r.Country_Name: tuple(r) for r in summary.countries_summary(star).collect()}
    d = Decimal
    assert rows == {
        "Arvel": ("Arvel", "Republic of Arvel", "Ash", "North", d("1.01"), 1000, d("31.50"),
                  "f/4.png", "Alf, Zed", "Aye, Bee"),
        "Borea": ("Borea", None, "Cedar", "North", d("200.00"), 3000000000, None, None, "Zed",
                  "Aye"),
        "Corin": ("Corin", None, "N/A", "South", None, None, None, None, "N/A", "N/A"),
        "Dunmar": ("Dunmar", None, "N/A", None, None, None, None, None, "N/A", "N/A"),
        "Nullia": ("Nullia", None, "N/A", "South", d("0.50"), 0, None, None, "N/A", "N/A"),
        "Twin": ("Twin", None, "N/A", "East", None, None, None, None, "Alf, Zed", "N/A"),
    }


@pytest.mark.parametrize("change, rule", [
    ('{"ccn3":"4","name":{"common":"Four"}}', ("countries", "primary_key")),
    ('{"ccn3":"070","name":{"common":"Zero area"},"area":0}', ("countries", "area_positive")),
    ('{"ccn3":"071","name":{"common":"Tiny"},"area":0.004}', ("countries", "area_positive")),
    ('{"ccn3":"072","name":{"common":"Minus"},"population":-1}',
     ("countries", "population_non_negative")),
    ('{"ccn3":"073","name":{"common":"Unequal"},"gini":{"2000":-0.5}}', ("countries", "gini_range")),
    ('{"ccn3":"074","name":{"common":"Full"},"gini":{"2000":100}}', ("countries", "conform")),
    ('{"ccn3":"075","name":{"common":"Huge"},"area":1e10}', ("countries", "conform")),
    ('{"ccn3":"076","name":{"common":"Long"},"currencies":{"ABCD":{"name":"x"}}}',
     ("currencies", "conform")),
])
def test_each_failing_input_trips_its_rule(spark, change, rule):
    from starmart.plans.checks import gate_report
    docs = spark.createDataFrame(list(enumerate(DOCS + [change])), "seq BIGINT, raw STRING")
    report = {(r.table_name, r.rule): r.violations for r in gate_report(CountryStar(docs)).collect()}
    assert len(report) == 15
    assert report[rule] > 0


def test_clean_input_passes_the_gate(spark):
    from starmart.plans.checks import gate_report
    clean = [DOCS[0], DOCS[5]]
    docs = spark.createDataFrame(list(enumerate(clean)), "seq BIGINT, raw STRING")
    report = [r.violations for r in gate_report(CountryStar(docs)).collect()]
    assert len(report) == 15 and sum(report) == 0


def test_diagnostics_write_counts_reasons(star, workdir):
    from starmart.operators.quarantine import write_diagnostics
    table, counts = write_diagnostics(star.diagnostics, f"{workdir}/diag",
                                      [("reject", "duplicate"), ("reject", "invalid_key"),
                                       ("warn", "bad_currencies"), ("reject", "bad_gini")])
    assert table.count() == 8
    assert counts == {("reject", "duplicate"): 2, ("reject", "invalid_key"): 3,
                      ("warn", "bad_currencies"): 1, ("reject", "bad_gini"): 0}
