"""The countries configuration: raw documents -> quarantine -> five star tables.

Stages, all lazy DataFrames over one input:

1. :func:`classify` parses every row, computes the raw dedup key, marks the first document per
   key (smallest ``seq``; a first pass reads only the key) and assigns each row at most one
   reject reason plus warnings.
2. :func:`judged_documents` keeps, per row, the verdict and, for accepted rows, the extracted
   fields.  A run materialises this table once; diagnostics and all five tables read it, so the
   documents are not parsed again per table.
3. The fact, the two dimensions and the two bridges derive from the accepted rows.

Rules, in the order a document is judged:

* ``malformed`` - not strict JSON (or a key twice in one object); ``not_object``;
  ``bad_key`` - ccn3 is an array or object;
* ``duplicate`` - an earlier ``seq`` has the same raw ccn3 (strings exactly, numbers by value);
  dedup runs before validation, so a rejected first document still claims its key;
* ``invalid_key`` - ccn3 is not a non-empty ASCII digit string or a positive integer literal;
* ``bad_gini`` / ``bad_capital`` - truthy and of an unusable type; ``bad_name`` / ``bad_flags`` -
  present but null or not an object (a missing field is harmless).

Accepted documents may carry warnings: ``capital_string`` (the capital is a plain string and is
dropped), ``bad_currencies`` (currencies present but not an object: the document then contributes
neither currency nor language links), ``bad_languages`` (languages present but not an object).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.json_values import (
    ARRAY, MISSING, OBJECT, STRING, compact_json, first_element, is_falsy, json_kind,
    scalar_text)
from starmart.functions.keys import (
    digit_text, digits_value, is_digit_key, key_text, raw_key, to_int_code)
from starmart.operators.conform import conform, violation_rows
from starmart.operators.dedup import first_per_key, mark_first
from starmart.operators.quarantine import all_reasons, diagnostics, first_reason
from starmart.session import delete_folder, materialize
from starmart.sources.documents import ordered_maps, with_fields

# Declared column types of the star tables.
COUNTRY_TYPES = [
    ("country_code", "int"),
    ("country_name", "varchar(100)"),
    ("official_country_name", "string"),
    ("capital", "varchar(100)"),
    ("region", "varchar(50)"),
    ("flag_url", "string"),
    ("area", "decimal(12,2)"),
    ("population", "bigint"),
    ("gini", "decimal(4,2)"),
]
CURRENCY_TYPES = [("currency_code", "varchar(3)"), ("currency_name", "varchar(50)"),
                  ("currency_symbol", "varchar(15)")]
LANGUAGE_TYPES = [("language_code", "varchar(3)"), ("language_name", "varchar(50)")]

COUNTRY_COLUMNS = [c for c, _ in COUNTRY_TYPES]
TEXT_COLUMNS = COUNTRY_COLUMNS[1:]

STAR_SCHEMAS = {
    "countries": "country_code INT, country_name STRING, official_country_name STRING, "
                 "capital STRING, region STRING, flag_url STRING, area DECIMAL(12,2), "
                 "population BIGINT, gini DECIMAL(4,2)",
    "currencies": "currency_code STRING, currency_name STRING, currency_symbol STRING",
    "languages": "language_code STRING, language_name STRING",
    "countries_currencies": "country_code INT, currency_code STRING",
    "countries_languages": "country_code INT, language_code STRING",
}
STAR_TABLES = list(STAR_SCHEMAS)

REJECT_REASONS = ["malformed", "not_object", "bad_key", "duplicate", "invalid_key", "bad_gini",
                  "bad_capital", "bad_name", "bad_flags"]
WARN_REASONS = ["capital_string", "bad_currencies", "bad_languages"]


def _c(name: str):
    return F.col(name)


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Parse every row and add ``rkey``, the raw dedup key (NULL for rows that take no part)."""
    p = with_fields(docs)
    participant = _c("is_object") & ~_c("k_ccn3").isin(ARRAY, OBJECT)
    return p.withColumn("rkey", F.when(participant, raw_key(_c("f_ccn3"), _c("k_ccn3"))))


def judge(p: DataFrame) -> DataFrame:
    """Add ``valid_key``, ``reject`` (first matching reason or NULL) and ``warnings``.

    Expects the columns of :func:`keyed_documents` plus ``is_winner``.
    """
    p = p.withColumn("valid_key", is_digit_key(_c("f_ccn3")))

    def present(f: str):
        return _c(f"k_{f}") != MISSING

    rules = [
        ("malformed", ~_c("is_json")),
        ("not_object", ~_c("is_object")),
        ("bad_key", _c("k_ccn3").isin(ARRAY, OBJECT)),
        ("duplicate", ~_c("is_winner")),
        ("invalid_key", ~_c("valid_key")),
        ("bad_gini", ~is_falsy(_c("f_gini")) & (_c("k_gini") != OBJECT)),
        ("bad_capital", ~is_falsy(_c("f_capital")) & ~_c("k_capital").isin(ARRAY, STRING)),
        ("bad_name", present("name") & (_c("k_name") != OBJECT)),
        ("bad_flags", present("flags") & (_c("k_flags") != OBJECT)),
    ]
    currencies_ok = _c("k_currencies").isin(MISSING, OBJECT)
    warnings = [
        ("capital_string", (_c("k_capital") == STRING)
         & (F.try_variant_get(_c("f_capital"), "$", "string") != "")),
        ("bad_currencies", ~currencies_ok),
        ("bad_languages", currencies_ok & present("languages") & (_c("k_languages") != OBJECT)),
    ]
    return p.select("*", first_reason(rules).alias("reject"),
                    all_reasons(warnings).alias("warnings"))


def classify(docs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Parse and judge every input row (lazy), each ``scope`` on its own.

    Adds the parsed fields (see :func:`starmart.sources.documents.with_fields`), ``rkey``,
    ``is_winner`` (first document of its key), ``valid_key``, ``reject`` and ``warnings``.
    The winner aggregate reads only the key, so Catalyst prunes that pass to the ccn3 field.
    """
    return judge(mark_first(keyed_documents(docs), "rkey", "seq", "is_winner", scope=scope))


ACCEPTED_COLUMNS = ["seq", "country_code", "ccn3_digits", *TEXT_COLUMNS, "currencies", "languages"]


def judged_documents(classified: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One narrow row per input row: the verdict, plus the extracted fields of accepted rows.

    Columns: the scope, seq, raw (only of documents with a reject reason or a warning), is_winner, valid_key, ccn3
    (compact JSON text), ccn3_digits, reject, warnings, and for accepted rows (NULL otherwise) country_code (DECIMAL(38,0), NULL beyond 38
    digits), the eight text attributes of flatten (before conformance), ``currencies`` (ordered
    map of VARIANT, NULL unless an object) and ``languages`` (likewise, NULL also when currencies
    is unusable).  Diagnostics and the star tables both derive from this one table, so a refresh
    parses each document once after the winner pass.
    """
    ok = _c("reject").isNull()
    digits = digit_text(_c("f_ccn3"))
    name = _c("f_name")
    step = classified.select(
        "*", F.when(ok & _c("k_gini").isin(OBJECT) | ok & _c("k_currencies").isin(OBJECT)
                    | ok & _c("k_languages").isin(OBJECT), ordered_maps(_c("raw"))).alias("_maps"))
    currencies_ok = _c("k_currencies").isin(MISSING, OBJECT)
    gini_first = F.get(F.map_values(_c("_maps").getField("gini")), 0)

    def acc(col):
        return F.when(ok, col)

    noted = ~ok | (F.size("warnings") > 0)
    return step.select(
        *scope, "seq", F.when(noted, _c("raw")).alias("raw"), "is_winner", "valid_key",
        key_text(_c("f_ccn3")).alias("ccn3"),
        digits.alias("ccn3_digits"),
        "reject", "warnings",
        acc(digits_value(digits)).alias("country_code"),
        acc(scalar_text(F.variant_get(name, "$.common", "variant"))).alias("country_name"),
        acc(scalar_text(F.variant_get(name, "$.official", "variant")))
        .alias("official_country_name"),
        acc(F.when(_c("k_capital") == ARRAY, scalar_text(first_element(_c("f_capital")))))
        .alias("capital"),
        acc(scalar_text(_c("f_region"))).alias("region"),
        acc(scalar_text(F.variant_get(_c("f_flags"), "$.png", "variant"))).alias("flag_url"),
        acc(scalar_text(_c("f_area"))).alias("area"),
        acc(scalar_text(_c("f_population"))).alias("population"),
        acc(F.when(_c("k_gini") == OBJECT, scalar_text(gini_first))).alias("gini"),
        acc(F.when(_c("k_currencies") == OBJECT, _c("_maps").getField("currencies")))
        .alias("currencies"),
        acc(F.when(currencies_ok & (_c("k_languages") == OBJECT),
                   _c("_maps").getField("languages"))).alias("languages"),
    )


def dedup_winners(judged: DataFrame) -> DataFrame:
    """The first document per raw key: seq and the ccn3 as compact JSON text."""
    return judged.where(_c("is_winner")).select("seq", "ccn3")


def accepted_documents(judged: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The accepted rows of :func:`judged_documents` with the fields the star tables need."""
    return judged.where(_c("reject").isNull()).select(*scope, *ACCEPTED_COLUMNS)


def flatten(accepted: DataFrame) -> DataFrame:
    """The nine country columns as text, one row per accepted document (code as DECIMAL)."""
    return accepted.select("seq", "country_code", *TEXT_COLUMNS)


def conform_countries(accepted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Countries coerced to their declared types; keeps the scope, ``seq`` and ``violations``."""
    prepared = accepted.select(*scope, "seq", F.col("ccn3_digits").alias("country_code"), *TEXT_COLUMNS)
    return conform(prepared, COUNTRY_TYPES, keep=[*scope, "seq"])


def conform_alone(docs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The conformed country of every document that has a code, each judged as if it were the only one.

    Copies of a document thus count each time.  ``scope`` names columns of ``docs`` to keep.
    """
    alone = judge(keyed_documents(docs).withColumn("is_winner", F.lit(True)))
    return conform_countries(accepted_documents(judged_documents(alone, scope), scope), scope).where("country_code is not null")


def unnest(accepted: DataFrame, column: str, code: str, scope: Sequence[str] = ()) -> DataFrame:
    """One row per entry of an ordered map column: the scope, seq, country_code, pos, code, value."""
    return accepted.select(
        *scope, "seq", "country_code", F.posexplode(column).alias("pos", code, "value"))


def currency_entries(accepted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Currency entries with ``accepted`` (value is an object), name and symbol as text."""
    e = unnest(accepted, "currencies", "currency_code", scope)
    return e.select(
        *scope, "seq", "country_code", "pos", "currency_code",
        compact_json(F.col("value")).alias("entry"),
        (json_kind(F.col("value")) == OBJECT).alias("accepted"),
        scalar_text(F.variant_get(F.col("value"), "$.name", "variant")).alias("currency_name"),
        scalar_text(F.variant_get(F.col("value"), "$.symbol", "variant")).alias("currency_symbol"))


def language_entries(accepted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Language entries with ``accepted`` (value is a string) and the name."""
    e = unnest(accepted, "languages", "language_code", scope)
    is_str = json_kind(F.col("value")) == STRING
    return e.select(
        *scope, "seq", "country_code", "pos", "language_code",
        compact_json(F.col("value")).alias("entry"),
        is_str.alias("accepted"),
        F.when(is_str, F.try_variant_get(F.col("value"), "$", "string")).alias("language_name"))


def currency_dimension(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per currency code; the accepted entry of smallest seq fixes name and symbol."""
    return first_per_key(entries.where("accepted"), "currency_code", "seq",
                         ["currency_name", "currency_symbol"], scope)


def language_dimension(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per language code; the accepted entry of smallest seq fixes the name."""
    return first_per_key(entries.where("accepted"), "language_code", "seq", ["language_name"], scope)


def bridge(entries: DataFrame, code: str, scope: Sequence[str] = ()) -> DataFrame:
    """One link per accepted entry: the scope, country_code INT, code."""
    return entries.where("accepted").select(*scope, to_int_code(F.col("country_code")).alias("country_code"),
                                            code)


@dataclass
class CountryStar:
    """All tables of one normalization run over a document table ``(seq, raw, ...)``.

    With ``materialize`` the judged documents are stored once, and the diagnostics and every table derive from
    that copy; without it everything stays one lazy plan, which suits jobs with a single output.

    ``scope`` names columns of ``docs`` that tell independent snapshots apart.  Each snapshot is then normalized as
    if it were alone, all in the same jobs, and every table begins with these columns.
    """

    docs: DataFrame
    materialize: bool = True
    made: list[str] = field(default_factory=list)
    scope: tuple[str, ...] = ()

    @cached_property
    def classified(self) -> DataFrame:
        return classify(self.docs, self.scope)

    @cached_property
    def judged(self) -> DataFrame:
        j = judged_documents(self.classified, self.scope)
        return materialize(j, "judged", self.made) if self.materialize else j

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_documents(self.judged, self.scope)

    @cached_property
    def diagnostics(self) -> DataFrame:
        return diagnostics(self.judged, "reject", "warnings", scope=self.scope)

    @cached_property
    def conformed(self) -> DataFrame:
        return conform_countries(self.accepted, self.scope)

    @cached_property
    def countries(self) -> DataFrame:
        return self.conformed.select(*self.scope, *COUNTRY_COLUMNS)

    @cached_property
    def currency_entries(self) -> DataFrame:
        return currency_entries(self.accepted, self.scope)

    @cached_property
    def language_entries(self) -> DataFrame:
        return language_entries(self.accepted, self.scope)

    @cached_property
    def currencies_raw(self) -> DataFrame:
        """Currency dimension before lengths are enforced."""
        return currency_dimension(self.currency_entries, self.scope)

    @cached_property
    def languages_raw(self) -> DataFrame:
        return language_dimension(self.language_entries, self.scope)

    @cached_property
    def currencies_conformed(self) -> DataFrame:
        """Currency dimension with enforced lengths, the code as written (``row_key``) and ``violations``."""
        return conform(self.currencies_raw.withColumn("row_key", F.col("currency_code")), CURRENCY_TYPES,
                       keep=[*self.scope, "row_key"])

    @cached_property
    def languages_conformed(self) -> DataFrame:
        return conform(self.languages_raw.withColumn("row_key", F.col("language_code")), LANGUAGE_TYPES,
                       keep=[*self.scope, "row_key"])

    @cached_property
    def currencies(self) -> DataFrame:
        return self.currencies_conformed.drop("violations", "row_key")

    @cached_property
    def languages(self) -> DataFrame:
        return self.languages_conformed.drop("violations", "row_key")

    @cached_property
    def countries_currencies(self) -> DataFrame:
        return bridge(self.currency_entries, "currency_code", self.scope)

    @cached_property
    def countries_languages(self) -> DataFrame:
        return bridge(self.language_entries, "language_code", self.scope)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def store(self) -> None:
        """Compute each of the five tables once; all that is asked of them later reads the stored copies."""
        for name in ("conformed", "currencies_conformed", "languages_conformed", "countries_currencies",
                     "countries_languages"):
            setattr(self, name, materialize(getattr(self, name), name, self.made))

    def release(self) -> None:
        """Delete the copies that this run stored; its tables can't be read afterwards."""
        while self.made:
            delete_folder(self.docs.sparkSession, self.made.pop())

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "CountryStar":
        """A star over already stored tables (no documents behind it)."""
        star = cls(docs=None, materialize=False)
        for name, df in tables.items():
            star.__dict__[name] = df
        return star

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    @cached_property
    def conform_violations(self) -> DataFrame:
        countries = violation_rows(self.conformed, "countries", F.col("seq"))
        cur = violation_rows(self.currencies_conformed, "currencies", F.col("row_key"))
        lang = violation_rows(self.languages_conformed, "languages", F.col("row_key"))
        return countries.unionByName(cur).unionByName(lang)
