"""The ``countries_summary`` mart and the intermediate steps it is made of.

One row per group of countries equal on the eight non-key attributes (NULL equals NULL, text
compares exactly), so twins that differ only in their code share a row.  Currencies and
Languages list the group's distinct known names, sorted by code point and joined with ', ', or
'N/A'.  A NULL capital shows as 'N/A' after grouping, so a literal 'N/A' capital stays its own
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.mart import (
    attach_sets, group_lists, label_sets, sorted_list, with_default)
from starmart.plans.countries import CountryStar

ATTRIBUTES = ["country_name", "official_country_name", "capital", "region", "area", "population",
              "gini", "flag_url"]

# Mart columns: (source attribute or list, column name, display label).
DISPLAY = [
    ("country_name", "Country_Name", "Country Name"),
    ("official_country_name", "Official_Country_Name", "Official Country Name"),
    ("capital", "Capital", "Capital"),
    ("region", "Region", "Region"),
    ("area", "Area", "Area"),
    ("population", "Population", "Population"),
    ("gini", "GINI", "GINI"),
    ("flag_url", "flag_url", "flag_url"),
]
SUMMARY_COLUMNS = [c for _, c, _ in DISPLAY] + ["Currencies", "Languages"]
VISIBLE_COLUMNS = [c for c in SUMMARY_COLUMNS if c != "flag_url"]
# Display label -> column, for the nine visible columns.
LABELS = {c.replace("_", " "): c for c in VISIBLE_COLUMNS}

SUMMARY_SCHEMA = ("Country_Name STRING, Official_Country_Name STRING, Capital STRING, "
                  "Region STRING, Area DECIMAL(12,2), Population BIGINT, GINI DECIMAL(4,2), "
                  "flag_url STRING, Currencies STRING, Languages STRING")


def labelled(col, name: str, label: str):
    return col.alias(name, metadata={"label": label})


def name_sets(star: CountryStar) -> tuple[DataFrame, DataFrame]:
    """Per country code (of each snapshot), the sets of known currency names and language names."""
    cur = label_sets(star.countries_currencies, star.currencies, "country_code", "currency_code",
                     "currency_name", "currency_names", star.scope)
    lang = label_sets(star.countries_languages, star.languages, "country_code", "language_code",
                      "language_name", "language_names", star.scope)
    return cur, lang


def countries_summary(star: CountryStar) -> DataFrame:
    """The mart: grouped attributes with their Currencies and Languages lists."""
    cur, lang = name_sets(star)
    facts = attach_sets(star.countries, [*star.scope, "country_code"], [cur, lang])
    grouped = group_lists(facts, [*star.scope, *ATTRIBUTES], ["currency_names", "language_names"])
    cols = [F.col(c) for c in star.scope]
    for source, name, label in DISPLAY:
        value = F.col(source)
        if source == "capital":
            value = with_default(value)
        cols.append(labelled(value, name, label))
    cols.append(with_default(sorted_list(F.col("currency_names"))).alias("Currencies"))
    cols.append(with_default(sorted_list(F.col("language_names"))).alias("Languages"))
    return grouped.select(*cols)


def group_by_attributes(star: CountryStar) -> DataFrame:
    """Groups of countries equal on the eight attributes, with their sorted codes and count."""
    return (star.countries.groupBy(*ATTRIBUTES)
            .agg(F.array_sort(F.collect_list("country_code")).alias("codes"),
                 F.count(F.lit(1)).alias("countries"),
                 F.sum(F.when(F.col("country_code").isNull(), 1).otherwise(0)).alias("nulls"))
            .select(*ATTRIBUTES,
                    F.concat(F.array_repeat(F.lit(None).cast("int"), F.col("nulls").cast("int")),
                             F.col("codes")).alias("country_codes"),
                    "countries"))


def count_non_null(star: CountryStar) -> DataFrame:
    """Per country code, links whose currency or language name is known (repeats counted)."""
    def known(bridge, dim, code, name, alias):
        named = dim.where(F.col(name).isNotNull()).select(code).distinct()
        links = bridge.where(F.col("country_code").isNotNull()).join(named, code, "left_semi")
        return links.groupBy("country_code").agg(F.count(F.lit(1)).alias(alias))
    cur = known(star.countries_currencies, star.currencies, "currency_code", "currency_name",
                "currency_names")
    lang = known(star.countries_languages, star.languages, "language_code", "language_name",
                 "language_names")
    codes = star.countries.select("country_code").where(F.col("country_code").isNotNull()).distinct()
    return attach_sets(codes, "country_code", [cur, lang]).select(
        "country_code",
        F.coalesce("currency_names", F.lit(0)).cast("bigint").alias("currency_names"),
        F.coalesce("language_names", F.lit(0)).cast("bigint").alias("language_names"))


def distinct_string_agg(star: CountryStar) -> DataFrame:
    """Per country code, the sorted comma lists of its distinct currency and language names."""
    cur, lang = name_sets(star)
    codes = star.countries.select("country_code").where(F.col("country_code").isNotNull()).distinct()
    joined = attach_sets(codes, "country_code", [cur, lang])
    return joined.select("country_code",
                         sorted_list(F.col("currency_names")).alias("currencies"),
                         sorted_list(F.col("language_names")).alias("languages"))


def empty_list_default(star: CountryStar) -> DataFrame:
    """As :func:`distinct_string_agg`, with 'N/A' for a missing list."""
    d = distinct_string_agg(star)
    return d.select("country_code", with_default(F.col("currencies")).alias("Currencies"),
                    with_default(F.col("languages")).alias("Languages"))


def display_projection(star: CountryStar) -> DataFrame:
    """Countries rows under their display names, without the code and without defaults."""
    return star.countries.select(*[labelled(F.col(s), n, lab) for s, n, lab in DISPLAY])


def null_default(star: CountryStar) -> DataFrame:
    return star.countries.select("country_code", "country_name",
                                 with_default(F.col("capital")).alias("Capital"))


def visible_columns(summary: DataFrame) -> DataFrame:
    """Every mart column but flag_url, labelled with blanks for underscores."""
    return summary.select(*[labelled(F.col(c), c, c.replace("_", " ")) for c in VISIBLE_COLUMNS])


def join_currency_bridge(star: CountryStar) -> DataFrame:
    """Countries left-joined to their currency links (the first join of the plain mart query)."""
    c = star.countries.select("country_code", "country_name")
    return c.join(star.countries_currencies, "country_code", "left").select(
        "country_code", "country_name", "currency_code")


def join_currency_dimension(star: CountryStar) -> DataFrame:
    j = join_currency_bridge(star)
    return j.join(star.currencies, "currency_code", "left").select(
        "country_code", "country_name", "currency_code", "currency_name", "currency_symbol")


def join_language_bridge(star: CountryStar) -> DataFrame:
    j = join_currency_dimension(star).drop("currency_symbol")
    return j.join(star.countries_languages, "country_code", "left").select(
        "country_code", "country_name", "currency_code", "currency_name", "language_code")


def join_language_dimension(star: CountryStar) -> DataFrame:
    j = join_language_bridge(star)
    return j.join(star.languages, "language_code", "left").select(
        "country_code", "country_name", "currency_code", "currency_name", "language_code",
        "language_name")
