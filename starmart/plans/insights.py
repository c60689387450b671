"""Queries that explain why a refresh was refused.

The gate only counts violations; these show where they come from, per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import to_int_code
from starmart.plans.countries import CountryStar


def key_collisions(star: CountryStar) -> DataFrame:
    """Country codes held by more than one accepted document, with their raw spellings.

    Dedup compares raw ccn3 values, so "042", "42" and 42 all survive it and then collide on the
    primary key.  Output: country_code, documents, spellings (the distinct raw values as compact
    JSON, sorted), first_seq, last_seq.
    """
    acc = star.judged.where(F.col("reject").isNull()).select(
        to_int_code(F.col("country_code")).alias("country_code"), "seq", "ccn3")
    return (acc.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.array_sort(F.collect_set("ccn3")).alias("spellings"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("documents") > 1))


def dimension_name_conflicts(star: CountryStar) -> DataFrame:
    """Currency and language codes that accepted entries gave more than one name.

    Output: kind, code, kept_name (the first-wins name the dimension keeps), names (distinct
    non-NULL names seen), entries (accepted entries with that code).
    """
    def conflicts(entries: DataFrame, kind: str, code: str, name: str) -> DataFrame:
        e = entries.where("accepted")
        return (e.groupBy(code)
                .agg(F.min_by(name, "seq").alias("kept_name"),
                     F.count_distinct(name).alias("names"),
                     F.count(F.lit(1)).alias("entries"))
                .where(F.col("names") > 1)
                .select(F.lit(kind).alias("kind"), F.col(code).alias("code"), "kept_name",
                        "names", "entries"))
    return conflicts(star.currency_entries, "currency", "currency_code", "currency_name") \
        .unionByName(conflicts(star.language_entries, "language", "language_code",
                               "language_name"))
