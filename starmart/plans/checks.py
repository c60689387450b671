"""Integrity checks over the star tables, delete requests and the publishing gate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import DIGITS, digits_value, to_int_code
from starmart.operators.constraints import key_groups, keep_linked, not_true, orphans
from starmart.plans.countries import CountryStar
from starmart.session import materialize

PRIMARY_KEYS = {"countries": "country_code", "currencies": "currency_code",
                "languages": "language_code"}
BRIDGES = {"countries_currencies": ("currency_code", "currencies"),
           "countries_languages": ("language_code", "languages")}
DELETE_TARGETS = ["countries", "currencies", "languages"]


def check_primary_key(star: CountryStar) -> DataFrame:
    """Key values that are NULL or repeated, per table: table_name, key_value, rows."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        g = key_groups(star.table(table), [key])
        parts.append(g.select(F.lit(table).alias("table_name"),
                              F.col(key).cast("string").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_composite_key(star: CountryStar) -> DataFrame:
    """(country, code) pairs of the bridges that are incomplete or repeated."""
    parts = []
    for table, (code, _) in BRIDGES.items():
        g = key_groups(star.table(table), ["country_code", code])
        parts.append(g.select(F.lit(table).alias("table_name"), "country_code",
                              F.col(code).alias("code"), "rows"))
    return parts[0].unionByName(parts[1])


def area_not_positive(countries: DataFrame) -> DataFrame:
    return countries.where(not_true(F.col("area") > 0)).select("country_code", "country_name",
                                                                 "area")


def population_negative(countries: DataFrame) -> DataFrame:
    return countries.where(not_true(F.col("population") >= 0)).select(
        "country_code", "country_name", "population")


def gini_out_of_range(countries: DataFrame) -> DataFrame:
    return countries.where(not_true(F.col("gini").between(0, 100))).select(
        "country_code", "country_name", "gini")


def deleted_key(target: Column, target_key: Column) -> Column:
    """The key that a delete request names, as text in the form of its table; NULL if the request does not apply."""
    code = F.when(target_key.rlike(DIGITS), to_int_code(digits_value(target_key))).cast("string")
    return F.when(target == "countries", code).when(target.isin(*DELETE_TARGETS), target_key)


def deleted_keys(deletions: DataFrame) -> dict[str, DataFrame]:
    """Per target table, the distinct keys named by applicable delete requests.

    A request applies when its target is exactly one of the three parent tables.  A country key
    must be ASCII digits and matches by value ('042' deletes 42); other keys match exactly.
    """
    d = deletions.select("target", "target_key").where(F.col("target").isin(*DELETE_TARGETS))
    country = (d.where((F.col("target") == "countries") & F.col("target_key").rlike(DIGITS))
               .select(digits_value(F.col("target_key")).alias("_v"))
               .where(F.col("_v") <= 2147483647)
               .select(F.col("_v").cast("int").alias("country_code")).distinct())
    cur = (d.where(F.col("target") == "currencies")
           .select(F.col("target_key").alias("currency_code")).distinct())
    lang = (d.where(F.col("target") == "languages")
            .select(F.col("target_key").alias("language_code")).distinct())
    return {"countries": country, "currencies": cur, "languages": lang}


def after_deletions(star: CountryStar, deletions: DataFrame, cascade: bool) -> dict[str, DataFrame]:
    """The five tables after the delete requests, with or without cascading to the bridges."""
    keys = deleted_keys(deletions)
    out = {t: keep_linked(star.table(t), PRIMARY_KEYS[t], keys[t]) for t in DELETE_TARGETS}
    for bridge, (code, dim) in BRIDGES.items():
        b = star.table(bridge)
        if cascade:
            b = keep_linked(b, "country_code", keys["countries"])
            b = keep_linked(b, code, keys[dim])
        out[bridge] = b
    return out


def check_foreign_key(star: CountryStar, deletions: DataFrame) -> DataFrame:
    """Bridge links whose parent is missing after a delete that did not cascade."""
    t = after_deletions(star, deletions, cascade=False)
    parts = []
    for bridge, (code, dim) in BRIDGES.items():
        b = t[bridge]
        for parent, key in (("countries", "country_code"), (dim, code)):
            o = orphans(b, key, t[parent])
            parts.append(o.select(F.lit(bridge).alias("table_name"), F.lit(parent).alias("parent"),
                                  "country_code", F.col(code).alias("code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows remaining and removed per table."""
    parts = []
    for name in ["countries", "currencies", "languages", "countries_currencies",
                 "countries_languages"]:
        b = before[name].agg(F.count(F.lit(1)).alias("_b")).withColumn("table_name", F.lit(name))
        a = after[name].agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        parts.append(a.join(b, "table_name").select(
            "table_name", "rows", (F.col("_b") - F.col("rows")).alias("removed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_counts(df: DataFrame, keys: list[str], scope: Sequence[str] = (), **rules: Column) -> DataFrame:
    """One row per key and scope: its ``rows``, how many of them break each rule, and ``surplus``.

    ``surplus`` counts the violations of the key itself: every row of an incomplete key, and the
    rows beyond the first of a complete one.
    """
    grouped = df.groupBy(*scope, *keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    return grouped.withColumn("surplus", F.col("rows") - complete.cast("int"))


def _report(counts: DataFrame, table: str, scope: Sequence[str], **rules: str) -> DataFrame:
    """(table_name, rule, violations), after the scope, with the sum of a column of ``counts`` for each rule."""
    pairs = ", ".join(f"'{rule}', coalesce(sum({column}), 0L)" for rule, column in rules.items())
    totals = counts.groupBy(*scope).agg(F.expr(f"map({pairs})").alias("totals"))
    return totals.select(*scope, F.explode("totals").alias("rule", "violations")).select(
        *scope, F.lit(table).alias("table_name"), "rule", "violations")


def gate_report(star: CountryStar) -> DataFrame:
    """Fifteen (table_name, rule, violations) rows; the gate passes when all are zero.

    Each table is read once and reduced to one row per key, which is stored.  These counts give the
    rules of the table's own rows, and they are the parents that links are looked up in.  A star over several
    snapshots gives these rows for each snapshot, without those of tables that are empty there.
    """
    scope = star.scope
    nonconforming = F.size("violations") > 0
    parents = {
        "countries": _key_counts(
            star.conformed, ["country_code"], scope, conform=nonconforming, area_positive=not_true(F.col("area") > 0),
            population_non_negative=not_true(F.col("population") >= 0),
            gini_range=not_true(F.col("gini").between(0, 100))),
        "currencies": _key_counts(star.currencies_conformed, ["currency_code"], scope, conform=nonconforming),
        "languages": _key_counts(star.languages_conformed, ["language_code"], scope, conform=nonconforming),
    }
    parents = {table: materialize(counts, f"{table}-keys", star.made) for table, counts in parents.items()}
    parts = []
    for table, counts in parents.items():
        own = [c for c in counts.columns if c not in (*scope, PRIMARY_KEYS[table], "rows", "surplus")]
        parts.append(_report(counts, table, scope, primary_key="surplus", **{rule: rule for rule in own}))
    for bridge, (code, dim) in BRIDGES.items():
        links = _key_counts(star.table(bridge), ["country_code", code], scope)
        for table, key in (("countries", "country_code"), (dim, code)):
            known = parents[table].select(*scope, key, F.lit(True).alias(f"in_{table}"))
            links = links.join(known, [*scope, key], "left")
        missing = {f"foreign_key_{table}": f"if({key} is not null and in_{table} is null, rows, 0L)"
                   for table, key in (("countries", "country_code"), (dim, code))}
        parts.append(_report(links, bridge, scope, composite_key="surplus", **missing))
    return reduce(DataFrame.unionByName, parts)


def composite_key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Generic composite-key check: incomplete or repeated key tuples with their row count."""
    return key_groups(df, keys).select(*keys, "rows")


def missing_parents(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Generic foreign-key check: child rows whose non-NULL key has no parent row."""
    return orphans(child, key, parent.select(F.col(parent_key).alias(key)))


# DuckDB statements stating what the two generic key checks return over the flat tables.
LINEITEM_KEY_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS rows
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING l_orderkey IS NULL OR l_linenumber IS NULL OR count(*) > 1
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey
FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""
