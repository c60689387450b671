"""A refresh that publishes what is right and sets aside the rest.

:func:`starmart.plans.refresh.full_refresh` refuses a snapshot for a single broken row.  Here every row that breaks a rule is
taken out first and written, with its table and reason, to a folder of its own below ``<root>/set_aside``.  The
tables then pass the same gate and are published in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import not_true
from starmart.operators.quarantine import first_reason
from starmart.plans.checks import BRIDGES, PRIMARY_KEYS
from starmart.plans.countries import CountryStar
from starmart.plans.refresh import publish_star
from starmart.session import materialize, scratch_root
from starmart.store import new_version_id

REPORT_SCHEMA = "table_name STRING, rows BIGINT, set_aside BIGINT, published BOOLEAN"


def _judge_rows(rows: DataFrame, key: str, place: str, ranges: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``, NULL for rows that stay: of the rows that break no rule, the first in ``place`` keeps the key."""
    own = first_reason([("null_key", F.col(key).isNull()), ("conform", F.size("violations") > 0), *ranges])
    judged = rows.withColumn("reason", own)
    first = judged.where("reason is null").groupBy(key).agg(F.min(place).alias("_first"))
    repeated = F.when(F.col(place) > F.col("_first"), F.lit("repeated_key"))
    return judged.join(first, key, "left").withColumn("reason", F.coalesce("reason", repeated)).drop("_first")


def _aside(rows: DataFrame, table: str, columns: list[str], copies: Column) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), "reason", copies.cast("bigint").alias("copies"),
                       F.to_json(F.struct(*columns)).alias("row"))


def _dimension_places(entries: DataFrame, code: str) -> DataFrame:
    """Where each code first came: seq, then the place in its document."""
    return entries.where("accepted").groupBy(F.col(code).alias("row_key")).agg(F.min(F.struct("seq", "pos")).alias("place"))


def set_aside(star: CountryStar) -> DataFrame:
    """Take the rows that break a rule out of the tables of ``star`` and return them.

    Output: table_name, reason, copies, row (as JSON).  Equal links are one row with their number in ``copies``.
    """
    ranges = [("area_positive", not_true(F.col("area") > 0)), ("population_non_negative", not_true(F.col("population") >= 0)),
              ("gini_range", not_true(F.col("gini").between(0, 100)))]
    tables = {
        "countries": _judge_rows(star.conformed, "country_code", "seq", ranges),
        "currencies": _judge_rows(star.currencies_conformed.join(
            _dimension_places(star.currency_entries, "currency_code"), "row_key"), "currency_code", "place", []),
        "languages": _judge_rows(star.languages_conformed.join(
            _dimension_places(star.language_entries, "language_code"), "row_key"), "language_code", "place", []),
    }
    removed, kept = [], {}
    for table, rows in tables.items():
        rows = materialize(rows, f"{table}-judged", star.made)
        columns = [c for c in rows.columns if c not in ("reason", "place", "violations")]
        removed.append(_aside(rows.where("reason is not null"), table, columns, F.lit(1)))
        kept[table] = rows.where("reason is null").drop("reason", "place")
    for table, (code, dimension) in BRIDGES.items():
        links = star.table(table).groupBy("country_code", code).agg(F.count("*").alias("copies"))
        for parent in ("countries", dimension):
            links = links.join(kept[parent].select(PRIMARY_KEYS[parent], F.lit(True).alias(f"in_{parent}")), PRIMARY_KEYS[parent], "left")
        reason = first_reason([("null_key", F.col("country_code").isNull() | F.col(code).isNull()),
                               ("missing_country", F.col("in_countries").isNull()), (f"missing_{code}", F.col(f"in_{dimension}").isNull())])
        links = materialize(links.select("country_code", code, "copies", reason.alias("reason")), f"{table}-judged", star.made)
        stays = F.col("reason").isNull()
        extra = links.where(~stays | (F.col("copies") > 1)).select(
            "country_code", code, F.when(stays, F.col("copies") - 1).otherwise(F.col("copies")).alias("copies"),
            F.coalesce("reason", F.lit("repeated_link")).alias("reason"))
        removed.append(_aside(extra, table, ["country_code", code], F.col("copies")))
        kept[table] = links.where(stays).select("country_code", code)
    star.conformed, star.currencies_conformed, star.languages_conformed = (kept[t] for t in PRIMARY_KEYS)
    star.countries_currencies, star.countries_languages = (kept[t] for t in BRIDGES)
    return reduce(DataFrame.unionByName, removed)


def salvage_refresh(spark: SparkSession, docs: DataFrame, root: str | None = None) -> DataFrame:
    """Refresh from ``docs`` (seq, raw) into ``root`` without the rows that break a rule; six report rows.

    Output: table_name, rows (kept), set_aside, published.  If no country is left, nothing is published and the
    previous version stays.
    """
    root = root or scratch_root(spark, "salvage")
    star = CountryStar(docs)
    try:
        star.store()
        removed = materialize(set_aside(star), "set-aside", star.made)
        removed.write.parquet(f"{root}/set_aside/refresh={new_version_id()}")
        counts = {r.table_name: r.rows for r in removed.groupBy("table_name").agg(F.sum("copies").alias("rows")).collect()}
        report = publish_star(spark, star, root).collect()
    finally:
        star.release()
    return spark.createDataFrame([(r.table_name, r.rows, counts.get(r.table_name, 0), r.published) for r in report], REPORT_SCHEMA)
