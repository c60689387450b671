"""Setting bad input aside instead of failing the run.

Rules are ``(reason, predicate)`` pairs.  Rejections use the first rule that matches, so one row
gets one reason; warnings are independent and a row can carry several.  The result is a
diagnostics table ``(seq, severity, reason, raw)`` that a job writes next to its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

DIAGNOSTICS_SCHEMA = "seq BIGINT, severity STRING, reason STRING, raw STRING"


def first_reason(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule whose predicate is true, else NULL."""
    expr = None
    for reason, pred in rules:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def all_reasons(rules: Sequence[Rule]) -> Column:
    """Array of the reasons of every rule whose predicate is true (possibly empty)."""
    parts = [F.when(F.coalesce(pred, F.lit(False)), F.lit(reason)) for reason, pred in rules]
    return F.array_compact(F.array(*parts))


def diagnostics(df: DataFrame, reject: str, warnings: str, seq: str = "seq",
                raw: str = "raw", scope: Sequence[str] = ()) -> DataFrame:
    """One row per rejection and per warning of a classified table, in a single pass.

    ``reject`` holds the reject reason (NULL when kept); ``warnings`` an array of warning reasons
    that applies only to kept rows.  The ``scope`` columns come first in the result.
    """
    items = F.when(F.col(reject).isNotNull(),
                   F.array(F.struct(F.lit("reject").alias("severity"),
                                    F.col(reject).alias("reason")))) \
        .otherwise(F.transform(F.col(warnings), lambda w: F.struct(
            F.lit("warn").alias("severity"), w.alias("reason"))))
    return (df.select(*scope, F.col(seq).alias("seq"), F.col(raw).alias("raw"),
                      F.explode(items).alias("_d"))
            .select(*scope, "seq", F.col("_d.severity").alias("severity"),
                    F.col("_d.reason").alias("reason"), "raw"))


def reason_counts(diag: DataFrame) -> DataFrame:
    """Number of diagnostics rows per (severity, reason)."""
    return diag.groupBy("severity", "reason").agg(F.count(F.lit(1)).alias("rows"))


def write_diagnostics(diag: DataFrame, path: str, reasons: Sequence[tuple[str, str]]):
    """Write the diagnostics table, counting rows per (severity, reason) during the write.

    The counts come from ``DataFrame.observe``, collected as the write runs, so no second pass
    over the table is needed.  Returns ``(table read back, {(severity, reason): rows})``.
    """
    from pyspark.sql import Observation
    obs = Observation("diagnostics")
    metrics = [F.count_if((F.col("severity") == s) & (F.col("reason") == r)).alias(f"{s}:{r}")
               for s, r in reasons]
    diag.observe(obs, *metrics).write.mode("overwrite").parquet(path)
    counts = {tuple(k.split(":", 1)): v for k, v in obs.get.items()}
    return diag.sparkSession.read.parquet(path), counts
