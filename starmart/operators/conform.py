"""Coercing text columns to declared types and lengths, and reporting what does not fit.

A column spec is ``(name, type)`` where type is ``int``, ``bigint``, ``decimal(p,s)``,
``varchar(n)`` or ``string``.  Each value either converts, or becomes NULL and yields a violation
with rule ``type`` (does not read as a number, or is not integral for an integer type),
``overflow`` (too large for the type) or ``length`` (longer than ``n`` after dropping trailing
blanks).  Over-long text is cut to ``n`` characters either way.  ``NaN`` becomes NULL silently.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: sign, fraction and exponent allowed, blanks not.
NUMERIC = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN = r"\A[+-]?[nN][aA][nN]\z"

_INT_RANGES = {"int": (-2147483648, 2147483647), "bigint": (-(2 ** 63), 2 ** 63 - 1)}

Spec = Sequence[tuple[str, str]]


def conform_column(text: Column, dtype: str) -> tuple[Column, Column]:
    """Return ``(value, rule)``: the converted value and the violated rule or NULL."""
    dtype = dtype.lower().replace(" ", "")
    if dtype in ("string", "text"):
        return text.cast("string"), F.lit(None).cast("string")
    m = re.fullmatch(r"(?:varchar|char)\((\d+)\)", dtype)
    if m:
        n = int(m.group(1))
        value = F.when(F.length(text) > n, F.substring(text, 1, n)).otherwise(text)
        rule = F.when(F.length(F.rtrim(text)) > n, F.lit("length"))
        return value, rule
    numeric = text.rlike(NUMERIC)
    nan = text.rlike(NAN)
    if dtype in _INT_RANGES:
        lo, hi = _INT_RANGES[dtype]
        exact = text.try_cast("decimal(38,18)")
        # DECIMAL rounds away digits far behind the point, so these are looked for in the text.
        integral = F.when(text.rlike("[eE]"), exact == F.floor(exact)).otherwise(~text.rlike(r"\.[0-9]*[1-9]"))
        in_range = exact.between(F.lit(lo), F.lit(hi))
        ok = numeric & exact.isNotNull() & integral & in_range
        value = F.when(ok, exact.cast(dtype))
        rule = (F.when(text.isNull() | nan, F.lit(None))
                .when(~numeric, F.lit("type"))
                .when(exact.isNull(), F.lit("overflow"))
                .when(~integral, F.lit("type"))
                .when(~in_range, F.lit("overflow")))
        return value, rule.cast("string")
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype)
    if m:
        converted = text.try_cast(dtype)
        value = F.when(numeric, converted)
        rule = (F.when(text.isNull() | nan, F.lit(None))
                .when(~numeric, F.lit("type"))
                .when(converted.isNull(), F.lit("overflow")))
        return value, rule.cast("string")
    raise ValueError(f"unsupported declared type {dtype!r}")


def conform(df: DataFrame, spec: Spec, keep: Sequence[str] = ()) -> DataFrame:
    """Convert the columns of ``spec`` and add ``violations``: array of (column_name, rule)."""
    values, rules = [], []
    for name, dtype in spec:
        value, rule = conform_column(F.col(name), dtype)
        values.append(value.alias(name))
        rules.append(F.when(rule.isNotNull(), F.struct(F.lit(name).alias("column_name"),
                                                       rule.alias("rule"))))
    violations = F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("violations")
    return df.select(*[F.col(k) for k in keep], *values, violations)


def violation_rows(conformed: DataFrame, table_name: str, row_key: Column) -> DataFrame:
    """One row per violation: table_name, row_key, column_name, rule."""
    return (conformed.select(row_key.cast("string").alias("row_key"),
                             F.explode("violations").alias("v"))
            .select(F.lit(table_name).alias("table_name"), "row_key",
                    F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule")))
