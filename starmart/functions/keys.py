"""Country-code expressions: the raw dedup key, the digit test and the integer code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.json_values import (
    BOOLEAN, MISSING, NULL, NUMBER, STRING, compact_json, is_integer_literal, json_kind)

INT_MAX = 2147483647

# A non-empty run of ASCII digits and nothing else; \A and \z so a trailing newline fails.
DIGITS = r"\A[0-9]+\z"


def raw_key(x: Column, kind: Column | None = None) -> Column:
    """Dedup key of a scalar JSON value: strings compare exactly, numbers by value.

    Missing and null share one key.  A string never equals a number, because each kind gets its
    own prefix.  Numbers lose the zeros at their end, and exponent forms (a DOUBLE in the VARIANT) are written
    out through DECIMAL, so ``20``, ``20.0`` and ``2e1`` meet while all other digits count.
    ``kind`` may pass an already computed :func:`json_kind` of ``x``.
    """
    k = json_kind(x) if kind is None else kind
    text = F.to_json(x)
    plain = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text).otherwise(text.try_cast("decimal(38,18)").cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    number = F.coalesce(trimmed, text)
    return (F.when((k == MISSING) | (k == NULL), F.lit("z"))
            .when(k == STRING, F.concat(F.lit("s"), F.try_variant_get(x, "$", "string")))
            .when(k == NUMBER, F.concat(F.lit("n"), number))
            .when(k == BOOLEAN, F.concat(F.lit("b"), F.to_json(x))))


def key_text(x: Column) -> Column:
    """The ccn3 value as compact JSON text; NULL when missing or null."""
    k = json_kind(x)
    return F.when(k != NULL, compact_json(x))


def is_digit_key(x: Column) -> Column:
    """A JSON string of ASCII digits, or a JSON number written as a positive integer."""
    k = json_kind(x)
    s = F.try_variant_get(x, "$", "string")
    positive = F.try_variant_get(x, "$", "decimal(38,0)") > 0
    return (F.when(k == STRING, F.coalesce(s.rlike(DIGITS), F.lit(False)))
            .when(k == NUMBER, is_integer_literal(x) & F.coalesce(positive, F.lit(True)))
            .otherwise(F.lit(False)))


def digit_text(x: Column) -> Column:
    """The digits of a valid key: a string as written, a number in plain decimal."""
    k = json_kind(x)
    return F.when(k == STRING, F.try_variant_get(x, "$", "string")).when(k == NUMBER, F.to_json(x))


def digits_value(digits: Column) -> Column:
    """The integer value of a digit text as DECIMAL(38,0); NULL beyond 38 digits."""
    stripped = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    return F.when(F.length(stripped) <= 38, stripped.try_cast("decimal(38,0)"))


def to_int_code(value: Column) -> Column:
    """A DECIMAL code as a 32-bit integer; NULL when it does not fit."""
    return F.when(value <= INT_MAX, value.cast("int"))
