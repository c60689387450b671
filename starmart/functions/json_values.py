"""Column expressions over JSON text and VARIANT values.

Documents are parsed once with ``try_parse_json`` into a VARIANT; these helpers classify the
values inside and turn them into text without leaving the JVM.  Everything here returns a
:class:`~pyspark.sql.Column`, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows exactly these four white-space characters around a value (RFC 8259).
_JSON_WS_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"


# Kinds returned by json_kind.
MISSING, NULL, OBJECT, ARRAY, STRING, NUMBER, BOOLEAN = (
    "missing", "null", "object", "array", "string", "number", "boolean")


# Texts up to this length always fit a VARIANT.
VARIANT_BYTES = 64 << 20
# Options of from_json that keep to the JSON standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Leading word of schema_of_variant -> kind; every other word is a numeric type.
_KIND_BY_HEAD = {"OBJECT": OBJECT, "ARRAY": ARRAY, "STRING": STRING, "BOOLEAN": BOOLEAN,
                 "VOID": NULL}


def strip_json_ws(text: Column) -> Column:
    """Remove JSON white space (space, tab, line feed, carriage return) around a text."""
    return F.regexp_replace(text, _JSON_WS_EDGES, "")


def strict_json(text: Column) -> Column:
    """Parse strict JSON into a VARIANT, or NULL.

    ``try_parse_json`` already rejects duplicate keys, NaN, leading zeros, comments and bad
    escapes, but stops after the first complete value.  So the text is parsed as the first of two
    array elements, the other being its hash: any text after the value moves or hides the hash.

    A VARIANT holds at most 128 MiB, so a longer value gives NULL; :func:`strict_elements` also reads longer arrays.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant")))[0]


def element_values(text: Column) -> Column:
    """The elements of a strict JSON array, each a VARIANT of its own, or NULL.

    Text after the array is caught as in :func:`strict_json`, by a hash that must still be the last element.
    """
    mark = F.xxhash64(text).cast("string")
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    ends = (F.size(whole) == 2) & (F.element_at(whole, -1) == mark)
    return F.when(text.rlike(r"\A[ \t\n\r]*\[") & ends, F.from_json(text, "array<variant>", STRICT))


def strict_elements(text: Column, value: Column) -> Column:
    """The elements of a strict JSON array of any length, or NULL; ``value`` is the text's :func:`strict_json`."""
    long = F.when(value.isNull() & (F.octet_length(text) > VARIANT_BYTES), element_values(text))
    return F.coalesce(F.try_variant_get(value, "$", "array<variant>"), long)


def field(v: Column, name: str) -> Column:
    """Top-level field of a VARIANT object: SQL NULL when missing, a variant null when JSON null."""
    return F.variant_get(v, f"$.{name}", "variant") if name.isidentifier() else \
        F.variant_get(v, f"$['{name}']", "variant")


def json_kind(x: Column) -> Column:
    """One of missing, null, object, array, string, number, boolean."""
    head = F.regexp_extract(F.schema_of_variant(x), "^[A-Z]+", 0)
    lookup = F.create_map(*[F.lit(v) for pair in _KIND_BY_HEAD.items() for v in pair])
    return F.when(x.isNull(), F.lit(MISSING)).otherwise(F.coalesce(lookup[head], F.lit(NUMBER)))


def is_integer_literal(x: Column) -> Column:
    """True for a JSON number written as an integer (no fraction or exponent).

    A VARIANT keeps integers of up to 64 bits as BIGINT, and larger ones as a DECIMAL of at least
    19 digits with scale 0; numbers written with a fraction become DECIMAL or DOUBLE.
    """
    s = F.schema_of_variant(x)
    return (s == "BIGINT") | s.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")


def number_text(x: Column) -> Column:
    """A JSON number as it was written.

    A VARIANT drops trailing fraction zeros (``31.0`` is stored as the DECIMAL 31), so a DECIMAL
    of scale 0 that is too short to have been an integer literal gets its ``.0`` back.  Numbers
    in exponent form are stored as DOUBLE and come back in Java's notation.
    """
    s = F.schema_of_variant(x)
    j = F.to_json(x)
    return F.when(s.rlike(r"^DECIMAL\(([1-9]|1[0-8]),0\)$"), F.concat(j, F.lit(".0"))).otherwise(j)


def scalar_text(x: Column) -> Column:
    """Text of a scalar: a string's content, a number as written, true or false.

    Missing, null, objects and arrays give NULL.
    """
    s = F.schema_of_variant(x)
    return (F.when(s == "STRING", F.try_variant_get(x, "$", "string"))
            .when(s == "BOOLEAN", F.to_json(x))
            .when(~s.rlike("^(OBJECT|ARRAY|VOID)"), number_text(x)))


def compact_json(x: Column) -> Column:
    """Compact JSON text of a value (strings keep their quotes); NULL when missing."""
    s = F.schema_of_variant(x)
    return F.when(s.rlike("^(DECIMAL|DOUBLE|FLOAT)"), number_text(x)).otherwise(F.to_json(x))


def is_falsy(x: Column) -> Column:
    """Python-style falsiness of a JSON value: missing, null, false, 0, "", [] or {}."""
    return x.isNull() | F.to_json(x).isin("null", "false", "0", "0.0", '""', "[]", "{}")


def first_element(x: Column) -> Column:
    """First element of a JSON array as a VARIANT; NULL when not an array or empty."""
    return F.get(F.try_variant_get(x, "$", "array<variant>"), 0)


def string_elements(x: Column) -> Column:
    """The elements of a JSON array as text; non-string elements become NULL."""
    arr = F.try_variant_get(x, "$", "array<variant>")
    return F.transform(arr, lambda e: F.when(json_kind(e) == STRING,
                                             F.try_variant_get(e, "$", "string")))
