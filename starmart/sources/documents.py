"""Reading raw country documents.

A document row is ``(seq, raw)``: ``seq`` orders the input (first wins), ``raw`` is the JSON text
of one document.  :func:`parse_documents` parses each text once into a VARIANT and pulls out the
ten requested fields; the three keyed objects whose entry order matters (``gini``,
``currencies``, ``languages``) are read a second time with ``from_json`` into ordered maps, only
for the rows that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.json_values import (
    ARRAY, NUMBER, OBJECT, STRING, compact_json, field, json_kind, strict_json, string_elements)

# The ten fields a countries endpoint is asked for.
FIELDS = ["ccn3", "name", "flags", "population", "capital", "region", "languages", "area",
          "currencies", "gini"]

# Keyed objects whose document order matters, read as ordered maps of VARIANT values.
ORDERED_SCHEMA = ("struct<gini: map<string,variant>, currencies: map<string,variant>, "
                  "languages: map<string,variant>>")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_fields(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the parsed document and its ten fields.

    Added columns: ``doc`` (VARIANT, NULL unless the text is strict JSON), ``is_json``,
    ``is_object``, one VARIANT column per field (``f_<name>``, SQL NULL when missing) and its kind
    (``k_<name>``).
    """
    doc = strict_json(F.col(raw))
    opens_object = F.col(raw).rlike(r"\A[ \t\n\r]*\{")
    out = df.withColumn("doc", doc)
    out = out.withColumn("is_json", F.col("doc").isNotNull())
    out = out.withColumn("is_object", F.col("is_json") & opens_object)
    obj = F.when(F.col("is_object"), F.col("doc"))
    cols = [F.col(c) for c in out.columns]
    cols += [field(obj, f).alias(f"f_{f}") for f in FIELDS]
    out = out.select(*cols)
    return out.select("*", *[json_kind(F.col(f"f_{f}")).alias(f"k_{f}") for f in FIELDS])


def ordered_maps(raw: Column) -> Column:
    """gini, currencies and languages as maps in document order (NULL when not an object)."""
    return F.from_json(raw, ORDERED_SCHEMA)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Typed view of raw documents: one row per input row.

    ``parsed`` is true for strict JSON objects; unparsed rows carry NULL in every field.  Strings
    come through only when they are JSON strings, population only as a 64-bit integer, area only
    as a number; ``capital`` keeps the string elements of an array in order; ``gini`` lists
    ``(year, value)`` in document order; the currency and language codes keep document order.
    """
    p = with_fields(docs)
    obj = F.col("is_object")
    maps = ordered_maps(F.col("raw"))

    def text_of(v: Column, path: str) -> Column:
        sub = F.variant_get(v, path, "variant")
        return F.when(json_kind(sub) == STRING, F.try_variant_get(sub, "$", "string"))

    pop = F.col("f_population")
    population = F.when((F.col("k_population") == NUMBER) & (F.schema_of_variant(pop) == "BIGINT"),
                        F.try_variant_get(pop, "$", "bigint"))
    area = F.when(F.col("k_area") == NUMBER, F.try_variant_get(F.col("f_area"), "$", "double"))
    gini_map = F.when(F.col("k_gini") == OBJECT, maps.getField("gini"))
    gini = F.transform(F.map_entries(gini_map), lambda e: F.struct(
        e["key"].alias("year"),
        F.when(json_kind(e["value"]) == NUMBER,
               F.try_variant_get(e["value"], "$", "double")).alias("value")))
    cur = F.when(F.col("k_currencies") == OBJECT, F.map_keys(maps.getField("currencies")))
    lang = F.when(F.col("k_languages") == OBJECT, F.map_keys(maps.getField("languages")))
    return p.select(
        "seq",
        obj.alias("parsed"),
        F.when(obj, compact_json(F.col("f_ccn3"))).alias("ccn3"),
        F.when(obj, text_of(F.col("f_name"), "$.common")).alias("name_common"),
        F.when(obj, text_of(F.col("f_name"), "$.official")).alias("name_official"),
        F.when(obj, text_of(F.col("f_flags"), "$.png")).alias("flag_png"),
        F.when(F.col("k_region") == STRING,
               F.try_variant_get(F.col("f_region"), "$", "string")).alias("region"),
        population.alias("population"),
        area.alias("area"),
        F.when(F.col("k_capital") == ARRAY, string_elements(F.col("f_capital"))).alias("capital"),
        F.when(obj, gini).cast("array<struct<year:string,value:double>>").alias("gini"),
        cur.alias("currency_codes"),
        lang.alias("language_codes"),
    )


def project_fields(docs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Each JSON-object document reduced to the top-level fields its endpoint asked for.

    Output: seq, endpoint_id, projected (JSON text), dropped (number of keys removed).  Documents
    of an endpoint without a field list, or of an unknown endpoint, stay whole.
    """
    wanted = endpoints.select(
        "endpoint_id",
        F.transform(F.split(F.col("fields"), ","), lambda f: F.trim(f)).alias("_wanted"))
    p = docs.select("seq", "endpoint_id", "raw", strict_json(F.col("raw")).alias("_v"))
    p = p.where(F.col("_v").isNotNull() & F.col("raw").rlike(r"\A[ \t\n\r]*\{"))
    p = p.join(wanted, "endpoint_id", "left")
    fields = F.from_json(F.col("raw"), "map<string,variant>")
    kept = F.when(F.col("_wanted").isNull(), fields).otherwise(
        F.map_filter(fields, lambda k, v: F.array_contains(F.col("_wanted"), k)))
    return p.select("seq", "endpoint_id", F.to_json(kept).alias("projected"),
                    (F.size(fields) - F.size(kept)).cast("int").alias("dropped"))
