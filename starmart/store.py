"""Writing tables: versions, a current-version pointer, typed sinks and the region layout.

Parquet has no multi-table transaction, so a refresh writes every table of a run into a new
version folder ``<root>/versions/<id>/<table>`` and only then switches the pointer.  The pointer
is a log of small files ``<root>/_pointer/<n>``, each naming a version; readers follow the
highest number.  A new pointer file is written under a temporary name and renamed into place, a
single atomic file-system operation, so readers see either the old version whole or the new one
whole.  A run that stops part-way leaves an unreferenced folder behind, which no reader ever sees.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_root

POINTER_DIR = "_pointer"
VERSIONS_DIR = "versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version the pointer names, or None before the first publish."""
    fs, p = _fs(spark, f"{root}/{POINTER_DIR}")
    if not fs.exists(p):
        return None
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(p)
               if s.getPath().getName().isdigit()]
    if not numbers:
        return None
    return _read_text(spark, f"{root}/{POINTER_DIR}/{max(numbers):012d}").strip()


def switch_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` current with one atomic rename of a new pointer file."""
    fs, pdir = _fs(spark, f"{root}/{POINTER_DIR}")
    fs.mkdirs(pdir)
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(pdir)
               if s.getPath().getName().isdigit()]
    nxt = (max(numbers) + 1) if numbers else 0
    tmp = f"{root}/{POINTER_DIR}/.tmp-{uuid.uuid4().hex}"
    _write_text(spark, tmp, version)
    _, tmp_p = _fs(spark, tmp)
    _, final_p = _fs(spark, f"{root}/{POINTER_DIR}/{nxt:012d}")
    if not fs.rename(tmp_p, final_p):
        raise RuntimeError(f"could not switch {root} to version {version}")


def new_version_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = f"{root}/{VERSIONS_DIR}/{version}"
    return base if table is None else f"{base}/{table}"


def region_partition_key(region) -> "F.Column":
    """Partition value for a region that survives the round trip exactly.

    Spark reads an empty partition value back as NULL and may infer types from values, so the
    folder name carries a marker: ``v`` + the region, or ``n`` for NULL.
    """
    return F.when(region.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), region))


def write_clustered(df: DataFrame, path: str, column: str = "Region",
                    sort_by: str = "Population") -> None:
    """Write one folder per distinct ``column`` value, rows ordered by ``sort_by`` inside.

    Filters on the column then prune whole folders, and Parquet min/max statistics on the sorted
    column let range filters skip row groups.  Rows are range-partitioned on (value, sort
    column), so a value holding most rows is split across several tasks, each writing a sorted
    file of its population range.
    """
    key = f"_{column.lower()}_key"
    keyed = df.withColumn(key, region_partition_key(F.col(column)))
    n = df.sparkSession.sparkContext.defaultParallelism
    (keyed.repartitionByRange(n, key, sort_by)
          .sortWithinPartitions(key, sort_by)
          .write.mode("overwrite").partitionBy(key).parquet(path))


def read_clustered(spark: SparkSession, path: str, column: str = "Region") -> DataFrame:
    key = f"_{column.lower()}_key"
    return spark.read.parquet(path).drop(key)


def read_region(spark: SparkSession, path: str, value: str | None,
                column: str = "Region") -> DataFrame:
    """The rows of one region of a clustered layout, reading only that region's folder.

    The filter is on the partition value, so Spark prunes every other folder before reading.
    """
    key = f"_{column.lower()}_key"
    df = spark.read.parquet(path)
    return df.where(F.col(key) == region_partition_key(F.lit(value).cast("string"))).drop(key)


def write_tables(tables: dict[str, DataFrame], folder: str,
                 clustered: set[str] | frozenset[str] = frozenset()) -> None:
    for name, df in tables.items():
        path = f"{folder}/{name}"
        if name in clustered:
            write_clustered(df, path)
        else:
            df.write.mode("overwrite").parquet(path)


def read_tables(spark: SparkSession, folder: str, names, clustered=frozenset()) -> dict[str, DataFrame]:
    out = {}
    for name in names:
        path = f"{folder}/{name}"
        out[name] = read_clustered(spark, path) if name in clustered else spark.read.parquet(path)
    return out


def publish_version(spark: SparkSession, tables: dict[str, DataFrame], root: str | None = None,
                    name: str = "star", clustered=frozenset(), publish: bool = True,
                    version: str | None = None) -> dict[str, DataFrame]:
    """Write all ``tables`` as one new version, switch the pointer, and read them back."""
    root = root or scratch_root(spark, name)
    version = version or new_version_id()
    folder = version_path(root, version)
    write_tables(tables, folder, clustered)
    if publish:
        switch_pointer(spark, root, version)
    return read_tables(spark, folder, tables.keys(), clustered)


def read_current(spark: SparkSession, root: str, names, clustered=frozenset()) -> dict[str, DataFrame]:
    """The tables of the current version (empty dict before the first publish)."""
    version = current_version(spark, root)
    if version is None:
        return {}
    return read_tables(spark, version_path(root, version), names, clustered)


def write_star(spark: SparkSession, star, root: str | None = None) -> dict[str, DataFrame]:
    """Write the five tables and the diagnostics of a normalization run; read them back."""
    from starmart.plans.countries import STAR_TABLES
    tables = {n: star.table(n) for n in STAR_TABLES}
    tables["diagnostics"] = star.diagnostics
    return publish_version(spark, tables, root, name="star")


# Declared column types of the stored star tables (lengths enforced by Spark on insert).
DECLARED_DDL = {
    "countries": "country_code INT, country_name VARCHAR(100), official_country_name STRING, "
                 "capital VARCHAR(100), region VARCHAR(50), flag_url STRING, "
                 "area DECIMAL(12,2), population BIGINT, gini DECIMAL(4,2)",
    "currencies": "currency_code VARCHAR(3), currency_name VARCHAR(50), "
                  "currency_symbol VARCHAR(15)",
    "languages": "language_code VARCHAR(3), language_name VARCHAR(50)",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_typed_table(spark: SparkSession, name: str, df: DataFrame, ddl: str,
                        location: str) -> DataFrame:
    """Replace catalog table ``name`` with declared column types and insert ``df``.

    Spark checks VARCHAR lengths on insert and fails on a longer value (trailing blanks aside),
    as a database would; the declared types come back on read.  The rows are loaded into a table of
    their own, in a new folder under ``location``, which takes the name once it is complete: after a
    refused load the earlier table is still there.
    """
    load = f"{name}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {_quote(load)} ({ddl}) USING parquet LOCATION '{location}/{load}'")
    try:
        df.write.insertInto(load)
    except Exception:
        spark.sql(f"DROP TABLE {_quote(load)}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"ALTER TABLE {_quote(load)} RENAME TO {_quote(name)}")
    return spark.table(name)


def replace_table(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Replace catalog table ``name`` using the frame's own column types.

    The rows go to a new folder under ``location`` first, so a failed write leaves the earlier table in place.
    """
    path = f"{location}/{name}_{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    return spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


# Objects of a published star, dependents first: the order in which they can be dropped.
DROP_ORDER = [("countries_summary", "view"), ("countries_languages", "table"),
              ("countries_currencies", "table"), ("countries", "table"),
              ("currencies", "table"), ("languages", "table")]


def reset_tables(spark: SparkSession) -> DataFrame:
    """Drop the summary view and the five tables, dependents first; report what existed."""
    rows = []
    for position, (name, kind) in enumerate(DROP_ORDER):
        existed = spark.catalog.tableExists(name)
        if kind == "view":
            spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        rows.append((position, name, kind, bool(existed)))
    return spark.createDataFrame(rows, "position INT, object_name STRING, kind STRING, "
                                       "dropped BOOLEAN")


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None,
               properties: dict | None = None) -> None:
    """Replace a database table over JDBC, declaring column types when given."""
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
