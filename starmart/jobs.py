"""Ready-made jobs: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The folder holds one ``<table>.parquet`` per table: ``country_docs`` (seq, endpoint_id,
fetched_at, raw), ``api_responses``, ``endpoints``, ``country_deletions`` and
``summary_requests`` for the countries refresh, and ``orders`` / ``lineitem`` for the generic key
checks.  Jobs that write (sinks, publishing, refresh) put their output in a new folder beside the
session's checkpoints unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import (
    digit_text, digits_value, is_digit_key, raw_key, to_int_code)
from starmart.functions.json_values import (
    ARRAY, OBJECT, compact_json, first_element, scalar_text)
from starmart.operators.quarantine import reason_counts
from starmart.plans import checks, dashboard, requests, summary
from starmart.plans.countries import CountryStar, STAR_TABLES, flatten
from starmart.session import delete_folder, materialize, spread
from starmart.sources.documents import parse_documents, project_fields, read_table, with_fields
from starmart.sources import responses as resp


def country_star(spark: SparkSession, folder: str, materialize: bool = True) -> CountryStar:
    """Normalization run over ``<folder>/country_docs.parquet``."""
    docs = spread(read_table(spark, folder, "country_docs"))
    return CountryStar(docs, materialize=materialize)


def mart(spark: SparkSession, folder: str) -> DataFrame:
    """The countries_summary mart of the folder's documents."""
    return summary.countries_summary(country_star(spark, folder))


# --- documents and fields -------------------------------------------------------------------

def _objects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose raw text is a JSON object, with the parsed fields (duplicates included)."""
    p = with_fields(read_table(spark, folder, "country_docs"))
    return p.where("is_object")


def parse_documents_job(spark, folder):
    return parse_documents(read_table(spark, folder, "country_docs"))


def source_field_projection(spark, folder):
    return project_fields(read_table(spark, folder, "country_docs"),
                          read_table(spark, folder, "endpoints"))


def is_digit_key_job(spark, folder):
    o = _objects(spark, folder)
    return o.select("seq", compact_json(F.col("f_ccn3")).alias("ccn3"),
                    is_digit_key(F.col("f_ccn3")).alias("is_digit"))


def key_to_int(spark, folder):
    o = _objects(spark, folder)
    o = o.where(is_digit_key(F.col("f_ccn3")))
    code = to_int_code(digits_value(digit_text(F.col("f_ccn3"))))
    return o.select("seq", code.alias("country_code"), code.isNotNull().alias("in_range"))


def first_map_value(spark, folder):
    from starmart.sources.documents import ordered_maps
    o = _objects(spark, folder)
    g = F.when(F.col("k_gini") == OBJECT,
               F.get(F.map_values(ordered_maps(F.col("raw")).getField("gini")), 0))
    return o.select("seq", compact_json(g).alias("gini"))


def first_array_element(spark, folder):
    o = _objects(spark, folder)
    first = F.when(F.col("k_capital") == ARRAY, first_element(F.col("f_capital")))
    text = F.when(F.schema_of_variant(first) == "STRING", scalar_text(first)).otherwise(
        F.when(F.schema_of_variant(first) != "VOID", compact_json(first)))
    return o.select("seq", text.alias("capital"))


def nested_field(spark, folder):
    o = _objects(spark, folder)

    def sub(v, path):
        x = F.variant_get(F.col(v), path, "variant")
        return scalar_text(x)
    return o.select("seq", sub("f_name", "$.common").alias("name_common"),
                    sub("f_name", "$.official").alias("name_official"),
                    sub("f_flags", "$.png").alias("flag_png"))


# --- dedup, quarantine, normalization ---------------------------------------------------------

def dedup_first(spark, folder):
    from starmart.plans.countries import dedup_winners
    return dedup_winners(country_star(spark, folder, materialize=False).judged)


def valid_key_filter(spark, folder):
    j = country_star(spark, folder, materialize=False).judged
    return j.where(F.col("is_winner") & F.col("valid_key")).select(
        "seq", F.col("ccn3_digits").alias("ccn3"))


def quarantine_records(spark, folder):
    """Write the diagnostics table, counting rejects and warnings per reason; read it back."""
    from starmart.operators.quarantine import write_diagnostics
    from starmart.plans.countries import REJECT_REASONS, WARN_REASONS
    reasons = [("reject", r) for r in REJECT_REASONS] + [("warn", w) for w in WARN_REASONS]
    path = f"{_root(spark, 'diagnostics')}/diagnostics"
    table, _ = write_diagnostics(country_star(spark, folder, materialize=False).diagnostics, path, reasons)
    return table


def quarantine_summary(spark, folder):
    return reason_counts(country_star(spark, folder, materialize=False).diagnostics)


def typed_entry_filter(spark, folder):
    star = country_star(spark, folder)
    cur = star.currency_entries.select("seq", F.lit("currency").alias("kind"),
                                       F.col("currency_code").alias("code"), "accepted")
    lang = star.language_entries.select("seq", F.lit("language").alias("kind"),
                                        F.col("language_code").alias("code"), "accepted")
    return cur.unionByName(lang)


def flatten_entity(spark, folder):
    return flatten(country_star(spark, folder, materialize=False).accepted)


def conform_schema(spark, folder):
    star = country_star(spark, folder, materialize=False)
    return star.conformed.select("seq", *[c for c in star.countries.columns])


def conform_violations(spark, folder):
    return country_star(spark, folder).conform_violations


def unnest_currencies(spark, folder):
    return country_star(spark, folder, materialize=False).currency_entries.select(
        "seq", "country_code", F.col("pos").cast("int").alias("pos"), "currency_code", "entry")


def unnest_languages(spark, folder):
    return country_star(spark, folder, materialize=False).language_entries.select(
        "seq", "country_code", F.col("pos").cast("int").alias("pos"), "language_code", "entry")


def currency_dimension(spark, folder):
    return country_star(spark, folder, materialize=False).currencies_raw


def language_dimension(spark, folder):
    return country_star(spark, folder, materialize=False).languages_raw


def currency_bridge(spark, folder):
    return country_star(spark, folder, materialize=False).countries_currencies


def language_bridge(spark, folder):
    return country_star(spark, folder, materialize=False).countries_languages


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_star(spark, folder):
    """Build and write the five tables and the diagnostics; report their row counts."""
    from starmart.store import write_star
    star = country_star(spark, folder)
    written = write_star(spark, star)
    star.release()
    return table_counts({n: written[n] for n in STAR_TABLES})


# --- summary mart ----------------------------------------------------------------------------

def countries_summary(spark, folder):
    m = mart(spark, folder)
    m.createOrReplaceTempView("countries_summary")
    return spark.table("countries_summary")


def group_by_attributes(spark, folder):
    return summary.group_by_attributes(country_star(spark, folder, materialize=False))


def count_non_null(spark, folder):
    return summary.count_non_null(country_star(spark, folder))


def distinct_string_agg(spark, folder):
    return summary.distinct_string_agg(country_star(spark, folder))


def empty_list_default(spark, folder):
    return summary.empty_list_default(country_star(spark, folder))


def display_projection(spark, folder):
    return summary.display_projection(country_star(spark, folder, materialize=False))


def null_default(spark, folder):
    return summary.null_default(country_star(spark, folder, materialize=False))


def visible_columns(spark, folder):
    return summary.visible_columns(mart(spark, folder))


def distinct_regions(spark, folder):
    return mart(spark, folder).select("Region").distinct()


def join_currency_bridge(spark, folder):
    return summary.join_currency_bridge(country_star(spark, folder))


def join_currency_dimension(spark, folder):
    return summary.join_currency_dimension(country_star(spark, folder))


def join_language_bridge(spark, folder):
    return summary.join_language_bridge(country_star(spark, folder))


def join_language_dimension(spark, folder):
    return summary.join_language_dimension(country_star(spark, folder))


# --- checks ----------------------------------------------------------------------------------

def check_primary_key(spark, folder):
    return checks.check_primary_key(country_star(spark, folder))


def check_composite_key(spark, folder):
    return checks.check_composite_key(country_star(spark, folder))


def check_foreign_key(spark, folder):
    return checks.check_foreign_key(country_star(spark, folder),
                                    read_table(spark, folder, "country_deletions"))


def cascade_delete(spark, folder):
    """Apply the delete requests, write the result as a new version, report the counts."""
    from starmart.store import publish_version
    star = country_star(spark, folder)
    root = _root(spark, "cascade")
    before = publish_version(spark, star.tables(), root)
    star.release()
    deletions = read_table(spark, folder, "country_deletions")
    after = checks.after_deletions(CountryStar.from_tables(before), deletions, cascade=True)
    written = publish_version(spark, after, root)
    return checks.cascade_counts(before, written)


def check_area_positive(spark, folder):
    return checks.area_not_positive(country_star(spark, folder, materialize=False).countries)


def check_population_non_negative(spark, folder):
    return checks.population_negative(country_star(spark, folder, materialize=False).countries)


def check_gini_range(spark, folder):
    return checks.gini_out_of_range(country_star(spark, folder, materialize=False).countries)


def constraint_gate(spark, folder):
    return checks.gate_report(country_star(spark, folder))


def lineitem_key_check(spark, folder):
    li = read_table(spark, folder, "lineitem")
    return checks.composite_key_groups(li, ["l_orderkey", "l_linenumber"])


def orders_without_lines(spark, folder):
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    li = read_table(spark, folder, "lineitem")
    return checks.missing_parents(orders, "o_orderkey", li, "l_orderkey")


# --- dashboard -------------------------------------------------------------------------------

def sort_by_column(spark, folder):
    return dashboard.sort_by_column(mart(spark, folder))


def paginate(spark, folder):
    return dashboard.paginate(mart(spark, folder))


def region_filter(spark, folder):
    return dashboard.region_filter(mart(spark, folder))


def ordered_regions(spark, folder):
    return dashboard.ordered_regions(mart(spark, folder))


def region_options(spark, folder):
    return dashboard.region_options(mart(spark, folder))


def row_detail(spark, folder):
    return dashboard.row_detail(mart(spark, folder))


def detail_captions(spark, folder):
    return dashboard.detail_captions(mart(spark, folder))


def page_counts(spark, folder):
    return dashboard.page_counts(mart(spark, folder))


def region_first_pages(spark, folder):
    return dashboard.region_first_pages(mart(spark, folder))


def page_walk(spark, folder):
    return dashboard.page_walk(mart(spark, folder))


def browse_requests_batch(spark, folder):
    return requests.browse_requests(mart(spark, folder),
                                    read_table(spark, folder, "summary_requests"))


def request_details(spark, folder):
    return requests.request_details(browse_requests_batch(spark, folder))


# --- sources ---------------------------------------------------------------------------------

def json_array_scan(spark, folder):
    return resp.json_array_scan(read_table(spark, folder, "api_responses"))


def response_check(spark, folder):
    return resp.response_check(read_table(spark, folder, "api_responses"))


def current_snapshot(spark, folder):
    return resp.current_snapshot(read_table(spark, folder, "api_responses"),
                                 read_table(spark, folder, "endpoints"))


def approx_distinct_keys(spark, folder):
    """Per endpoint, an HyperLogLog++ estimate (2% target error) of distinct raw ccn3 keys."""
    p = with_fields(read_table(spark, folder, "country_docs"))
    p = p.select("endpoint_id", F.when(F.col("is_object") & ~F.col("k_ccn3").isin(ARRAY, OBJECT),
                                       raw_key(F.col("f_ccn3"))).alias("rkey"))
    return p.groupBy("endpoint_id").agg(
        F.approx_count_distinct("rkey", 0.01).cast("double").alias("distinct_keys"))



# --- sinks, publishing and refresh -------------------------------------------------------------

def _root(spark: SparkSession, name: str) -> str:
    from starmart.session import scratch_root
    return scratch_root(spark, name)


def typed_table_sink(spark, folder):
    """Replace countries, currencies and languages with declared types; read countries back."""
    from starmart.store import DECLARED_DDL, replace_typed_table
    star = country_star(spark, folder)
    root = _root(spark, "typed")
    out = {}
    for name in ("countries", "currencies", "languages"):
        out[name] = replace_typed_table(spark, name, star.table(name), DECLARED_DDL[name],
                                        f"{root}/{name}")
    star.release()
    return out["countries"]


def inferred_table_sink(spark, folder):
    """Replace the two bridge tables with their own types; read both back."""
    from starmart.store import replace_table
    star = country_star(spark, folder)
    root = _root(spark, "bridges")
    parts = []
    for name, code in (("countries_currencies", "currency_code"),
                       ("countries_languages", "language_code")):
        back = replace_table(spark, name, star.table(name), f"{root}/{name}")
        parts.append(back.select(F.lit(name).alias("table_name"), "country_code",
                                 F.col(code).alias("code")))
    star.release()
    return parts[0].unionByName(parts[1])


def register_star(spark: SparkSession, star: CountryStar, root: str) -> None:
    """Store the five tables as catalog tables and register the summary view over them."""
    from starmart.store import DECLARED_DDL, replace_table, replace_typed_table
    for name in STAR_TABLES:
        if name in DECLARED_DDL:
            replace_typed_table(spark, name, star.table(name), DECLARED_DDL[name], f"{root}/{name}")
        else:
            replace_table(spark, name, star.table(name), f"{root}/{name}")
    stored = CountryStar.from_tables({n: spark.table(n) for n in STAR_TABLES})
    summary.countries_summary(stored).createOrReplaceTempView("countries_summary")


def reset_tables(spark, folder):
    """Publish the star and its view, then drop them dependents first and report."""
    from starmart import store
    register_star(spark, country_star(spark, folder), _root(spark, "catalog"))
    return store.reset_tables(spark)


def summary_view(spark, folder):
    m = mart(spark, folder)
    m.createOrReplaceTempView("countries_summary")
    return spark.table("countries_summary")


def summary_scan(spark, folder):
    """Publish the mart, then read the published rows once and keep them for browsing."""
    from pyspark import StorageLevel
    from starmart.store import publish_version, read_current
    root = _root(spark, "summary")
    publish_version(spark, {"countries_summary": mart(spark, folder)}, root)
    rows = read_current(spark, root, ["countries_summary"])["countries_summary"]
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    return rows


def clustered_layout(spark, folder):
    """Write the mart one folder per region, sorted by population inside; read it back."""
    from starmart.store import read_clustered, write_clustered
    path = f"{_root(spark, 'layout')}/countries_summary"
    write_clustered(mart(spark, folder), path)
    return read_clustered(spark, path).select(*summary.SUMMARY_COLUMNS)


def versioned_publish(spark, folder):
    """Write the five tables and the summary as one version, switch, read back through it."""
    from starmart.store import publish_version, read_current
    star = country_star(spark, folder)
    tables = star.tables()
    tables["countries_summary"] = summary.countries_summary(star)
    root = _root(spark, "versions")
    publish_version(spark, tables, root, clustered={"countries_summary"})
    star.release()
    current = read_current(spark, root, tables.keys(), clustered={"countries_summary"})
    return table_counts(current)


def full_refresh(spark, folder):
    from starmart.plans.refresh import full_refresh as refresh
    docs = spread(read_table(spark, folder, "country_docs"))
    return refresh(spark, docs, _root(spark, "refresh"))


def endpoint_refresh(spark, folder):
    """Refresh from each enabled endpoint's latest usable stored response."""
    from starmart.plans.refresh import full_refresh as refresh
    root = _root(spark, "endpoint-refresh")
    responses = read_table(spark, folder, "api_responses")
    endpoints = read_table(spark, folder, "endpoints")
    resp.response_check(responses, keep=("requested_at",)).write.parquet(f"{root}/response_check")
    checked = spark.read.parquet(f"{root}/response_check")
    made = []
    snapshot = materialize(resp.current_snapshot(responses, endpoints, checked).select("seq", "raw"), "snapshot", made)
    report = refresh(spark, spread(snapshot), root)
    delete_folder(spark, made[0])
    return report


def refresh_restart(spark, folder):
    """Stop a refresh after its gate, which refused data reaches too, run it again, return the second report."""
    from starmart.plans.refresh import RefreshStopped, full_refresh as refresh
    docs = spread(read_table(spark, folder, "country_docs"))
    root = _root(spark, "restart")
    try:
        refresh(spark, docs, root, stop_after="gate")
    except RefreshStopped:
        pass
    return refresh(spark, docs, root)


# --- history -----------------------------------------------------------------------------------

def refresh_backfill(spark, folder):
    """Replay every refresh of the past, each on the documents fetched for it, and report what readers saw."""
    from starmart.plans.backfill import replay
    return replay(spark, spread(read_table(spark, folder, "country_docs")), _root(spark, "backfill"))


def country_history(spark, folder):
    """Every version of each country's attributes over all refreshes, with the time it held."""
    from starmart.plans import backfill
    docs = spread(read_table(spark, folder, "country_docs"))
    return backfill.country_history(backfill.runs_of(docs, store=False))


def same_country(spark, folder):
    """Country codes that stand for one country, grouped under the smallest."""
    from starmart.plans import entities
    return entities.same_country(country_star(spark, folder, materialize=False))


def currency_language_reach(spark, folder):
    """Countries and people that each currency and each language reaches, by region and overall."""
    from starmart.plans import entities
    return entities.currency_language_reach(country_star(spark, folder))


def undone_deletions(spark, folder):
    """Delete requests that a later refresh undid, because the source still delivers the key."""
    from starmart.plans import backfill
    runs = backfill.runs_of(spread(read_table(spark, folder, "country_docs")))
    return backfill.undone_deletions(runs, read_table(spark, folder, "country_deletions"))


def salvage_refresh(spark, folder):
    """Publish what a dirty snapshot has of valid rows, and set aside the others with their reasons."""
    from starmart.plans.salvage import salvage_refresh as refresh
    return refresh(spark, spread(read_table(spark, folder, "country_docs")), _root(spark, "salvage"))


def implausible_values(spark, folder):
    """Areas and populations far from what the country's other documents say."""
    from starmart.plans import measures
    return measures.implausible_values(spread(read_table(spark, folder, "country_docs")))


def inequality_trend(spark, folder):
    """Income inequality of each region over the years, weighted by population."""
    from starmart.plans import measures
    return measures.inequality_trend(spread(read_table(spark, folder, "country_docs")))


# --- watching the endpoints ----------------------------------------------------------------------

def late_documents(spark, folder):
    """Documents more than a day behind what their endpoint had already delivered."""
    from starmart.plans import watch
    return watch.late_documents(read_table(spark, folder, "country_docs"))


def field_profile(spark, folder):
    """The fields and JSON types that each endpoint delivers, with counts and times."""
    from starmart.plans import watch
    return watch.field_profile(spread(read_table(spark, folder, "country_docs")), read_table(spark, folder, "endpoints"))


def source_conflicts(spark, folder):
    """Country attributes for which the enabled endpoints currently give different values."""
    from starmart.plans import watch
    return watch.source_conflicts(spread(read_table(spark, folder, "country_docs")), read_table(spark, folder, "endpoints"))


def endpoint_outages(spark, folder):
    """When each endpoint was down, why, and how old its last good response was."""
    from starmart.plans import deliveries
    return deliveries.endpoint_outages(spread(read_table(spark, folder, "api_responses")))


def response_changes(spark, folder):
    """The countries that each response adds, changes or no longer lists."""
    from starmart.plans import deliveries
    return deliveries.response_changes(spread(read_table(spark, folder, "api_responses")))


# --- streaming -------------------------------------------------------------------------------

def _incremental(spark: SparkSession, folder: str):
    """Stream the folder's documents through the incremental normalization."""
    from starmart.streaming.incremental import IncrementalStar, document_stream
    inc = IncrementalStar(spark, _root(spark, "stream"))
    inc.run(document_stream(spark, f"{folder.rstrip('/')}/country_docs.parquet"))
    return inc


def streaming_dedup_first(spark, folder):
    from starmart.plans.countries import dedup_winners
    return dedup_winners(_incremental(spark, folder).winners(["is_winner", "seq", "ccn3"]))


def streaming_quarantine(spark, folder):
    return _incremental(spark, folder).diagnostics()


def streaming_normalize_star(spark, folder):
    return table_counts({n: df for n, df in _incremental(spark, folder).published().items()
                         if n in STAR_TABLES})


def streaming_countries_summary(spark, folder):
    return _incremental(spark, folder).published()["countries_summary"]


# --- explaining a refused refresh --------------------------------------------------------------

def key_collisions(spark, folder):
    from starmart.plans.insights import key_collisions as collisions
    return collisions(country_star(spark, folder))


def dimension_name_conflicts(spark, folder):
    from starmart.plans.insights import dimension_name_conflicts as conflicts
    return conflicts(country_star(spark, folder))


def request_sessions(spark, folder):
    return requests.request_sessions(mart(spark, folder),
                                     read_table(spark, folder, "summary_requests"))
