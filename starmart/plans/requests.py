"""Answering stored dashboard requests in bulk.

A request names a region option, a sort (one of the nine visible columns, either direction, or
none) and a page.  Joining every request to every mart row would cost requests x rows; instead
the mart is numbered once for each order that some request asks for, and each request joins
exactly the rows of its (scope, order, page): at most 15.

The mart is first numbered in tie-break order, so one number stands for all of a row's columns.
Copies of the rows, one for each order asked for in all rows or in the row's own region, then carry
only that number and the sort value, in a typed slot (text or number, ascending or descending, the
other slots NULL).  One global sort numbers all copies at once, copies on pages that nobody asked
for are dropped, and the wide columns join what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.browse import PAGE_SIZE, format_caption, positions
from starmart.plans.dashboard import ALL, TIE_BREAKERS
from starmart.plans.summary import LABELS, SUMMARY_COLUMNS

_TEXT = {"Country_Name", "Official_Country_Name", "Capital", "Region", "Currencies", "Languages"}

# Every (column, descending) order a request can ask for; "unsorted" is Country_Name ascending.
ORDERS = [(c, d) for c in LABELS.values() for d in (False, True)]


def _order_id(column: Column, descending: Column) -> Column:
    expr = None
    for i, (c, d) in enumerate(ORDERS):
        cond = (column == c) & (descending == F.lit(d))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _slot(order_id: Column, text: bool, desc: bool) -> Column:
    """The sort value of the copy when its order uses this slot, else NULL."""
    expr = None
    for i, (c, d) in enumerate(ORDERS):
        if (c in _TEXT) != text or d != desc:
            continue
        value = F.col(c) if text else F.col(c).cast("decimal(38,2)")
        expr = F.when(order_id == i, value) if expr is None else expr.when(order_id == i, value)
    return expr


def region_key(region: Column) -> Column:
    return F.when(region.isNull(), F.lit("N")).otherwise(F.concat(F.lit("v"), region))


def shown_rows(mart: DataFrame, pages: DataFrame) -> DataFrame:
    """The mart rows on each of the distinct ``pages`` (scope, order_id, page), with their ``position`` there."""
    rows = positions(mart.select(*SUMMARY_COLUMNS), [F.col(t).asc_nulls_last() for t in TIE_BREAKERS], "row")
    asked = pages.select("scope", "order_id").distinct()
    scopes = F.explode(F.array(F.lit("A"), region_key(F.col("Region"))))
    copies = rows.withColumn("scope", scopes).join(asked, "scope")
    oid = F.col("order_id")
    narrow = copies.select(
        "scope", "order_id", "row",
        _slot(oid, True, False).alias("text_up"), _slot(oid, True, True).alias("text_down"),
        _slot(oid, False, False).alias("number_up"), _slot(oid, False, True).alias("number_down"))
    order = [F.col("scope").asc(), F.col("order_id").asc(),
             F.col("text_up").asc_nulls_last(), F.col("text_down").desc_nulls_last(),
             F.col("number_up").asc_nulls_last(), F.col("number_down").desc_nulls_last(), F.col("row").asc()]
    numbered = positions(narrow, order, "place").select("scope", "order_id", "row", "place")
    # A scope's own positions start at its first place in the global order.
    starts = numbered.groupBy("scope", "order_id").agg(F.min("place").alias("start"))
    place = F.col("place") - F.col("start")
    found = numbered.join(starts, ["scope", "order_id"]).select(
        "scope", "order_id", "row", F.floor(place / PAGE_SIZE).cast("int").alias("page"),
        (place % PAGE_SIZE).cast("int").alias("position"))
    return found.join(pages, ["scope", "order_id", "page"]).join(rows, "row").drop("row")


def normalized_requests(requests: DataFrame) -> DataFrame:
    """request_id, scope, order_id (NULL for an unknown sort column), page, selected_row."""
    label_map = F.create_map(*[F.lit(v) for pair in LABELS.items() for v in pair])
    sort = F.col("sort_column")
    column = F.when(sort.isNull(), F.lit("Country_Name")).otherwise(label_map[sort])
    descending = F.when(sort.isNull(), F.lit(False)).otherwise(
        F.coalesce(F.col("descending"), F.lit(False)))
    scope = F.when(F.col("region") == ALL, F.lit("A")).otherwise(region_key(F.col("region")))
    return requests.select(
        "request_id", scope.alias("scope"), _order_id(column, descending).alias("order_id"),
        F.coalesce(F.col("page"), F.lit(0)).alias("page"), "selected_row")


def browse_requests(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request and shown row: request_id, position, selected, mart columns."""
    req = normalized_requests(requests).where(F.col("order_id").isNotNull())
    shown = shown_rows(mart, req.select("scope", "order_id", "page").distinct())
    joined = req.join(shown, ["scope", "order_id", "page"])
    selected = F.coalesce(F.col("position") == F.col("selected_row"), F.lit(False))
    return joined.select("request_id", "position", selected.alias("selected"), *SUMMARY_COLUMNS)


def request_details(browsed: DataFrame) -> DataFrame:
    """The flag panel of every request whose selected row is shown."""
    return browsed.where("selected").select(
        "request_id", "Country_Name", "flag_url",
        format_caption("Flag of %s.", F.col("Country_Name")).alias("title"),
        format_caption("Capital: %s | Region: %s", F.col("Capital"), F.col("Region"))
        .alias("caption"))


def request_sessions(mart: DataFrame, requests: DataFrame) -> DataFrame:
    """Per browser session: requests, distinct region options, and requests that ask for a page
    past the end of their region option or sort on an unknown column.

    The page count of every option comes from one aggregate over the mart (one row per region
    plus the all-regions option), joined to the requests on the option key.
    """
    from starmart.plans.dashboard import page_counts
    pages = page_counts(mart).select(
        F.when(F.col("all_regions"), F.lit("A")).otherwise(region_key(F.col("region")))
        .alias("scope"), F.col("pages"))
    req = normalized_requests(requests).join(requests.select("request_id", "session_id"),
                                             "request_id")
    joined = req.join(pages, "scope", "left")
    past_end = F.coalesce(F.col("page") >= F.coalesce(F.col("pages"), F.lit(0)), F.lit(False))
    return joined.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("scope").alias("region_options"),
        F.count_if(past_end | (F.col("page") < 0)).alias("pages_out_of_range"),
        F.count_if(F.col("order_id").isNull()).alias("unknown_sorts"))
