"""Queries of the router: routed page views and the per-route tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.routing import first_route, rule_list
from shoplens.functions.timecols import utc_day
from shoplens.operators import routing
from shoplens.plans import tables
from shoplens.plans.decoding import CATEGORY_SQL, DECODED_PAGE_VIEWS_CTE, ITEM_SQL
from shoplens.session import scratch_path
from shoplens.streaming.common import finish, table_stream
from shoplens.streaming.router import read_routes, start_router


def route_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded page views with the first matching default route; unmatched dropped."""
    return (tables.routed_page_views(spark, tables_dir)
            .select("topic", "partition", "offset", "url", "route"))


def route_with_rule_table(spark: SparkSession, tables_dir: str,
                          rule_set: str = "desktop") -> DataFrame:
    """Decoded page views routed by one rule list of the rules table."""
    rules = rule_list(tables.read_table(spark, tables_dir, "route_rules"), rule_set)
    return (tables.page_views(spark, tables_dir)
            .select("topic", "partition", "offset", "url", rules.alias("rules"))
            .select("topic", "partition", "offset", "url",
                    first_route(F.col("url"), F.col("rules")).alias("route"))
            .where(F.col("route").isNotNull()))


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product clicks with item and category read from the URL."""
    return tables.clicks(spark, tables_dir)


def valid_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product clicks that carry an item id, an empty one included."""
    return tables.good_clicks(spark, tables_dir)


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search page views with the term as sent."""
    return tables.searches(spark, tables_dir)


def cart_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket page views of the raw log, fields unchanged."""
    return routing.cart_log(tables.routed_page_views(spark, tables_dir))


def order_complete_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-order page views of the raw log, fields unchanged."""
    return routing.order_complete_log(tables.routed_page_views(spark, tables_dir))


def order_attempt_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout page views of the raw log, fields unchanged."""
    return routing.order_attempt_log(tables.routed_page_views(spark, tables_dir))


def router_job(spark: SparkSession, tables_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw log through the router and return what it published.

    Click, search, cart and completed-order logs each go to their own folder
    as JSON messages; undecodable messages go to the quarantine.
    """
    root = scratch_path(spark, "router")
    messages = table_stream(spark, tables_dir, "log_messages", max_files_per_trigger)
    finish(start_router(spark, messages, f"{root}/out", f"{root}/checkpoint"))
    return read_routes(spark, f"{root}/out")


def route_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded page views per UTC day of record time and route, ``none`` included."""
    routed = routing.route_or_none(tables.page_views(spark, tables_dir))
    return (routed.groupBy(utc_day(F.col("record_time")).alias("day"), "route")
            .agg(F.count(F.lit(1)).alias("page_views")))


def click_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: product clicks lacking an item, category or visitor."""
    clicks = tables.clicks(spark, tables_dir)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (clicks.groupBy(utc_day(F.col("record_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 count_if(F.col("item_id").isNull()).alias("null_item"),
                 count_if(F.col("item_id") == "").alias("empty_item"),
                 count_if(F.col("category_id").isNull()).alias("null_category"),
                 count_if(F.col("visitor_id").isNull()).alias("null_visitor")))


# Reference SQL (DuckDB dialect) for the routing queries.
ROUTE_CASE_SQL = """CASE WHEN contains(url, 'm/product.html') THEN 'click'
              WHEN contains(url, 'm/order.html') THEN 'order_attempt'
              WHEN contains(url, 'm/order_complete.html') THEN 'order_complete'
              WHEN contains(url, 'm/basket.html') THEN 'cart'
              WHEN contains(url, 'm/search.html') THEN 'search' END"""
SEARCH_TERM_SQL = """CASE WHEN contains(url, 's=')
              THEN split_part(split_part(url, 's=', 2), '&', 1) END"""
PAGE_VIEW_COLUMNS_SQL = """topic, "partition", "offset", visitor_id, event_time, visit_count,
       is_app, is_mobile, title, url, referrer_url, log_date, message_time, record_time"""

ROUTED_PAGE_VIEWS_CTE = DECODED_PAGE_VIEWS_CTE + f""", routed AS (
    SELECT *, {ROUTE_CASE_SQL} AS route FROM decoded
), clicks AS (
    SELECT {PAGE_VIEW_COLUMNS_SQL}, {ITEM_SQL} AS item_id, {CATEGORY_SQL} AS category_id
    FROM routed WHERE route = 'click'
), searches AS (
    SELECT {PAGE_VIEW_COLUMNS_SQL}, {SEARCH_TERM_SQL} AS search_query
    FROM routed WHERE route = 'search'
)"""

ROUTE_PAGE_VIEWS_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT topic, "partition", "offset", url, route FROM routed WHERE route IS NOT NULL"""
CLICK_LOG_SQL = ROUTED_PAGE_VIEWS_CTE + "\nSELECT * FROM clicks"
VALID_CLICKS_SQL = ROUTED_PAGE_VIEWS_CTE + "\nSELECT * FROM clicks WHERE item_id IS NOT NULL"
SEARCH_LOG_SQL = ROUTED_PAGE_VIEWS_CTE + "\nSELECT * FROM searches"
CART_LOG_SQL = ROUTED_PAGE_VIEWS_CTE + f"""
SELECT {PAGE_VIEW_COLUMNS_SQL} FROM routed WHERE route = 'cart'"""
ORDER_COMPLETE_LOG_SQL = ROUTED_PAGE_VIEWS_CTE + f"""
SELECT {PAGE_VIEW_COLUMNS_SQL} FROM routed WHERE route = 'order_complete'"""
ORDER_ATTEMPT_LOG_SQL = ROUTED_PAGE_VIEWS_CTE + f"""
SELECT {PAGE_VIEW_COLUMNS_SQL} FROM routed WHERE route = 'order_attempt'"""
ROUTER_JOB_SQL = ROUTED_PAGE_VIEWS_CTE + f"""
SELECT {PAGE_VIEW_COLUMNS_SQL}, route, url AS key,
       CASE WHEN route = 'click' THEN {ITEM_SQL} END AS item_id,
       CASE WHEN route = 'click' THEN {CATEGORY_SQL} END AS category_id,
       CASE WHEN route = 'search' THEN {SEARCH_TERM_SQL} END AS search_query
FROM routed
WHERE route IN ('click', 'search', 'cart', 'order_complete')
  AND (route <> 'click' OR ({ITEM_SQL}) IS NOT NULL)"""
ROUTE_COUNTS_DAILY_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT CAST(record_time AS DATE) AS day, coalesce(route, 'none') AS route,
       count(*) AS page_views
FROM routed GROUP BY ALL"""
CLICK_QUALITY_REPORT_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT CAST(record_time AS DATE) AS day, count(*) AS clicks,
       count(*) FILTER (WHERE item_id IS NULL) AS null_item,
       count(*) FILTER (WHERE item_id = '') AS empty_item,
       count(*) FILTER (WHERE category_id IS NULL) AS null_category,
       count(*) FILTER (WHERE visitor_id IS NULL) AS null_visitor
FROM clicks GROUP BY ALL"""
