"""Visitor and traffic reports over decoded page views.

Distinct-visitor counts are computed in two steps, first per (group,
visitor) and then per group, so that each step is a combinable count and
a crawler's rows are reduced map-side instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import hour_start, utc_day
from shoplens.functions.urls import (item_from_url, order_number_from_url, referrer_host,
                                     search_term_from_url)
from shoplens.operators import routing
from shoplens.operators.journeys import ROW_ORDER, order_journeys
from shoplens.operators.sessions import followed_within, label_sessions, sessionize
from shoplens.plans import tables
from shoplens.plans.routes import ITEM_SQL, ROUTED_PAGE_VIEWS_CTE
from shoplens.session import materialize


def _visitor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.page_views(spark, tables_dir).where(F.col("visitor_id").isNotNull())


def reached(route: str):
    """1 when any of the group's rows has ``route``, else 0 (a combinable max)."""
    return F.max(F.when(F.col("route") == route, 1).otherwise(0))


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors and page views per UTC day and route, plus ``all`` per day.

    Every row is counted under its route and under ``all`` (a two-element
    explode), so one scan and one (day, route, visitor) aggregate serve both.
    """
    rows = routing.route_or_none(_visitor_rows(spark, tables_dir))
    per_visitor = (rows.select(utc_day(F.col("record_time")).alias("day"), "visitor_id",
                               F.explode(F.array(F.col("route"), F.lit("all"))).alias("route"))
                   .groupBy("day", "route", "visitor_id")
                   .agg(F.count("*").alias("n")))
    return (per_visitor.groupBy("day", "route")
            .agg(F.count("*").alias("visitors"), F.sum("n").alias("page_views"))
            .select("day", "route", "visitors",
                    F.col("page_views").cast("bigint").alias("page_views")))


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: visitors with a routed view and those reaching each stage."""
    rows = routing.route_pages(_visitor_rows(spark, tables_dir))

    per_visitor = (rows.groupBy(utc_day(F.col("record_time")).alias("day"), "visitor_id")
                   .agg(reached("click").alias("c"), reached("cart").alias("k"),
                        reached("order_attempt").alias("a"),
                        reached("order_complete").alias("o")))
    return per_visitor.groupBy("day").agg(
        F.count("*").alias("visitors"),
        F.sum("c").cast("bigint").alias("clicked"),
        F.sum("k").cast("bigint").alias("carted"),
        F.sum("a").cast("bigint").alias("attempted"),
        F.sum("o").cast("bigint").alias("completed"))


def referrer_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and entry referrer host: visitors reaching each funnel stage.

    A visitor's entry host is the referrer host of their first routed page
    view of the day (earliest record time, then message position), so each
    visitor counts under one traffic source per day; a null host is traffic
    without a readable referrer.  Stages are counted as in the daily funnel.
    The per-(day, visitor) step is a minimum over a struct plus maxima, all
    combinable map-side, so a crawler's rows never meet in one task.
    """
    rows = routing.route_pages(_visitor_rows(spark, tables_dir))
    first_view = F.min(F.struct("record_time", "partition", "offset",
                                referrer_host(F.col("referrer_url")).alias("host")))
    per_visitor = (rows.groupBy(utc_day(F.col("record_time")).alias("day"), "visitor_id")
                   .agg(first_view["host"].alias("entry_host"),
                        reached("click").alias("c"), reached("cart").alias("k"),
                        reached("order_attempt").alias("a"),
                        reached("order_complete").alias("o")))
    return per_visitor.groupBy("day", "entry_host").agg(
        F.count("*").alias("visitors"),
        F.sum("c").cast("bigint").alias("clicked"),
        F.sum("k").cast("bigint").alias("carted"),
        F.sum("a").cast("bigint").alias("attempted"),
        F.sum("o").cast("bigint").alias("completed"))


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: visitors with a basket view, those of them who completed an order that
    day, and the share who did not (abandoned baskets)."""
    rows = routing.route_pages(_visitor_rows(spark, tables_dir))

    per_visitor = (rows.groupBy(utc_day(F.col("record_time")).alias("day"), "visitor_id")
                   .agg(reached("cart").alias("k"), reached("order_complete").alias("o"))
                   .where(F.col("k") == 1))
    return (per_visitor.groupBy("day")
            .agg(F.count("*").alias("carted"), F.sum("o").cast("bigint").alias("completed"))
            .withColumn("abandoned", F.col("carted") - F.col("completed"))
            .withColumn("abandonment_rate", F.col("abandoned") / F.col("carted")))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each visitor, split at more than 30 minutes of inactivity."""
    rows = routing.with_route(_visitor_rows(spark, tables_dir)).select(
        "visitor_id", "record_time",
        F.coalesce(F.col("route") == "click", F.lit(False)).alias("is_click"),
        F.coalesce(F.col("route") == "order_complete", F.lit(False)).alias("is_order"))
    return sessionize(rows, gap_minutes=30)


def session_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: the pages that open sessions, and how many of those sessions
    reach a product click or a completed order.

    A page is the URL without its query and fragment.  A session counts on the
    day it starts.
    """
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    rows = routing.with_route(_visitor_rows(spark, tables_dir)).select(
        "visitor_id", "record_time",
        F.struct("record_time", "message_time", "topic", "partition", "offset",
                 page.alias("page")).alias("view"),
        F.coalesce(F.col("route") == "click", F.lit(False)).alias("is_click"),
        F.coalesce(F.col("route") == "order_complete", F.lit(False)).alias("is_order"))
    labeled = label_sessions(materialize(rows), gap_minutes=30)
    sessions = (labeled.groupBy("visitor_id", "session_start")
                .agg(F.min("view")["page"].alias("entry_page"),
                     F.max(F.col("is_click").cast("int")).alias("clicked"),
                     F.max(F.col("is_order").cast("int")).alias("ordered")))
    return (sessions.groupBy(utc_day(F.col("session_start")).alias("day"), "entry_page")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("clicked").cast("bigint").alias("clicked_sessions"),
                 F.sum("ordered").cast("bigint").alias("ordered_sessions")))


def order_journey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completed order with its session's start, entry host, last search and items viewed."""
    url, route = F.col("url"), F.col("route")
    rows = routing.with_route(_visitor_rows(spark, tables_dir)).select(
        "visitor_id", *ROW_ORDER, referrer_host(F.col("referrer_url")).alias("host"),
        F.when(route == "order_complete", order_number_from_url(url)).alias("order_number"),
        F.when(route == "search", search_term_from_url(url)).alias("search_query"),
        F.when(route == "click", item_from_url(url)).alias("item_id"),
        F.coalesce(route == "click", F.lit(False)).alias("is_click"),
        F.coalesce(route == "order_complete", F.lit(False)).alias("is_order"))
    # Written before labelling and after it: both results are read several times.
    return order_journeys(materialize(label_sessions(materialize(rows), gap_minutes=30)))


def item_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: visitors who clicked it, and how many of them completed an order in a
    session in which they clicked it (sessions split at more than 30 idle minutes)."""
    url = F.col("url")
    rows = routing.with_route(_visitor_rows(spark, tables_dir)).select(
        "visitor_id", "record_time",
        F.when(F.col("route") == "click", item_from_url(url)).alias("item_id"),
        F.coalesce(F.col("route") == "click", F.lit(False)).alias("is_click"),
        F.coalesce(F.col("route") == "order_complete", F.lit(False)).alias("is_order"))
    # The narrow routed rows are read by the session labelling and both uses
    # of the labels; writing them once keeps the log to a single parse.
    labeled = label_sessions(materialize(rows), gap_minutes=30)
    ordered = (labeled.groupBy("visitor_id", "session_start")
               .agg(F.max(F.col("is_order").cast("int")).alias("ordered")))
    # One row per (item, visitor, session) before the join: a crawler's session is one
    # join key, and its repeated clicks on an item collapse map-side.
    clicks = (labeled.where(F.col("item_id").isNotNull())
              .select("item_id", "visitor_id", "session_start").distinct())
    per_visitor = (clicks.join(ordered, ["visitor_id", "session_start"])
                   .groupBy("item_id", "visitor_id").agg(F.max("ordered").alias("converted")))
    return (per_visitor.groupBy("item_id")
            .agg(F.count("*").alias("clickers"),
                 F.sum("converted").cast("bigint").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("clickers")))


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw term: searches, those followed by a click within 10 minutes, and the rate.

    Searches and clicks come from one pass over the routed page views.
    """
    url = F.col("url")
    routed = routing.route_pages(_visitor_rows(spark, tables_dir))
    term = F.when(F.col("route") == "search", search_term_from_url(url))
    is_search = F.length(term) > 0
    is_click = (F.col("route") == "click") & item_from_url(url).isNotNull()
    events = (routed.where(F.coalesce(is_search, F.lit(False)) | is_click)
              .select("visitor_id", "record_time", term.alias("search_query"),
                      F.coalesce(is_search, F.lit(False)).alias("is_lead")))
    marked = followed_within(events, window_minutes=10)
    return (marked.groupBy("search_query")
            .agg(F.count("*").alias("searches"),
                 F.sum(F.col("followed").cast("int")).cast("bigint").alias("followed"))
            .withColumn("rate", F.col("followed") / F.col("searches")))


def heavy_visitors_hourly(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` visitors with most page views per hour and their share of the hour.

    One rollup gives both the (hour, visitor) counts and each hour's total.
    One ranking per hour puts the total first and keeps a partial per-hour
    limit before its exchange; the total is then attached to the few rows
    kept.  The log is scanned once and no hour lands whole in one task.
    """
    counts = (_visitor_rows(spark, tables_dir)
              .withColumn("window_start", hour_start(F.col("record_time")))
              .rollup("window_start", "visitor_id")
              .agg(F.count("*").alias("page_views"), F.grouping_id().alias("level"))
              .where((F.col("level") < 3) & F.col("window_start").isNotNull()))
    order = Window.partitionBy("window_start").orderBy(
        F.col("level").desc(), F.col("page_views").desc(), F.col("visitor_id"))
    kept = counts.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n + 1)
    total = F.max(F.when(F.col("level") == 1, F.col("page_views"))).over(
        Window.partitionBy("window_start"))
    return (kept.withColumn("total", total).where(F.col("level") == 0)
            .select("window_start", (F.col("pos") - 1).cast("int").alias("rank"), "visitor_id",
                    "page_views", (F.col("page_views") / F.col("total")).alias("share")))


def referrer_host_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per UTC day and lower-cased referrer host (null is a group)."""
    return (tables.page_views(spark, tables_dir)
            .groupBy(utc_day(F.col("record_time")).alias("day"),
                     referrer_host(F.col("referrer_url")).alias("host"))
            .agg(F.count("*").alias("page_views")))


def visit_bucket(visit_count):
    return (F.when(visit_count <= 0, F.lit("0"))
            .when(visit_count <= 9, visit_count.cast("string"))
            .otherwise(F.lit("10+")))


def client_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and visitors per UTC day, client flags and visit-count bucket."""
    keys = [utc_day(F.col("record_time")).alias("day"), F.col("is_app"), F.col("is_mobile"),
            visit_bucket(F.col("visit_count")).alias("visit_bucket")]
    per_visitor = (tables.page_views(spark, tables_dir)
                   .groupBy(*keys, "visitor_id").agg(F.count("*").alias("n")))
    return (per_visitor.groupBy("day", "is_app", "is_mobile", "visit_bucket")
            .agg(F.sum("n").cast("bigint").alias("page_views"),
                 F.count("visitor_id").alias("visitors")))


def _lag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (tables.page_views(spark, tables_dir).where(F.col("event_time").isNotNull())
            .withColumn("lag", (F.unix_micros("message_time") - F.unix_micros("event_time"))
                        / F.lit(1_000_000.0)))


def message_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay per hour of event time: late after 1 minute and after 23 hours."""
    return (_lag_rows(spark, tables_dir)
            .groupBy(hour_start(F.col("event_time")).alias("window_start"))
            .agg(F.count("*").alias("messages"),
                 F.count(F.when(F.col("lag") > 60, 1)).alias("late_1m"),
                 F.count(F.when(F.col("lag") > 82_800, 1)).alias("late_23h"),
                 F.max("lag").alias("max_lag_seconds")))


# Reference SQL (DuckDB dialect) for the visitor and traffic reports.
DAILY_UNIQUE_VISITORS_SQL = ROUTED_PAGE_VIEWS_CTE + """, rows AS (
    SELECT CAST(record_time AS DATE) AS day, coalesce(route, 'none') AS route, visitor_id
    FROM routed WHERE visitor_id IS NOT NULL
)
SELECT day, route, count(DISTINCT visitor_id) AS visitors, count(*) AS page_views
FROM rows GROUP BY ALL
UNION ALL
SELECT day, 'all' AS route, count(DISTINCT visitor_id) AS visitors, count(*) AS page_views
FROM rows GROUP BY day"""
CONVERSION_FUNNEL_DAILY_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT CAST(record_time AS DATE) AS day, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE route = 'click') AS clicked,
       count(DISTINCT visitor_id) FILTER (WHERE route = 'cart') AS carted,
       count(DISTINCT visitor_id) FILTER (WHERE route = 'order_attempt') AS attempted,
       count(DISTINCT visitor_id) FILTER (WHERE route = 'order_complete') AS completed
FROM routed WHERE visitor_id IS NOT NULL AND route IS NOT NULL GROUP BY ALL"""
VISITOR_SESSIONS_SQL = ROUTED_PAGE_VIEWS_CTE + """, gaps AS (
    SELECT visitor_id, record_time, route,
           CASE WHEN lag(record_time) OVER w IS NULL
                  OR record_time - lag(record_time) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS opens
    FROM routed WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY record_time)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY visitor_id ORDER BY record_time, opens DESC
                               ROWS UNBOUNDED PRECEDING) AS session_no
    FROM gaps
)
SELECT visitor_id, min(record_time) AS session_start, max(record_time) AS session_end,
       count(*) AS page_views, count(*) FILTER (WHERE route = 'click') AS clicks,
       bool_or(coalesce(route = 'order_complete', false)) AS ordered
FROM numbered GROUP BY visitor_id, session_no"""
SESSION_ENTRY_PAGES_SQL = ROUTED_PAGE_VIEWS_CTE + """, gaps AS (
    SELECT *, CASE WHEN lag(record_time) OVER w IS NULL
                     OR record_time - lag(record_time) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS opens
    FROM routed WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id
                 ORDER BY record_time, message_time, topic, "partition", "offset")
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY visitor_id
                               ORDER BY record_time, message_time, topic, "partition", "offset"
                               ROWS UNBOUNDED PRECEDING) AS session_no
    FROM gaps
), sessions AS (
    SELECT CAST(min(record_time) AS DATE) AS day,
           max(CASE WHEN opens = 1 THEN split_part(split_part(url, '?', 1), '#', 1) END)
               AS entry_page,
           coalesce(bool_or(route = 'click'), false) AS clicked,
           coalesce(bool_or(route = 'order_complete'), false) AS ordered
    FROM numbered GROUP BY visitor_id, session_no
)
SELECT day, entry_page, count(*) AS sessions, count(*) FILTER (WHERE clicked) AS clicked_sessions,
       count(*) FILTER (WHERE ordered) AS ordered_sessions
FROM sessions GROUP BY day, entry_page"""
SEARCH_CLICK_THROUGH_SQL = ROUTED_PAGE_VIEWS_CTE + """, s AS (
    SELECT visitor_id, record_time, search_query FROM searches
    WHERE visitor_id IS NOT NULL AND length(search_query) > 0
), c AS (
    SELECT visitor_id, record_time FROM clicks
    WHERE visitor_id IS NOT NULL AND item_id IS NOT NULL
), marked AS (
    SELECT s.search_query,
           EXISTS (SELECT 1 FROM c WHERE c.visitor_id = s.visitor_id
                   AND c.record_time > s.record_time
                   AND c.record_time <= s.record_time + INTERVAL 10 MINUTE) AS followed
    FROM s
)
SELECT search_query, count(*) AS searches, count(*) FILTER (WHERE followed) AS followed,
       count(*) FILTER (WHERE followed) / count(*) AS rate
FROM marked GROUP BY search_query"""
HEAVY_VISITORS_HOURLY_SQL = ROUTED_PAGE_VIEWS_CTE + """, per_visitor AS (
    SELECT date_trunc('hour', record_time) AS window_start, visitor_id, count(*) AS page_views
    FROM decoded WHERE visitor_id IS NOT NULL GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY page_views DESC, visitor_id)
            AS INTEGER) AS rank,
       visitor_id, page_views,
       page_views / sum(page_views) OVER (PARTITION BY window_start) AS share
FROM per_visitor QUALIFY rank <= 10"""
REFERRER_HOST_COUNTS_DAILY_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT CAST(record_time AS DATE) AS day,
       CASE WHEN contains(referrer_url, '://')
            THEN lower(regexp_extract(referrer_url, '(?s)^.*?://([^/?#]*)', 1)) END
           AS host,
       count(*) AS page_views
FROM decoded GROUP BY ALL"""
CLIENT_MIX_DAILY_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT CAST(record_time AS DATE) AS day, is_app, is_mobile,
       CASE WHEN visit_count <= 0 THEN '0' WHEN visit_count <= 9 THEN CAST(visit_count AS VARCHAR)
            ELSE '10+' END AS visit_bucket,
       count(*) AS page_views, count(DISTINCT visitor_id) AS visitors
FROM decoded GROUP BY ALL"""
MESSAGE_LAG_REPORT_SQL = ROUTED_PAGE_VIEWS_CTE + """, lags AS (
    SELECT event_time, (epoch_us(message_time) - epoch_us(event_time)) / 1000000.0 AS lag
    FROM decoded WHERE event_time IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE lag > 60) AS late_1m,
       count(*) FILTER (WHERE lag > 82800) AS late_23h,
       max(lag) AS max_lag_seconds
FROM lags GROUP BY ALL"""
REFERRER_FUNNEL_DAILY_SQL = ROUTED_PAGE_VIEWS_CTE + """, rows AS (
    SELECT CAST(record_time AS DATE) AS day, visitor_id, route,
           CASE WHEN contains(referrer_url, '://')
                THEN lower(regexp_extract(referrer_url, '(?s)^.*?://([^/?#]*)', 1)) END AS host,
           row_number() OVER (PARTITION BY CAST(record_time AS DATE), visitor_id
                              ORDER BY record_time NULLS FIRST, "partition" NULLS FIRST,
                                       "offset" NULLS FIRST, host NULLS FIRST) AS pos
    FROM routed WHERE visitor_id IS NOT NULL AND route IS NOT NULL
), per_visitor AS (
    SELECT day, visitor_id, max(host) FILTER (WHERE pos = 1) AS entry_host,
           bool_or(route = 'click') AS c, bool_or(route = 'cart') AS k,
           bool_or(route = 'order_attempt') AS a, bool_or(route = 'order_complete') AS o
    FROM rows GROUP BY ALL
)
SELECT day, entry_host, count(*) AS visitors, count(*) FILTER (WHERE c) AS clicked,
       count(*) FILTER (WHERE k) AS carted, count(*) FILTER (WHERE a) AS attempted,
       count(*) FILTER (WHERE o) AS completed
FROM per_visitor GROUP BY ALL"""
CART_ABANDONMENT_DAILY_SQL = ROUTED_PAGE_VIEWS_CTE + """, per_visitor AS (
    SELECT CAST(record_time AS DATE) AS day, visitor_id,
           bool_or(route = 'order_complete') AS completed
    FROM routed WHERE visitor_id IS NOT NULL AND route IS NOT NULL
    GROUP BY ALL HAVING bool_or(route = 'cart')
)
SELECT day, count(*) AS carted, count(*) FILTER (WHERE completed) AS completed,
       count(*) FILTER (WHERE NOT completed) AS abandoned,
       count(*) FILTER (WHERE NOT completed) / count(*) AS abandonment_rate
FROM per_visitor GROUP BY day"""
ITEM_CONVERSION_RATES_SQL = ROUTED_PAGE_VIEWS_CTE + f""", gaps AS (
    SELECT visitor_id, record_time, route,
           CASE WHEN route = 'click' THEN {ITEM_SQL} END AS item_id,
           CASE WHEN lag(record_time) OVER w IS NULL
                  OR record_time - lag(record_time) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS opens
    FROM routed WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY record_time)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY visitor_id ORDER BY record_time, opens DESC
                               ROWS UNBOUNDED PRECEDING) AS session_no
    FROM gaps
), sessions AS (
    SELECT visitor_id, session_no, bool_or(coalesce(route = 'order_complete', false)) AS ordered
    FROM numbered GROUP BY ALL
), per_visitor AS (
    SELECT n.item_id, n.visitor_id, bool_or(s.ordered) AS converted
    FROM numbered n JOIN sessions s USING (visitor_id, session_no)
    WHERE n.item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, count(*) AS clickers, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM per_visitor GROUP BY item_id"""
