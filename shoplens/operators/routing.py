"""The router: page views split into click, search, cart and order tables.

Routing is a single narrow projection (an ordered CASE over substring
tests), so it runs in the scan's stage with no shuffle.  The per-route
tables are filters of the routed table; writers that need several routes
should write the routed table once, partitioned by ``route``, instead of
scanning the input once per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.routing import DEFAULT_RULES, NO_ROUTE, route_column
from shoplens.functions.urls import category_from_url, item_from_url, search_term_from_url

# Routes written by the router; checkout views are split off but not written.
PUBLISHED_ROUTES = ("click", "search", "cart", "order_complete")


def with_route(page_views: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Add ``route``: the first matching rule's route, or null."""
    return page_views.withColumn("route", route_column(F.col("url"), rules))


def route_pages(page_views: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Page views with a route; those matching no rule are dropped."""
    return with_route(page_views, rules).where(F.col("route").isNotNull())


def route_or_none(page_views: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Add ``route``, with ``none`` for page views that match no rule."""
    return page_views.withColumn(
        "route", F.coalesce(route_column(F.col("url"), rules), F.lit(NO_ROUTE)))


def key_by_url(page_views: DataFrame) -> DataFrame:
    """Add the message key of the routed logs: the full URL."""
    return page_views.withColumn("key", F.col("url"))


def _route_rows(routed: DataFrame, route: str) -> DataFrame:
    return routed.where(F.col("route") == route)


def click_log(routed: DataFrame) -> DataFrame:
    """Product clicks with ``item_id`` and ``category_id`` read from the URL."""
    base = [c for c in routed.columns if c != "route"]
    return (_route_rows(routed, "click")
            .select(*base, item_from_url(F.col("url")).alias("item_id"),
                    category_from_url(F.col("url")).alias("category_id")))


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that carry an item id; an empty id is kept."""
    return clicks.where(F.col("item_id").isNotNull())


def search_log(routed: DataFrame) -> DataFrame:
    """Search page views with ``search_query`` as sent in the URL."""
    base = [c for c in routed.columns if c != "route"]
    return (_route_rows(routed, "search")
            .select(*base, search_term_from_url(F.col("url")).alias("search_query")))


def _plain_route(routed: DataFrame, route: str) -> DataFrame:
    return _route_rows(routed, route).select(*[c for c in routed.columns if c != "route"])


def cart_log(routed: DataFrame) -> DataFrame:
    """Basket page views, fields unchanged."""
    return _plain_route(routed, "cart")


def order_complete_log(routed: DataFrame) -> DataFrame:
    """Completed-order page views, fields unchanged."""
    return _plain_route(routed, "order_complete")


def order_attempt_log(routed: DataFrame) -> DataFrame:
    """Checkout page views, fields unchanged."""
    return _plain_route(routed, "order_attempt")


def router_output(page_views: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """All published routes in one table, keyed by URL.

    Clicks without an item and checkout or unrouted views are not
    published; ``item_id``/``category_id`` are set on click rows and
    ``search_query`` on search rows only.
    """
    url = F.col("url")
    routed = key_by_url(with_route(page_views, rules))
    is_click = F.col("route") == "click"
    out = routed.select(
        *page_views.columns, "route", "key",
        F.when(is_click, item_from_url(url)).alias("item_id"),
        F.when(is_click, category_from_url(url)).alias("category_id"),
        F.when(F.col("route") == "search", search_term_from_url(url)).alias("search_query"))
    return out.where(F.col("route").isin(*PUBLISHED_ROUTES)
                     & (~is_click | F.col("item_id").isNotNull()))
