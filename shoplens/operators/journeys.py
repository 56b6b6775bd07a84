"""Completed orders with the visit that led to them.

A visitor may stay for a very long session (a crawler), so no task sees a whole
session's rows: what an order needs of its session is either a combinable
aggregate (first row, first view of each item) or is looked up in the order's
own stretch of time, with one carried value per earlier stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_ORDER = ("record_time", "message_time", "topic", "partition", "offset")
SESSION = ("visitor_id", "session_start")
STRETCH_SECONDS = 600


def _with_last_search(views: DataFrame) -> DataFrame:
    """Order rows with ``last_search``, the session's latest non-empty search up to their time."""
    searched = F.when(F.length("search_query") > 0, F.struct(*ROW_ORDER, "search_query"))
    events = (views.where(F.col("order_number").isNotNull() | (F.length("search_query") > 0))
              .withColumn("stretch", F.floor(F.unix_seconds("record_time") / STRETCH_SECONDS)))
    # Ordered by time alone, the default frame includes rows of the same time.
    until_now = Window.partitionBy(*SESSION, "stretch").orderBy("record_time")
    orders = (events.withColumn("near", F.max(searched).over(until_now))
              .where(F.col("order_number").isNotNull()))
    before = (Window.partitionBy(*SESSION).orderBy("stretch")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (events.groupBy(*SESSION, "stretch").agg(F.max(searched).alias("latest"))
               .select(*SESSION, "stretch", F.max("latest").over(before).alias("far")))
    return (orders.join(carried, [*SESSION, "stretch"])
            .withColumn("last_search", F.coalesce("near", "far")["search_query"]))


def order_journeys(views: DataFrame) -> DataFrame:
    """One row per order: its session's start and entry host, the last search, the items viewed.

    ``views`` are page views with ``session_start``, the columns ``ROW_ORDER``,
    ``host`` (of the referrer) and, each null where it does not apply,
    ``order_number``, ``search_query`` and ``item_id``.  An order is taken from
    its first row, so reloading its page, even in a later session, adds nothing.
    """
    orders = (_with_last_search(views).groupBy("order_number")
              .agg(F.min(F.struct(*ROW_ORDER, *SESSION, "last_search")).alias("first"))
              .select("order_number", F.col("first.record_time").alias("order_time"),
                      *[f"first.{c}" for c in SESSION], "first.last_search"))
    entries = views.groupBy(*SESSION).agg(
        F.min(F.struct(*ROW_ORDER, "host"))["host"].alias("entry_host"))
    seen = (views.where(F.col("item_id").isNotNull())
            .groupBy(*SESSION, "item_id").agg(F.min("record_time").alias("seen")))
    viewed = F.when(F.col("seen") <= F.col("order_time"), F.col("item_id"))
    return (orders.join(seen, list(SESSION), "left")
            .groupBy(*orders.columns).agg(F.sort_array(F.collect_list(viewed)).alias("items"))
            .join(entries, list(SESSION))
            .select("order_number", "visitor_id", "order_time", "session_start", "entry_host",
                    "last_search", "items"))
