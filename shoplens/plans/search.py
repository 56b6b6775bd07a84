"""Search reports: raw terms per hour, readable terms per day, items clicked after a search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import readable_term
from shoplens.functions.timecols import hour_start, utc_day
from shoplens.operators import ranking
from shoplens.operators.routing import router_output
from shoplens.operators.sessions import with_latest_lead
from shoplens.plans import tables
from shoplens.plans.routes import ROUTED_PAGE_VIEWS_CTE


def hourly_top_search_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent raw search terms of each hour, compared byte for byte."""
    counts = (tables.searches(spark, tables_dir)
              .where(F.length("search_query") > 0)
              .groupBy(hour_start(F.col("record_time")).alias("window_start"), "search_query")
              .agg(F.count(F.lit(1)).alias("searches")))
    top = ranking.top_by_window(counts, n, count_col="searches", key="search_query")
    return top.select("window_start", F.col("rank").cast("int").alias("rank"),
                      "search_query", "searches")


def decoded_search_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per UTC day and readable term, with the number of raw spellings.

    Raw terms are counted per day first, so the Python normalisation runs
    once per distinct (day, raw term) rather than once per search.
    """
    raw = (tables.searches(spark, tables_dir).where(F.col("search_query").isNotNull())
           .groupBy(utc_day(F.col("record_time")).alias("day"), "search_query")
           .agg(F.count(F.lit(1)).alias("searches")))
    return (raw.withColumn("term", readable_term(F.col("search_query")))
            .where(F.length("term") > 0)
            .groupBy("day", "term")
            .agg(F.sum("searches").cast("bigint").alias("searches"),
                 F.count(F.lit(1)).alias("raw_forms")))


def search_term_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products clicked within ten minutes of a search, ranked for each readable term.

    A click counts for the visitor's latest search before it.  Searches and
    clicks come from one pass over the log.
    """
    views = router_output(tables.page_views(spark, tables_dir))
    events = (views.where(F.col("visitor_id").isNotNull()
                          & F.col("route").isin("search", "click"))
              .select("visitor_id", "record_time", "message_time", "topic", "partition", "offset",
                      (F.col("route") == "search").alias("is_lead"), "item_id",
                      readable_term(F.col("search_query")).alias("term")))
    events = events.where(~F.col("is_lead") | (F.length("term") > 0))
    clicks = with_latest_lead(events, "term", ["message_time", "topic", "partition", "offset"])
    items = (clicks.groupBy("term", "item_id", "visitor_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("term", "item_id").agg(F.sum("n").cast("bigint").alias("clicks"),
                                             F.count(F.lit(1)).alias("visitors")))
    best = Window.partitionBy("term").orderBy(F.col("clicks").desc(), "item_id")
    return items.withColumn("rank", F.row_number().over(best))


# Reference SQL (DuckDB dialect) for the raw search-term ranking.
HOURLY_TOP_SEARCH_TERMS_SQL = ROUTED_PAGE_VIEWS_CTE + """, counts AS (
    SELECT date_trunc('hour', record_time) AS window_start, search_query, count(*) AS searches
    FROM searches WHERE length(search_query) > 0 GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, search_query)
            AS INTEGER) AS rank,
       search_query, searches
FROM counts QUALIFY rank <= 20"""
