"""Reports answered with bounded-memory estimates.

Quantiles use Spark's mergeable quantile summaries, distinct counts its
HyperLogLog++ aggregate, and heavy hitters a frequent-items sketch; all
three combine partial results map-side, so memory per group stays fixed
whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timecols import hour_start, utc_day
from shoplens.operators.visitors import store_daily_visitors, unique_visitors_by_range
from shoplens.plans import tables
from shoplens.plans.audience import _lag_rows
from shoplens.session import scratch_path
from shoplens.sources.history import normalize_history_rows

QUANTILES = [0.5, 0.9, 0.99]
# Rank error of the quantile summaries: 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Counters of the frequent-items sketch; error at most about 3.5 / 16384 of a window's clicks.
TRACKED_ITEMS = 16_384


def approx_message_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile delivery delay per UTC day of event time."""
    q = F.percentile_approx("lag", QUANTILES, QUANTILE_ACCURACY)
    return (_lag_rows(spark, tables_dir)
            .groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("day", "messages", *[F.col("q")[i].alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_visit_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile visit count per UTC day of record time."""
    q = F.percentile_approx("visit_count", QUANTILES, QUANTILE_ACCURACY)
    return (tables.page_views(spark, tables_dir)
            .groupBy(utc_day(F.col("record_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("page_views"), q.alias("q"))
            .select("day", "page_views", *[F.col("q")[i].cast("int").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_hourly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and estimated distinct visitors per hour."""
    return (tables.page_views(spark, tables_dir).where(F.col("visitor_id").isNotNull())
            .groupBy(hour_start(F.col("record_time")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("page_views"),
                 F.approx_count_distinct("visitor_id", DISTINCT_RSD).alias("est_visitors")))


def approx_item_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and estimated distinct visitors per UTC day and item."""
    return (tables.good_clicks(spark, tables_dir).where(F.col("visitor_id").isNotNull())
            .groupBy(utc_day(F.col("record_time")).alias("day"), "item_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.approx_count_distinct("visitor_id", DISTINCT_RSD).alias("est_visitors")))


def approx_hourly_top_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Estimated ``k`` most-clicked items per hour from a frequent-items sketch.

    The sketch reports upper-bound counts: never below the true count and
    above it by at most a small fraction of the window's clicks.
    """
    top = (tables.good_clicks(spark, tables_dir)
           .groupBy(hour_start(F.col("record_time")).alias("window_start"))
           .agg(F.call_function("approx_top_k", F.col("item_id"), F.lit(k),
                                F.lit(TRACKED_ITEMS)).alias("top")))
    return (top.select("window_start", F.explode("top").alias("e"))
            .select("window_start", F.col("e.item").alias("item_id"),
                    F.col("e.count").cast("bigint").alias("est_count")))


def unique_visitors_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated unique visitors of any range of days, over stored history and the raw log.

    The history is summarised first and the log added to its summaries; the
    ranges are answered from the summaries alone.
    """
    summaries = scratch_path(spark, "daily-visitors")
    history = normalize_history_rows(tables.history_source(tables_dir).read(spark))
    store_daily_visitors(history.select("visitor_id", utc_day(F.col("event_time")).alias("day")),
                         summaries, "history")
    log = tables.page_views(spark, tables_dir)
    store_daily_visitors(log.select("visitor_id", utc_day(F.col("record_time")).alias("day")),
                         summaries, "log")
    return unique_visitors_by_range(spark, summaries)
