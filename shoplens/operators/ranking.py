"""Hourly item ranking: counts, top-n and ranking documents.

Plan shape: a partial count per (window, item) in the scan stage, one
exchange on (window, item), the final count, then ``row_number`` over each
window with a limit.  Spark inserts a partial per-window limit before the
window exchange, so each map task sends at most ``n`` rows per window and
a heavily clicked hour never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.messages import window_message_key
from shoplens.operators.windows import flatten_window, window_column


def item_counts(clicks: DataFrame, size: str = "1 hour", time_col: str = "record_time",
                key: str = "item_id") -> DataFrame:
    """Clicks per tumbling window and ``key``: window_start, window_end, key, click_count."""
    counted = (clicks.groupBy(window_column(time_col, size).alias("window"), key)
               .agg(F.count(F.lit(1)).alias("click_count")))
    return flatten_window(counted)


def top_by_window(counts: DataFrame, n: int, count_col: str = "click_count",
                  key: str = "item_id", partition_col: str = "window_start") -> DataFrame:
    """At most ``n`` rows per window: highest count first, ties by key ascending."""
    order = Window.partitionBy(partition_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n))


def top_items(counts: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` items per window with their 1-based rank."""
    return (top_by_window(counts, n)
            .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                    "item_id", "click_count"))


def ranking_documents(top: DataFrame) -> DataFrame:
    """One compact JSON object per window, item to count, in rank order.

    Each window holds at most ``n`` ranked rows, so the collected list is
    bounded by the ranking depth.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "item_id", "click_count")))
    pairs = F.transform(entries, lambda e: F.struct(e["item_id"], e["click_count"]))
    return (top.groupBy("window_start", "window_end")
            .agg(F.to_json(F.map_from_entries(pairs)).alias("document")))


def ranking_messages(documents: DataFrame) -> DataFrame:
    """Documents as messages keyed by ``ALL`` and the window start."""
    return documents.select(window_message_key(F.col("window_start")).alias("key"),
                            F.col("document").alias("value"))


def with_message_key(documents: DataFrame) -> DataFrame:
    return documents.withColumn("message_key", window_message_key(F.col("window_start")))


def rank_changes(top: DataFrame, period: str = "1 hour") -> DataFrame:
    """Each ranked item's rank against its rank in the window one period earlier.

    Each ranked row is emitted as its own window's rank and as the previous
    rank of the window one period later, then the two are gathered per
    (window, item): one pass over the ranking instead of a self-join.
    """
    shifted = F.explode(F.array(
        F.struct(F.col("window_start").alias("w"), F.col("rank").alias("now"),
                 F.lit(None).cast("int").alias("before")),
        F.struct((F.col("window_start") + F.expr(f"INTERVAL {period}")).alias("w"),
                 F.lit(None).cast("int").alias("now"), F.col("rank").alias("before"))))
    both = (top.select("item_id", shifted.alias("r"))
            .groupBy(F.col("r.w").alias("window_start"), "item_id")
            .agg(F.max("r.now").alias("rank"), F.max("r.before").alias("previous_rank"))
            .where(F.col("rank").isNotNull()))
    return both.select("window_start", "item_id", "rank", "previous_rank",
                       (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"))