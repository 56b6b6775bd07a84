"""Windowed reports and sessions while the raw log streams in.

Each job is one query with a watermark and a file sink in append mode:
a window (or session) is written once, after the watermark passes its end
plus the grace, and the file sink's commit log makes the output
exactly-once across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import routing
from shoplens.sources.messages import accepted, decode_messages
from shoplens.streaming.common import apply_trigger


def route_window_counts(page_views: DataFrame, size: str = "10 minutes",
                        grace: str = "10 minutes") -> DataFrame:
    """Page views per window and route (``none`` when no rule matches), final counts."""
    routed = routing.route_or_none(page_views)
    counted = (routed.withWatermark("record_time", grace)
               .groupBy(F.window("record_time", size).alias("window"), "route")
               .agg(F.count(F.lit(1)).alias("page_views")))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "route", "page_views")


def search_term_window_counts(page_views: DataFrame, size: str = "1 hour",
                              grace: str = "1 hour") -> DataFrame:
    """Raw search terms per window, final counts."""
    searches = routing.search_log(routing.route_pages(page_views))
    counted = (searches.where(F.col("search_query").isNotNull())
               .withWatermark("record_time", grace)
               .groupBy(F.window("record_time", size).alias("window"), "search_query")
               .agg(F.count(F.lit(1)).alias("searches")))
    return counted.select(F.col("window.start").alias("window_start"), "search_query",
                          "searches")


ORDER = ["timestamp", "partition", "offset"]


def visitor_session_windows(page_views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per-visitor sessions closed by ``gap`` of inactivity, emitted when they close.

    Spark merges a session window with a row that starts exactly at its end,
    so a row exactly ``gap`` after the previous one continues the session,
    as in the batch sessions.
    """
    routed = routing.with_route(page_views.where(F.col("visitor_id").isNotNull()))
    sessions = (routed.withWatermark("record_time", gap)
                .groupBy(F.session_window("record_time", gap).alias("session"), "visitor_id")
                .agg(F.count(F.lit(1)).alias("page_views"),
                     F.count(F.when(F.col("route") == "click", 1)).alias("clicks"),
                     F.max(F.coalesce(F.col("route") == "order_complete", F.lit(False)))
                     .alias("ordered"),
                     F.max("record_time").alias("session_end")))
    return sessions.select("visitor_id", F.col("session.start").alias("session_start"),
                           "session_end", "page_views", "clicks", "ordered")


def start_report(report: DataFrame, out_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write a final-result stream to a parquet file sink."""
    writer = (report.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return apply_trigger(writer, trigger).start()


def decoded_stream(messages: DataFrame) -> DataFrame:
    return accepted(decode_messages(messages))


def run_report(spark: SparkSession, report: DataFrame, out_dir: str,
               checkpoint_dir: str) -> DataFrame:
    """Run a report stream over all available input and read back what it wrote."""
    query = start_report(report, out_dir, checkpoint_dir)
    query.awaitTermination()
    return spark.read.schema(report.schema).parquet(out_dir)
