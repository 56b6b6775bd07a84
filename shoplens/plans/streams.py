"""Streaming queries run over a tables folder.

Each query streams the raw log of a tables folder with an
all-available-data trigger into a fresh folder below the session's
checkpoint root, then returns what the job wrote.  The log has ended, so the
windows and sessions still open after its last message are closed too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import scratch_path
from shoplens.streaming import reports
from shoplens.streaming.common import EMPTY_SEARCH, run_and_close, table_stream
from shoplens.streaming.deliveries import read_deliveries, start_deduplication
from shoplens.streaming.pipeline import PipelineLayout, run_pipeline_to_end
from shoplens.streaming.ranking import read_ranking
from shoplens.streaming.reminders import cart_reminders


def _run(spark: SparkSession, tables_dir: str, name: str,
         report: Callable[[DataFrame], DataFrame], closing_url: str = EMPTY_SEARCH) -> DataFrame:
    root = scratch_path(spark, name)
    out = f"{root}/out"
    messages = table_stream(spark, tables_dir, "log_messages")
    run_and_close(spark, messages, root, lambda log: [reports.start_report(
        report(reports.decoded_stream(log)), out, f"{root}/checkpoint")], closing_url)
    return spark.read.schema(report(reports.decoded_stream(messages)).schema).parquet(out)


def streaming_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per 10-minute window and route, each window written once closed."""
    return _run(spark, tables_dir, "route-counts", reports.route_window_counts)


def streaming_search_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw search terms per hour, each hour written once closed."""
    return _run(spark, tables_dir, "search-terms", reports.search_term_window_counts)


def streaming_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log without redelivered copies, remembering values for one hour."""
    root = scratch_path(spark, "dedup")
    messages = table_stream(spark, tables_dir, "log_messages", max_files_per_trigger=16)
    start_deduplication(messages, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_deliveries(spark, f"{root}/out")


def streaming_visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor sessions closed by 30 minutes of inactivity, written when they close."""
    return _run(spark, tables_dir, "sessions", reports.visitor_session_windows)


def cart_reminder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reminder for each basket that its visitor leaves for an hour without an order."""
    return _run(spark, tables_dir, "cart-reminders", cart_reminders, "/m/basket.html")


def run_all_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run router, ranking and matrix over the raw log; return the ranking table."""
    root = scratch_path(spark, "pipeline")
    layout = PipelineLayout(f"{root}/out", f"{root}/checkpoint")
    run_pipeline_to_end(spark, table_stream(spark, tables_dir, "log_messages"), layout)
    return read_ranking(spark, layout.ranking_out).orderBy(F.col("window_start"))
