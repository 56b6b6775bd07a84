"""Queries of the sliding-window visitor-by-item click matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import matrix
from shoplens.plans import tables
from shoplens.plans.decoding import DECODED_CLICK_MESSAGES_CTE
from shoplens.plans.ranking import WINDOW_KEY_SQL
from shoplens.plans.routes import ROUTED_PAGE_VIEWS_CTE
from shoplens.session import scratch_path
from shoplens.streaming.common import run_and_close, table_stream
from shoplens.streaming.matrix import read_matrix, start_matrix_stream

ALT_SIZE = "3 hours"
ALT_SLIDE = "15 minutes"


def visitor_item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per visitor and item in 2-minute windows sliding by 1 minute."""
    return matrix.visitor_item_counts(tables.good_clicks(spark, tables_dir))


def visitor_item_counts_3h(spark: SparkSession, tables_dir: str,
                           keep_stretch: bool = False) -> DataFrame:
    """Clicks per visitor and item in 3-hour windows sliding by 15 minutes."""
    return matrix.visitor_item_counts(tables.good_clicks(spark, tables_dir), ALT_SIZE, ALT_SLIDE,
                                      keep_stretch=keep_stretch)


def visitor_item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse item vector per 2-minute window and visitor."""
    return matrix.visitor_vectors(visitor_item_window_counts(spark, tables_dir))


def matrix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 2-minute window's matrix as one JSON document."""
    return matrix.matrix_documents(visitor_item_window_counts(spark, tables_dir))


def matrix_documents_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 3-hour window's matrix as one JSON document."""
    return matrix.matrix_documents(visitor_item_counts_3h(spark, tables_dir, keep_stretch=True))


def category_matrix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 2-minute window's visitor-by-category matrix as one JSON document.

    Coarser and smaller than the item matrix, for dashboards.
    """
    clicks = (tables.good_clicks(spark, tables_dir).where(F.col("category_id").isNotNull())
              .withColumn("item_id", F.col("category_id")))
    return matrix.matrix_documents(matrix.visitor_item_counts(clicks))


def matrix_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-minute matrix documents keyed by ``ALL`` and the window start."""
    return matrix.matrix_messages(matrix_documents(spark, tables_dir))


def click_matrix_job(spark: SparkSession, tables_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the click-log topic through the matrix job; return the documents it emitted.

    Where ``max_files_per_trigger`` cuts the topic into several batches, its
    files must be in the order of message time.
    """
    root = scratch_path(spark, "click-matrix")
    messages = table_stream(spark, tables_dir, "click_log_messages", max_files_per_trigger)
    run_and_close(spark, messages, root, lambda log: start_matrix_stream(
        spark, log, f"{root}/out", f"{root}/checkpoint"))
    return read_matrix(spark, f"{root}/out")


def visitor_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log clicks per visitor and item with first and last click."""
    return (tables.good_clicks(spark, tables_dir)
            .where(F.col("visitor_id").isNotNull())
            .groupBy("visitor_id", "item_id")
            .agg(F.count(F.lit(1)).alias("click_count"),
                 F.min("record_time").alias("first_click"),
                 F.max("record_time").alias("last_click")))


# Reference SQL (DuckDB dialect) for the matrix queries.
def _sliding_cells_sql(size_minutes: int, slide_minutes: int,
                       prefix: str = ROUTED_PAGE_VIEWS_CTE, source: str = "clicks") -> str:
    copies = size_minutes // slide_minutes
    slide_us = slide_minutes * 60_000_000
    return prefix + f""", starts AS (
    SELECT visitor_id, item_id,
           make_timestamp((epoch_us(record_time) // {slide_us} - k) * {slide_us}) AS window_start
    FROM {source}, range({copies}) r(k)
    WHERE item_id IS NOT NULL AND visitor_id IS NOT NULL
), cells AS (
    SELECT window_start, window_start + INTERVAL {size_minutes} MINUTE AS window_end,
           visitor_id, item_id, count(*) AS click_count
    FROM starts GROUP BY ALL
)"""


_MATRIX_DOCUMENTS_TAIL = """, vectors AS (
    SELECT window_start, window_end, visitor_id,
           '{' || string_agg(to_json(item_id) || ':' || click_count, ',' ORDER BY item_id)
               || '}' AS items_json
    FROM cells GROUP BY ALL
), documents AS (
    SELECT window_start, window_end,
           '{' || string_agg(to_json(visitor_id) || ':' || items_json, ',' ORDER BY visitor_id)
               || '}' AS document
    FROM vectors GROUP BY ALL
)"""
_CELLS_2M_CTE = _sliding_cells_sql(2, 1)
VISITOR_ITEM_WINDOW_COUNTS_SQL = _CELLS_2M_CTE + "\nSELECT * FROM cells"
VISITOR_ITEM_COUNTS_3H_SQL = _sliding_cells_sql(180, 15) + "\nSELECT * FROM cells"
MATRIX_DOCUMENTS_SQL = _CELLS_2M_CTE + _MATRIX_DOCUMENTS_TAIL + "\nSELECT * FROM documents"
CATEGORY_MATRIX_DOCUMENTS_SQL = (_sliding_cells_sql(2, 1, ROUTED_PAGE_VIEWS_CTE + """, by_category AS (
    SELECT visitor_id, category_id AS item_id, record_time FROM clicks WHERE item_id IS NOT NULL
)""", "by_category") + _MATRIX_DOCUMENTS_TAIL + "\nSELECT * FROM documents")
MATRIX_DOCUMENTS_3H_SQL = (_sliding_cells_sql(180, 15) + _MATRIX_DOCUMENTS_TAIL
                           + "\nSELECT * FROM documents")
MATRIX_MESSAGES_SQL = _CELLS_2M_CTE + _MATRIX_DOCUMENTS_TAIL + f"""
SELECT {WINDOW_KEY_SQL} AS key, document AS value FROM documents"""
CLICK_MATRIX_JOB_SQL = (_sliding_cells_sql(2, 1, DECODED_CLICK_MESSAGES_CTE, "decoded")
                        + _MATRIX_DOCUMENTS_TAIL + f"""
SELECT window_start, window_end, document, {WINDOW_KEY_SQL} AS message_key FROM documents""")
VISITOR_ITEM_TOTALS_SQL = ROUTED_PAGE_VIEWS_CTE + """
SELECT visitor_id, item_id, count(*) AS click_count, min(record_time) AS first_click,
       max(record_time) AS last_click
FROM clicks WHERE item_id IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL"""
VISITOR_ITEM_VECTORS_SQL = _CELLS_2M_CTE + """
SELECT window_start, window_end, visitor_id,
       MAP(list(item_id ORDER BY item_id), list(click_count ORDER BY item_id)) AS items
FROM cells GROUP BY ALL"""
