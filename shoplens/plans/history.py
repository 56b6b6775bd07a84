"""Queries over stored page-view history: extraction, replay and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import utc_day
from shoplens.operators import matrix, ranking, routing
from shoplens.plans import tables
from shoplens.plans.routes import ITEM_SQL, ROUTE_CASE_SQL
from shoplens.operators.visitors import visitor_profiles
from shoplens.sources import archive, history
from shoplens.sources.encode import encode_page_views, write_messages
from shoplens.session import scratch_path

ANCHOR = dt.date(2020, 9, 21)
DAYS_BACK = 1
SINCE = dt.datetime(2020, 9, 20)


def raw_log_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after the raw log's new page views were archived into it."""
    root = scratch_path(spark, "history-archive")
    source = tables.history_source(tables_dir)
    archive.archive_messages(spark, tables.raw_messages(spark, tables_dir), source,
                             f"{root}/added", f"{root}/rejected")
    return archive.archived_history(spark, source, f"{root}/added")


def visitor_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per visitor over stored history, raw log and click log."""
    stored = history.normalize_history_rows(tables.history_source(tables_dir).read(spark))
    sources = [stored.withColumn("seen_at", F.col("event_time"))]
    sources += [log(spark, tables_dir).withColumn("seen_at", F.col("record_time"))
                for log in (tables.page_views, tables.decoded_click_log)]
    first, *others = [views.select("visitor_id", "seen_at", "url") for views in sources]
    for views in others:
        first = first.unionByName(views)
    return visitor_profiles(first)


def extract_log_days(spark: SparkSession, tables_dir: str, anchor: dt.date = ANCHOR,
                     days_back: int = DAYS_BACK) -> DataFrame:
    """History rows of ``days_back + 1`` whole UTC days ending at ``anchor``."""
    return history.extract_log_days(spark, tables.history_source(tables_dir), anchor, days_back)


def extract_logs_since(spark: SparkSession, tables_dir: str,
                       since: dt.datetime = SINCE) -> DataFrame:
    """History rows strictly after ``since``."""
    return history.extract_logs_since(spark, tables.history_source(tables_dir), since)


def normalize_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history rows in the page-view schema."""
    return history.normalize_history_rows(
        tables.history_source(tables_dir).read(spark))


def history_replay_job(spark: SparkSession, tables_dir: str, anchor: dt.date = ANCHOR,
                       days_back: int = DAYS_BACK) -> DataFrame:
    """Chosen history days as raw-log messages with null keys, written to a log folder."""
    rows = extract_log_days(spark, tables_dir, anchor, days_back)
    return _written(encode_page_views(history.normalize_history_rows(rows)), "raw-log")


def _written(messages: DataFrame, name: str) -> DataFrame:
    """Append messages to a fresh log folder and return what it then holds."""
    spark = messages.sparkSession
    path = scratch_path(spark, name)
    write_messages(messages, "parquet", {}, path)
    return spark.read.schema(messages.schema).parquet(path)


def history_clicks(rows: DataFrame) -> DataFrame:
    """Valid product clicks of history rows, windowed on their page-view time."""
    views = history.normalize_history_rows(rows.where(F.col("url").isNotNull()))
    return routing.valid_clicks(routing.click_log(routing.route_pages(views)))


def history_click_backfill(spark: SparkSession, tables_dir: str, anchor: dt.date = ANCHOR,
                           days_back: int = DAYS_BACK) -> DataFrame:
    """Chosen history days as click-log messages keyed by URL, written to a log folder."""
    clicks = history_clicks(extract_log_days(spark, tables_dir, anchor, days_back))
    return _written(encode_page_views(clicks, key="url", with_click_fields=True), "click-log")


def _all_history_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.history_source(tables_dir).read(spark).where(F.col("time").isNotNull())
    return history_clicks(rows)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on each day, the share that comes back on each later day."""
    views = normalize_history_rows(spark, tables_dir).where(F.col("visitor_id").isNotNull())
    days = views.select("visitor_id", utc_day(F.col("event_time")).alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("visitor_id"))
    # One row per pair of days from here on.
    counts = (days.withColumn("cohort_day", first_day)
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    cohort_size = F.max(F.when(F.col("days_since") == 0, F.col("visitors"))).over(
        Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", cohort_size)
            .select("cohort_day", "days_since", "cohort_size", "visitors",
                    (F.col("visitors") / F.col("cohort_size")).alias("retention")))


def history_hourly_ranking(spark: SparkSession, tables_dir: str,
                           n: int = 100) -> DataFrame:
    """Hourly top ``n`` items over all stored history."""
    counts = ranking.item_counts(_all_history_clicks(spark, tables_dir), time_col="event_time")
    return ranking.top_items(counts, n)


def history_matrix_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-minute sliding visitor-by-item counts over all stored history."""
    return matrix.visitor_item_counts(_all_history_clicks(spark, tables_dir),
                                      time_col="event_time")


# Reference SQL (DuckDB dialect) for the history queries.
_HISTORY_COLUMNS_SQL = """piwik_id, timezone('UTC', "time") AS "time", visit_cnt, is_app,
       is_mobile, title, url, urlref, date_id"""
EXTRACT_LOG_DAYS_SQL = f"""
SELECT {_HISTORY_COLUMNS_SQL} FROM logdata
WHERE timezone('UTC', "time") >= TIMESTAMP '2020-09-20 00:00:00'
  AND timezone('UTC', "time") < TIMESTAMP '2020-09-22 00:00:00'"""
EXTRACT_LOGS_SINCE_SQL = f"""
SELECT {_HISTORY_COLUMNS_SQL} FROM logdata
WHERE timezone('UTC', "time") > TIMESTAMP '2020-09-20 00:00:00'"""
NORMALIZE_HISTORY_ROWS_SQL = """
SELECT piwik_id AS visitor_id, timezone('UTC', "time") AS event_time,
       coalesce(visit_cnt, 0) AS visit_count, is_app, is_mobile, title, url,
       urlref AS referrer_url, date_id AS log_date
FROM logdata"""
_HISTORY_CLICKS_CTE = f"""
WITH clicks AS (
    SELECT piwik_id AS visitor_id, timezone('UTC', "time") AS event_time, url,
           {ITEM_SQL} AS item_id
    FROM logdata
    WHERE url IS NOT NULL AND "time" IS NOT NULL AND ({ROUTE_CASE_SQL}) = 'click'
)"""
HISTORY_HOURLY_RANKING_SQL = _HISTORY_CLICKS_CTE + """, counts AS (
    SELECT date_trunc('hour', event_time) AS window_start,
           date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
           item_id, count(*) AS click_count
    FROM clicks WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, item_id)
            AS INTEGER) AS rank,
       item_id, click_count
FROM counts QUALIFY rank <= 100"""
HISTORY_MATRIX_BACKFILL_SQL = _HISTORY_CLICKS_CTE + """, starts AS (
    SELECT visitor_id, item_id,
           make_timestamp((epoch_us(event_time) // 60000000 - k) * 60000000) AS window_start
    FROM clicks, range(2) r(k)
    WHERE item_id IS NOT NULL AND visitor_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, visitor_id, item_id,
       count(*) AS click_count
FROM starts GROUP BY ALL"""
VISITOR_RETENTION_SQL = """
WITH days AS (
    SELECT DISTINCT piwik_id AS visitor_id, CAST(timezone('UTC', "time") AS DATE) AS day
    FROM logdata WHERE piwik_id IS NOT NULL
), cohorts AS (
    SELECT visitor_id, min(day) AS cohort_day FROM days GROUP BY visitor_id
), sizes AS (
    SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, cohort_size,
       count(*) AS visitors, count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (visitor_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size"""
