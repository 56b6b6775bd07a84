"""Queries of the hourly click ranking and per-item reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import hour_start, utc_day
from shoplens.operators import ranking
from shoplens.operators.items import read_item_report
from shoplens.operators.windows import assign_processing_time
from shoplens.plans import tables
from shoplens.plans.decoding import DECODED_CLICK_MESSAGES_CTE
from shoplens.plans.routes import ROUTED_PAGE_VIEWS_CTE
from shoplens.session import materialize, scratch_path
from shoplens.streaming.common import finish, table_stream
from shoplens.streaming.items import start_item_table
from shoplens.streaming.ranking import RANKING_GRACE, read_ranking, start_live_ranking

RANKING_DEPTH = 100


def hourly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid product clicks per item and hour of record time."""
    return ranking.item_counts(tables.good_clicks(spark, tables_dir))


def hourly_top_items(spark: SparkSession, tables_dir: str, n: int = RANKING_DEPTH) -> DataFrame:
    """The ``n`` most-clicked items of each hour with rank and count."""
    return ranking.top_items(hourly_item_counts(spark, tables_dir), n)


def ranking_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's top 100 as one JSON object in rank order."""
    return ranking.ranking_documents(hourly_top_items(spark, tables_dir))


def ranking_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking documents keyed by ``ALL`` and the window start."""
    return ranking.ranking_messages(ranking_documents(spark, tables_dir))


def click_ranking_job(spark: SparkSession, tables_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the click-log topic through the live ranking; return the ranking table.

    Where ``max_files_per_trigger`` cuts the topic into several batches, its
    files must be in the order of message time.
    """
    root = scratch_path(spark, "click-ranking")
    messages = table_stream(spark, tables_dir, "click_log_messages", max_files_per_trigger)
    finish(start_live_ranking(spark, messages, f"{root}/out", f"{root}/checkpoint",
                              RANKING_DEPTH))
    return read_ranking(spark, f"{root}/out")


def wallclock_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks per item and hour of processing time (the clock when counted)."""
    clicks = assign_processing_time(tables.good_clicks(spark, tables_dir))
    return ranking.item_counts(clicks)


def hourly_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks per category as extracted (null is a group) and hour."""
    return ranking.item_counts(tables.good_clicks(spark, tables_dir), key="category_id")


def daily_top_categories(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most-clicked non-null categories of each UTC day."""
    counts = (tables.good_clicks(spark, tables_dir)
              .where(F.col("category_id").isNotNull())
              .groupBy(utc_day(F.col("record_time")).alias("day"), "category_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    top = ranking.top_by_window(counts, n, key="category_id", partition_col="day")
    return top.select("day", F.col("rank").cast("int").alias("rank"), "category_id",
                      "click_count")


def ranking_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked item's rank against the previous hour's."""
    return ranking.rank_changes(hourly_top_items(spark, tables_dir))


def trending_items_hourly(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` items of each hour whose clicks rose most against the same hour a day earlier.

    Instead of joining the hourly counts with themselves (two scans of the
    log), each count row is emitted twice, as its own hour's count and as
    the previous-day count of the hour one day later, and the two are summed
    per (hour, item) in one more combinable aggregate.  The ranking keeps a
    partial per-hour limit before its exchange.  Items without clicks a day
    earlier rise from 0; rises of 0 or less are not listed.
    """
    counts = hourly_item_counts(spark, tables_dir)
    shifted = F.explode(F.array(
        F.struct(F.col("window_start").alias("hour"), F.col("click_count").alias("now"),
                 F.lit(0).cast("bigint").alias("before")),
        F.struct((F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("hour"),
                 F.lit(0).cast("bigint").alias("now"), F.col("click_count").alias("before"))))
    both = (counts.select("item_id", shifted.alias("c"))
            .groupBy(F.col("c.hour").alias("window_start"), "item_id")
            .agg(F.sum("c.now").alias("click_count"), F.sum("c.before").alias("previous_clicks"))
            .where(F.col("click_count") > F.col("previous_clicks")))
    order = Window.partitionBy("window_start").orderBy(
        (F.col("click_count") - F.col("previous_clicks")).desc(), F.col("click_count").desc(),
        F.col("item_id"))
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    F.col("rank").cast("int").alias("rank"), "item_id", "click_count",
                    "previous_clicks",
                    (F.col("click_count") - F.col("previous_clicks")).alias("rise")))


def ranking_late_corrections(spark: SparkSession, tables_dir: str,
                             n: int = RANKING_DEPTH) -> DataFrame:
    """Hours whose top ``n`` standing at the close of the hour differs from the final one.

    The live ranking republishes an hour's list as clicks arrive, so the list
    standing when the hour closes (clicks delivered before the window end) is
    corrected by clicks delivered later.  For every hour whose final list
    differs, the report gives its clicks, the late ones, those delivered after
    the live job's grace (which it drops), and how many items entered, left,
    moved rank or changed count between the two lists.

    One combinable count per (hour, item) carries both the final and the
    closing count.  It is written once with a reliable checkpoint, so the
    log is parsed once although both rankings and the per-hour totals read
    the aggregate.  The two lists hold at most ``n`` rows per hour, so the
    outer join between them stays small however heavily an hour is clicked.
    """
    clicks = (tables.good_clicks(spark, tables_dir)
              .withColumn("window_start", hour_start(F.col("record_time")))
              .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
    closing = F.col("message_time") < F.col("window_end")
    past_grace = F.col("message_time") >= F.col("window_end") + F.expr(f"INTERVAL {RANKING_GRACE}")
    counts = (clicks.groupBy("window_start", "window_end", "item_id")
              .agg(F.count(F.lit(1)).alias("click_count"),
                   F.count(F.when(closing, 1)).alias("closing_count"),
                   F.count(F.when(past_grace, 1)).alias("after_grace")))
    counts = materialize(counts)
    final_top = (ranking.top_by_window(counts, n)
                 .select("window_start", "item_id", "click_count", "rank"))
    closing_top = (ranking.top_by_window(counts.where(F.col("closing_count") > 0), n,
                                         count_col="closing_count")
                   .select("window_start", "item_id", "closing_count",
                           F.col("rank").alias("closing_rank")))
    both = final_top.join(closing_top, ["window_start", "item_id"], "full")
    diffs = both.groupBy("window_start").agg(
        F.count(F.when(F.col("closing_rank").isNull(), 1)).alias("items_entered"),
        F.count(F.when(F.col("rank").isNull(), 1)).alias("items_left"),
        F.count(F.when(F.col("rank") != F.col("closing_rank"), 1)).alias("items_moved"),
        F.count(F.when(F.col("click_count") != F.col("closing_count"), 1))
        .alias("items_recounted"))
    hours = counts.groupBy("window_start", "window_end").agg(
        F.sum("click_count").alias("clicks"),
        F.sum(F.col("click_count") - F.col("closing_count")).alias("late_clicks"),
        F.sum("after_grace").alias("late_after_grace"))
    changed = (F.col("items_entered") + F.col("items_left") + F.col("items_moved")
               + F.col("items_recounted")) > 0
    return (hours.join(diffs, "window_start").where(changed)
            .select("window_start", "window_end", "clicks", "late_clicks", "late_after_grace",
                    "items_entered", "items_left", "items_moved", "items_recounted"))


def item_first_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's most frequent category, its clicks there and its category count.

    Counting per (item, category) first keeps the per-item step small: an
    item has one row per category it was seen under.
    """
    per_pair = (tables.good_clicks(spark, tables_dir)
                .where(F.col("category_id").isNotNull())
                .groupBy("item_id", "category_id")
                .agg(F.count(F.lit(1)).alias("clicks")))
    by_clicks = Window.partitionBy("item_id").orderBy(F.col("clicks").desc(),
                                                      F.col("category_id"))
    return (per_pair
            .withColumn("categories", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
            .withColumn("pos", F.row_number().over(by_clicks))
            .where(F.col("pos") == 1)
            .select("item_id", "category_id", "clicks",
                    F.col("categories").cast("bigint").alias("categories")))


def latest_item_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item table: latest title, first and last click time and clicks per item.

    The table is built the way it is maintained: the raw log streams in and
    every micro-batch is merged into the stored table by item id.
    """
    root = scratch_path(spark, "item-table")
    finish([start_item_table(spark, table_stream(spark, tables_dir, "log_messages"),
                             f"{root}/items", f"{root}/checkpoint")])
    return read_item_report(spark, f"{root}/items")


# Reference SQL (DuckDB dialect) for the ranking queries.
_VALID_CLICKS_CTE = ROUTED_PAGE_VIEWS_CTE + """, valid AS (
    SELECT * FROM clicks WHERE item_id IS NOT NULL
), item_counts AS (
    SELECT date_trunc('hour', record_time) AS window_start,
           date_trunc('hour', record_time) + INTERVAL 1 HOUR AS window_end,
           item_id, count(*) AS click_count
    FROM valid GROUP BY ALL
), top_items AS (
    SELECT window_start, window_end,
           CAST(row_number() OVER (PARTITION BY window_start
                                   ORDER BY click_count DESC, item_id) AS INTEGER) AS rank,
           item_id, click_count
    FROM item_counts QUALIFY rank <= 100
)"""

TRENDING_ITEMS_HOURLY_SQL = _VALID_CLICKS_CTE + """, rises AS (
    SELECT c.window_start, c.window_end, c.item_id, c.click_count,
           coalesce(p.click_count, 0) AS previous_clicks,
           c.click_count - coalesce(p.click_count, 0) AS rise
    FROM item_counts c LEFT JOIN item_counts p
      ON p.window_start + INTERVAL 1 DAY = c.window_start AND p.item_id = c.item_id
)
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start
                               ORDER BY rise DESC, click_count DESC, item_id) AS INTEGER) AS rank,
       item_id, click_count, previous_clicks, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 20"""
RANKING_LATE_CORRECTIONS_SQL = _VALID_CLICKS_CTE + """, late_counts AS (
    SELECT window_start, item_id, count(*) AS click_count,
           count(*) FILTER (WHERE message_time < window_start + INTERVAL 1 HOUR) AS closing_count,
           count(*) FILTER (WHERE message_time >= window_start + INTERVAL 24 HOUR) AS after_grace
    FROM (SELECT *, date_trunc('hour', record_time) AS window_start FROM valid)
    GROUP BY ALL
), closing_top AS (
    SELECT window_start, item_id, closing_count,
           row_number() OVER (PARTITION BY window_start
                              ORDER BY closing_count DESC, item_id) AS closing_rank
    FROM late_counts WHERE closing_count > 0 QUALIFY closing_rank <= 100
), diffs AS (
    SELECT coalesce(f.window_start, c.window_start) AS window_start,
           count(*) FILTER (WHERE c.item_id IS NULL) AS items_entered,
           count(*) FILTER (WHERE f.item_id IS NULL) AS items_left,
           count(*) FILTER (WHERE f.rank <> c.closing_rank) AS items_moved,
           count(*) FILTER (WHERE f.click_count <> c.closing_count) AS items_recounted
    FROM top_items f FULL JOIN closing_top c
      ON f.window_start = c.window_start AND f.item_id = c.item_id
    GROUP BY 1
), hours AS (
    SELECT window_start, sum(click_count) AS clicks,
           sum(click_count - closing_count) AS late_clicks, sum(after_grace) AS late_after_grace
    FROM late_counts GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, clicks, late_clicks,
       late_after_grace, items_entered, items_left, items_moved, items_recounted
FROM hours JOIN diffs USING (window_start)
WHERE items_entered + items_left + items_moved + items_recounted > 0"""
HOURLY_ITEM_COUNTS_SQL = _VALID_CLICKS_CTE + "\nSELECT * FROM item_counts"
HOURLY_TOP_ITEMS_SQL = _VALID_CLICKS_CTE + "\nSELECT * FROM top_items"
RANKING_DOCUMENTS_SQL = _VALID_CLICKS_CTE + """
SELECT window_start, window_end,
       '{' || string_agg(to_json(item_id) || ':' || click_count, ',' ORDER BY rank) || '}'
           AS document
FROM top_items GROUP BY ALL"""
HOURLY_CATEGORY_COUNTS_SQL = _VALID_CLICKS_CTE + """
SELECT date_trunc('hour', record_time) AS window_start,
       date_trunc('hour', record_time) + INTERVAL 1 HOUR AS window_end,
       category_id, count(*) AS click_count
FROM valid GROUP BY ALL"""
DAILY_TOP_CATEGORIES_SQL = _VALID_CLICKS_CTE + """, per_day AS (
    SELECT CAST(record_time AS DATE) AS day, category_id, count(*) AS click_count
    FROM valid WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, category_id)
                 AS INTEGER) AS rank,
       category_id, click_count
FROM per_day QUALIFY rank <= 10"""
RANKING_RANK_CHANGES_SQL = _VALID_CLICKS_CTE + """
SELECT cur.window_start, cur.item_id, cur.rank, prev.rank AS previous_rank,
       CAST(prev.rank - cur.rank AS INTEGER) AS change
FROM top_items cur LEFT JOIN top_items prev
  ON prev.window_start = cur.window_start - INTERVAL 1 HOUR AND prev.item_id = cur.item_id"""
ITEM_FIRST_CATEGORY_SQL = _VALID_CLICKS_CTE + """, per_pair AS (
    SELECT item_id, category_id, count(*) AS clicks
    FROM valid WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, category_id, clicks,
       count(*) OVER (PARTITION BY item_id) AS categories
FROM per_pair
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY clicks DESC, category_id) = 1"""
LATEST_ITEM_TITLES_SQL = _VALID_CLICKS_CTE + """
SELECT item_id,
       arg_max(title, (record_time, message_time, "partition", "offset")) AS title,
       min(record_time) AS first_seen, max(record_time) AS last_seen, count(*) AS clicks
FROM valid GROUP BY item_id"""

# Message key: 'ALL' then the window start in epoch milliseconds, 8 bytes big-endian.
WINDOW_KEY_SQL = "'ALL'::BLOB || unhex(lpad(printf('%X', epoch_ms(window_start)), 16, '0'))"
_DOCUMENTS_SQL = """
SELECT window_start, window_end,
       '{' || string_agg(to_json(item_id) || ':' || click_count, ',' ORDER BY rank) || '}'
           AS document
FROM top_items GROUP BY ALL"""
RANKING_MESSAGES_SQL = _VALID_CLICKS_CTE + f""", documents AS ({_DOCUMENTS_SQL}
)
SELECT {WINDOW_KEY_SQL} AS key, document AS value FROM documents"""
CLICK_RANKING_JOB_SQL = DECODED_CLICK_MESSAGES_CTE + f""", item_counts AS (
    SELECT date_trunc('hour', record_time) AS window_start,
           date_trunc('hour', record_time) + INTERVAL 1 HOUR AS window_end,
           item_id, count(*) AS click_count
    FROM decoded WHERE item_id IS NOT NULL GROUP BY ALL
), top_items AS (
    SELECT window_start, window_end,
           row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, item_id)
               AS rank,
           item_id, click_count
    FROM item_counts QUALIFY rank <= 100
), documents AS ({_DOCUMENTS_SQL}
)
SELECT window_start, window_end, document, {WINDOW_KEY_SQL} AS message_key FROM documents"""
