"""Per-visitor sequences: sessions, search follow-up clicks and the search before a click.

A single visitor (a crawler) can hold a large share of all rows, so no
operator partitions by visitor alone: rows are grouped by (visitor, time
bucket), which holds a bounded stretch of time, and what crosses a bucket
boundary is settled on a much smaller table (segments, or copies of
follow-up rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _bucket(ts: Column, bucket_minutes: int) -> Column:
    return F.floor(F.unix_micros(ts) / (bucket_minutes * MICROS_PER_MINUTE))


def _segments(rows: DataFrame, gap_minutes: int, bucket_minutes: int, key: str,
              time_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows with their time bucket, and one segment per (key, bucket) with its session.

    A bucket is no longer than the gap, so no session can end inside one: a
    combinable aggregate per (key, bucket) is all that is needed of the rows.
    A window over each key's (small) segment table compares every segment with
    the end of the one before it and assigns it its session's start.
    Returns (rows with ``k`` and ``b``; segments with ``session_start``).
    """
    if bucket_minutes > gap_minutes:
        raise ValueError("bucket_minutes must not exceed gap_minutes")
    base = (rows.withColumn("k", F.col(key))
            .withColumn("b", _bucket(F.col(time_col), bucket_minutes)))
    segments = (base.groupBy("k", "b")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("is_click").cast("int")).alias("clicks"),
                     F.max(F.col("is_order").cast("int")).alias("order"),
                     F.min(time_col).alias("first_t"), F.max(time_col).alias("last_t")))
    by_key = Window.partitionBy("k").orderBy("b")
    before = F.lag("last_t").over(by_key)
    opens = before.isNull() | ((F.unix_micros("first_t") - F.unix_micros(before))
                               > gap_minutes * MICROS_PER_MINUTE)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = (segments.withColumn("opens", opens)
                .withColumn("session_start",
                            F.last(F.when(F.col("opens"), F.col("first_t")),
                                   ignorenulls=True).over(upto)))
    return base, segments


def sessionize(rows: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 5,
               key: str = "visitor_id", time_col: str = "record_time") -> DataFrame:
    """Split each key's rows into sessions separated by more than ``gap_minutes``.

    ``rows`` carries ``key``, ``time_col`` and the boolean columns
    ``is_click`` and ``is_order``.  A row starts a session when it is the
    key's first row or follows the previous row by more than the gap; a
    gap of exactly ``gap_minutes`` continues the session.  Segments (see
    ``_segments``) are summed per session.
    """
    _, segments = _segments(rows, gap_minutes, bucket_minutes, key, time_col)
    return (segments.groupBy("k", "session_start")
            .agg(F.max("last_t").alias("session_end"),
                 F.sum("n").cast("bigint").alias("page_views"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 (F.max("order") > 0).alias("ordered"))
            .select(F.col("k").alias(key), "session_start", "session_end", "page_views",
                    "clicks", "ordered"))


def label_sessions(rows: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 5,
                   key: str = "visitor_id", time_col: str = "record_time") -> DataFrame:
    """``rows`` with ``session_start`` (the start of the row's session) added.

    ``rows`` must carry ``is_click`` and ``is_order`` as for ``sessionize``.
    """
    base, segments = _segments(rows, gap_minutes, bucket_minutes, key, time_col)
    return (base.join(segments.select("k", "b", "session_start"), ["k", "b"])
            .select(*rows.columns, "session_start"))


def followed_within(events: DataFrame, window_minutes: int = 10,
                    key: str = "visitor_id", time_col: str = "record_time") -> DataFrame:
    """Mark each ``is_lead`` row that has a follow-up row of the same key.

    ``events`` holds lead rows (``is_lead`` true, e.g. searches) and
    follow-up rows (``is_lead`` false, e.g. clicks).  A lead at time t is
    followed when a follow-up row of the same key lies in (t, t + window].

    Time is cut into buckets of ``window_minutes``; a follow-up row is
    placed in its own bucket and copied into the bucket before, so every
    lead finds all candidates in its own (key, bucket) partition.  Read from
    the latest row backwards, the smallest follow-up time so far is the next
    follow-up, which takes one pass over the partition.
    """
    span = window_minutes * MICROS_PER_MINUTE
    t_us = F.unix_micros(F.col(time_col))
    b = F.floor(t_us / span)
    buckets = F.when(F.col("is_lead"), F.array(b)).otherwise(F.array(b, b - 1))
    placed = events.select("*", t_us.alias("t_us"), F.explode(buckets).alias("b"))
    later = Window.partitionBy(key, "b").orderBy(F.col("t_us").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    following = placed.withColumn(
        "next_us", F.min(F.when(~F.col("is_lead"), F.col("t_us"))).over(later))
    return (following.where(F.col("is_lead"))
            .withColumn("followed", F.coalesce(F.col("next_us") - F.col("t_us") <= span,
                                               F.lit(False)))
            .drop("next_us", "b", "t_us"))


def with_latest_lead(events: DataFrame, carried: str, order: Sequence[str],
                     window_minutes: int = 10, key: str = "visitor_id",
                     time_col: str = "record_time") -> DataFrame:
    """Give each follow-up row ``carried`` of the latest lead row before it.

    ``events`` holds lead rows (``is_lead`` true, e.g. searches) and
    follow-up rows, as for ``followed_within``.  The lead belongs to the same
    key and lies in [t - window, t) of the follow-up's time t; among leads at one time the
    greatest by the columns ``order`` is taken.  Follow-up rows without such a
    lead are left out, and so are the leads.

    Leads are placed in their own time bucket and the next one, so a busy key
    is split by time and every follow-up finds its lead in one pass over its
    own bucket.
    """
    span = window_minutes * MICROS_PER_MINUTE
    t_us = F.unix_micros(F.col(time_col))
    b = F.floor(t_us / span)
    buckets = F.when(F.col("is_lead"), F.array(b, b + 1)).otherwise(F.array(b))
    placed = events.select("*", t_us.alias("t_us"), F.explode(buckets).alias("b"))
    earlier = Window.partitionBy(key, "b").orderBy("t_us").rangeBetween(
        Window.unboundedPreceding, -1)
    lead = F.max(F.when(F.col("is_lead"), F.struct("t_us", *order, carried))).over(earlier)
    return (placed.withColumn("lead", lead)
            .where(~F.col("is_lead") & (F.col("t_us") - F.col("lead.t_us") <= span))
            .withColumn(carried, F.col(f"lead.{carried}"))
            .select(*events.columns))
