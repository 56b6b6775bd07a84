"""Archiving the raw log into the stored page-view history.

The history so far stays as it is.  Page views that it lacks are added to an
archive folder beside it, partitioned by UTC day, and both together are the
history afterwards.  A page view is lacking when no stored row equals it in
every column, null being equal to null, so archiving the same messages again,
or again after a crash half-way, adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.timecols import utc_day
from shoplens.operators.deliveries import first_deliveries
from shoplens.session import remove_scratch, write_scratch
from shoplens.sources.history import HISTORY_COLUMNS, HistorySource
from shoplens.sources.messages import accepted, decode_messages, rejected
from shoplens.streaming.common import read_if_present


def as_history_rows(page_views: DataFrame) -> DataFrame:
    """Accepted page views as rows of the history table, times cut to whole seconds."""
    return page_views.select(
        F.col("visitor_id").alias("piwik_id"),
        F.date_trunc("second", "record_time").alias("time"),
        F.col("visit_count").alias("visit_cnt"), "is_app", "is_mobile", "title", "url",
        F.col("referrer_url").alias("urlref"), F.col("log_date").alias("date_id"))


def archived_history(spark: SparkSession, source: HistorySource, archive_dir: str) -> DataFrame:
    """The whole history: the source's rows and those archived since."""
    stored = source.read(spark).select(*HISTORY_COLUMNS)
    added = read_if_present(spark, archive_dir)
    return stored if added is None else stored.unionByName(added.select(*HISTORY_COLUMNS))


def _stored_on(spark: SparkSession, source: HistorySource, archive_dir: str,
               days: list[dt.date]) -> DataFrame:
    """Stored rows of the given UTC days; other days are not read."""
    starts = [dt.datetime.combine(day, dt.time()) for day in days]
    stored = source.read_days(spark, [(s, s + dt.timedelta(days=1)) for s in starts])
    stored = stored.select(*HISTORY_COLUMNS)
    added = read_if_present(spark, archive_dir)
    if added is None:
        return stored
    return stored.unionByName(added.where(F.col("day").isin(days)).select(*HISTORY_COLUMNS))


def archive_messages(spark: SparkSession, messages: DataFrame, source: HistorySource,
                     archive_dir: str, rejected_dir: str) -> None:
    """Add the page views of raw ``messages`` that the history lacks.

    Redelivered copies are dropped first.  Messages that cannot be decoded are
    added to ``rejected_dir`` with their reason, each position once.
    """
    decoded = decode_messages(first_deliveries(messages))
    # Only a rejected message is still needed as it was sent.
    decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded, scratch = write_scratch(decoded, "archive")

    rejects = rejected(decoded)
    known = read_if_present(spark, rejected_dir)
    if known is not None:
        rejects = rejects.join(known, schemas.POSITION_COLUMNS, "left_anti")
    rejects.write.mode("append").parquet(rejected_dir)

    views = as_history_rows(accepted(decoded))
    # At most one value for each day of the calendar.
    days = [r["day"] for r in views.select(utc_day(F.col("time")).alias("day")).distinct()
            .collect()]
    if days:
        lacking = views.subtract(_stored_on(spark, source, archive_dir, sorted(days)))
        (lacking.withColumn("day", utc_day(F.col("time")))
         .write.mode("append").partitionBy("day").parquet(archive_dir))
    remove_scratch(spark, scratch)
