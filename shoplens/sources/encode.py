"""Encoding page views as JSON messages, and writing message batches.

The JSON layout is the page-view message of the log topic: fields
``piwikId, time, visitCount, isApp, isMobile, title, url, urlref, dateId``
in that order, click messages adding ``itemId`` and ``categoryId``.
``time`` is written as ``yyyy-MM-dd HH:mm:ss`` in UTC and ``dateId`` as the
epoch milliseconds of the day's UTC midnight.  Null fields are written as
``null``, so every message has every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.messages import window_message_key
from shoplens.functions.timecols import date_to_epoch_millis, format_utc_seconds

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def _page_view_fields(with_click_fields: bool) -> list:
    fields = [
        F.col("visitor_id").alias("piwikId"),
        format_utc_seconds(F.col("event_time")).alias("time"),
        F.col("visit_count").alias("visitCount"),
        F.col("is_app").alias("isApp"),
        F.col("is_mobile").alias("isMobile"),
        F.col("title").alias("title"),
        F.col("url").alias("url"),
        F.col("referrer_url").alias("urlref"),
        date_to_epoch_millis(F.col("log_date")).alias("dateId"),
    ]
    if with_click_fields:
        fields += [F.col("item_id").alias("itemId"), F.col("category_id").alias("categoryId")]
    return fields


def page_view_json(with_click_fields: bool = False):
    """Column expression: a page view (or click) as compact JSON text."""
    return F.to_json(F.struct(*_page_view_fields(with_click_fields)), JSON_WRITE_OPTIONS)


def encode_page_views(page_views: DataFrame, key: str | None = None,
                      with_click_fields: bool = False) -> DataFrame:
    """Page views as ``(key, value)`` messages; ``key`` names a column to key by, else null."""
    key_col = (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key")
    return page_views.select(key_col, page_view_json(with_click_fields).alias("value"))


def write_messages(messages: DataFrame, sink_format: str, options: dict[str, str],
                   path: str | None = None, mode: str = "append") -> None:
    """Write a batch of ``(key, value)`` messages.

    ``kafka`` takes ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``; file formats write to ``path``.
    """
    writer = messages.write.format(sink_format).options(**options)
    if sink_format == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)


def backfill_raw(page_views: DataFrame, sink_format: str, options: dict[str, str],
                 path: str | None = None) -> None:
    """Bulk-load page views into the raw log as JSON messages with null keys, in one batch."""
    write_messages(encode_page_views(page_views), sink_format, options, path)


def publish_windows(documents: DataFrame, sink_format: str, options: dict[str, str],
                    path: str | None = None) -> None:
    """Publish window documents as ``(key, value)`` messages keyed by ``ALL`` and window start."""
    messages = documents.select(window_message_key(F.col("window_start")).alias("key"),
                                F.col("document").alias("value"))
    write_messages(messages, sink_format, options, path)
