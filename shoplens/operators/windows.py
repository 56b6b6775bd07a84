"""Time windows over event or record time.

Windows are aligned to the Unix epoch and half-open, ``[start, end)``.
Tumbling windows are a plain projection; sliding windows expand every row
into ``size / slide`` windows before aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_column(time_col: str, size: str, slide: str | None = None) -> Column:
    if slide is None or slide == size:
        return F.window(F.col(time_col), size)
    return F.window(F.col(time_col), size, slide)


def flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace a window struct with ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != name]
    return df.select(F.col(f"{name}.start").alias("window_start"),
                     F.col(f"{name}.end").alias("window_end"), *rest)


def assign_event_time(rows: DataFrame, message_time: str = "message_time") -> DataFrame:
    """Add ``record_time``: the page-view time, or the message time when that is missing.

    Backfills and replays window on this, so re-running them gives the
    same windows.
    """
    return rows.withColumn("record_time", F.coalesce(F.col("event_time"), F.col(message_time)))


def assign_processing_time(rows: DataFrame) -> DataFrame:
    """Add ``record_time`` as the clock time when the row is processed."""
    return rows.withColumn("record_time", F.current_timestamp())
