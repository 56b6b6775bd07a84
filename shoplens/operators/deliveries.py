"""Redelivered copies of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of every distinct non-null value.

    First means earliest timestamp, then lower partition, then lower
    offset.  The choice is a ``min`` over a struct led by those fields, an
    aggregate that Spark combines map-side, so a value delivered many
    times is reduced before the shuffle.  Messages with a null value are
    never copies: they are grouped on their (unique) position instead, so
    the table is read once.
    """
    cols = messages.columns
    others = [c for c in cols if c not in ("timestamp", "partition", "offset")]
    position = F.concat_ws("/", "topic", "partition", "offset")
    group_key = F.coalesce(F.concat(F.lit(b"v"), F.col("value")),
                           F.concat(F.lit(b"p"), F.encode(position, "UTF-8")))
    return (messages.groupBy(group_key.alias("copy_key"))
            .agg(F.min(F.struct("timestamp", "partition", "offset", *others)).alias("m"))
            .select(*[F.col(f"m.{c}").alias(c) for c in cols]))


def not_yet_delivered(messages: DataFrame, kept: DataFrame, memory_minutes: int) -> DataFrame:
    """``messages`` without those whose value was kept within the minutes before their own time."""
    before = kept.where(F.col("value").isNotNull()).select(
        F.col("value").alias("_value"), F.col("timestamp").alias("_kept_at"))
    memory = F.make_dt_interval(mins=F.lit(memory_minutes))
    return messages.join(before, (F.col("value") == F.col("_value"))
                         & (F.col("_kept_at") <= F.col("timestamp"))
                         & (F.col("_kept_at") >= F.col("timestamp") - memory), "left_anti")
