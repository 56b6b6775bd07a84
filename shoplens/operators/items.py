"""Item table: latest title, first and last click and click count per item.

The table is kept up to date by merging: every batch of clicks is reduced
to one row per item, and rows for the same item combine with an
associative rule (latest title by click order, earliest first click,
latest last click, summed clicks).  The stored table keeps the order key
of the click that gave the title, so merging two slices gives exactly the
result for their union.

The stored table keeps each batch's rows under the batch's id and combines
them when it is read, so merging a batch rewrites no stored row and merging
it twice counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 100
# A stored row; it sums up the batches ``first`` to ``last``.
ITEM_ROW = ("item_id string, title string, title_order struct<record_time timestamp, "
            "message_time timestamp, partition int, offset bigint>, first_seen timestamp, "
            "last_seen timestamp, clicks bigint, first bigint, last bigint")
REPORT_COLUMNS = ["item_id", "title", "first_seen", "last_seen", "clicks"]


def _click_order():
    """Which click is latest: record time, then message time, partition and offset."""
    return F.struct("record_time", "message_time", "partition", "offset")


def item_rows(clicks: DataFrame) -> DataFrame:
    """Clicks reduced to one mergeable row per item."""
    return (clicks.groupBy("item_id")
            .agg(F.max_by("title", _click_order()).alias("title"),
                 F.max(_click_order()).alias("title_order"),
                 F.min("record_time").alias("first_seen"),
                 F.max("record_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("clicks")))


def combine_item_rows(rows: DataFrame) -> DataFrame:
    """Combine several rows per item (from different slices) into one."""
    return (rows.groupBy("item_id")
            .agg(F.max_by("title", "title_order").alias("title"),
                 F.max("title_order").alias("title_order"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 F.sum("clicks").cast("bigint").alias("clicks")))


def item_table(clicks: DataFrame) -> DataFrame:
    """The item report over a set of clicks."""
    return item_rows(clicks).select(*REPORT_COLUMNS)


def merge_item_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two mergeable item tables."""
    cols = ["item_id", "title", "title_order", "first_seen", "last_seen", "clicks"]
    return combine_item_rows(left.select(*cols).unionByName(right.select(*cols)))


def add_item_batch(spark: SparkSession, table_path: str, clicks: DataFrame,
                   batch_id: int) -> None:
    """Merge one batch of clicks into the stored item table.

    Writes the batch's rows, one per item, and leaves stored rows alone.  The
    same batch written again takes its own place.  Every ``COMPACT_EVERY``
    batches, all rows so far are also combined into one range, which readers
    then start from.
    """
    item_rows(clicks).write.mode("overwrite").parquet(
        f"{table_path}/first={batch_id}/last={batch_id}")
    if batch_id and batch_id % COMPACT_EVERY == 0:
        combined = combine_item_rows(current_batches(
            _stored(spark, table_path).where(F.col("last") <= batch_id)
            .where((F.col("first") > 0) | (F.col("last") < batch_id))))
        combined.write.mode("overwrite").parquet(f"{table_path}/first=0/last={batch_id}")


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(ITEM_ROW).parquet(table_path)


def current_batches(rows: DataFrame) -> DataFrame:
    """Of rows that each sum up the batches ``first`` to ``last``, those that count now: the
    longest range of batches from the first on, and the batches after it."""
    longest = rows.where(F.col("first") == 0).agg(
        F.coalesce(F.max("last"), F.lit(-1)).alias("longest"))
    return (rows.join(F.broadcast(longest))  # one row
            .where((F.col("first") > F.col("longest"))
                   | ((F.col("first") == 0) & (F.col("last") == F.col("longest")))))


def read_item_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored item table, its batches combined."""
    return combine_item_rows(current_batches(_stored(spark, table_path))).select(*REPORT_COLUMNS)
