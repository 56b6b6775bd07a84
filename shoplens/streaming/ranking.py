"""Live hourly ranking over the click log.

Running counts per (hour, item) live in Spark's state store with a
watermark of 23 hours past the window (late clicks within that are still
counted).  Each micro-batch emits the counts that changed (update mode);
``merge_ranking_batch`` folds them into the ranking documents of the touched
hours:

    candidates = previous top n of the hour  UNION  changed counts
    new top n  = top n of candidates, one entry per item at its highest count

This is exact because counts only grow: an item that did not change and
was outside the previous top n cannot enter it.  Counts in the batch are
running totals, not increments.

The document table keeps each batch's documents under the batch's id and
replaces none of them.  An hour's latest document is the valid one.  A batch
reads earlier ids only, so a crash at any point loses nothing: the retried
batch starts from the same documents and takes its own place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.messages import window_message_key
from shoplens.operators import ranking
from shoplens.operators.items import COMPACT_EVERY, current_batches
from shoplens.operators.windows import flatten_window
from shoplens.sources.messages import accepted, decode_messages, rejected
from shoplens.streaming.common import WINDOW_DOCUMENT, apply_trigger, read_if_present

RANKING_GRACE = "23 hours"


def running_item_counts(clicks: DataFrame, size: str = "1 hour", grace: str = RANKING_GRACE,
                        time_col: str = "record_time") -> DataFrame:
    """Updating click counts per tumbling window and item (use output mode update)."""
    return (clicks.withWatermark(time_col, grace)
            .groupBy(F.window(F.col(time_col), size).alias("window"), "item_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def _document_entries(documents: DataFrame) -> DataFrame:
    """Stored documents back to (window, item, count) rows."""
    parsed = F.from_json("document", "map<string,bigint>")
    return (documents.select("window_start", "window_end", F.explode(parsed))
            .select("window_start", "window_end", F.col("key").alias("item_id"),
                    F.col("value").alias("click_count")))


def _latest_documents(stored: DataFrame) -> DataFrame:
    """Each hour's document of the latest batch that changed it."""
    latest = F.max_by(F.struct("document", "message_key"), "last")
    return (current_batches(stored).groupBy("window_start", "window_end")
            .agg(latest.alias("latest")).select("window_start", "window_end", "latest.*"))


def merge_ranking_batch(spark: SparkSession, changed: DataFrame, table_path: str,
                        batch_id: int, n: int = 100) -> DataFrame:
    """Fold changed counts into the ranking table; return the touched hours' documents.

    Every ``COMPACT_EVERY`` batches the latest documents are also written as
    one range of batches, which readers then start from.
    """
    changed = changed.select("window_start", "window_end", "item_id", "click_count")
    stored = read_if_present(spark, table_path)
    candidates = changed
    if stored is not None:
        stored = stored.where(F.col("last") < batch_id)
        touched = changed.select("window_start").distinct()
        previous = _document_entries(_latest_documents(
            stored).join(touched, "window_start", "left_semi"))
        candidates = previous.unionByName(changed)
    best = (candidates.groupBy("window_start", "window_end", "item_id")
            .agg(F.max("click_count").alias("click_count")))
    documents = (ranking.ranking_documents(ranking.top_items(best, n))
                 .withColumn("message_key", window_message_key(F.col("window_start"))))
    path = f"{table_path}/first={batch_id}/last={batch_id}"
    documents.write.mode("overwrite").parquet(path)
    if batch_id and batch_id % COMPACT_EVERY == 0:
        rows = spark.read.parquet(table_path).where(
            (F.col("last") < batch_id) | ((F.col("last") == batch_id) & (F.col("first") > 0)))
        _latest_documents(rows).write.mode("overwrite").parquet(
            f"{table_path}/first=0/last={batch_id}")
    return spark.read.schema(WINDOW_DOCUMENT).parquet(path)


def start_live_ranking(spark: SparkSession, click_messages: DataFrame, out_dir: str,
                       checkpoint_dir: str, n: int = 100, trigger: dict | None = None,
                       publish_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Start the ranking query and the click-log quarantine.

    ``out_dir/ranking`` holds the documents by batch (see ``read_ranking``) and
    ``out_dir/rejected`` undecodable click-log messages.  Each batch
    publishes the documents it changed as ``(key, value)`` messages: to
    ``out_dir/published/batch=<id>``, or, when ``publish_options`` name a
    Kafka cluster and ``topic``, to that topic.
    """
    decoded = decode_messages(click_messages, with_click_fields=True)
    clicks = accepted(decoded, with_click_fields=True).where(F.col("item_id").isNotNull())
    table_path = f"{out_dir}/ranking"

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = flatten_window(batch).persist()  # read twice by the merge
        documents = merge_ranking_batch(spark, changed, table_path, batch_id, n)
        changed.unpersist()
        published = documents.select(F.col("message_key").alias("key"),
                                     F.col("document").alias("value"))
        if publish_options:
            published.write.format("kafka").options(**publish_options).save()
        else:
            published.write.mode("overwrite").parquet(f"{out_dir}/published/batch={batch_id}")

    counts = (running_item_counts(clicks).writeStream.outputMode("update")
              .foreachBatch(publish)
              .option("checkpointLocation", f"{checkpoint_dir}/ranking"))
    quarantine = (rejected(decoded).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/rejected")
                  .option("path", f"{out_dir}/rejected"))
    return [apply_trigger(counts, trigger).start(), apply_trigger(quarantine, trigger).start()]


def read_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking document of every hour as it stands now."""
    schema = f"{WINDOW_DOCUMENT}, first bigint, last bigint"
    return _latest_documents(spark.read.schema(schema).parquet(f"{out_dir}/ranking"))
