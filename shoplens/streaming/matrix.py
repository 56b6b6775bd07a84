"""Streaming click matrix: one document per sliding window, emitted once.

Cells are counted in Spark's state store with a watermark of one minute
of grace; in append mode a window's cells are emitted, all in the same
micro-batch, once the watermark passes the window end plus the grace, and
its state is dropped.  Each micro-batch then renders the closed windows as
documents with the batch operator, and writes them under the batch id, so
a re-run batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.messages import window_message_key
from shoplens.operators import matrix
from shoplens.operators.windows import flatten_window
from shoplens.sources.encode import publish_windows
from shoplens.sources.messages import accepted, decode_messages, rejected
from shoplens.streaming.common import WINDOW_DOCUMENT, apply_trigger

MATRIX_GRACE = "1 minute"


def final_visitor_item_counts(clicks: DataFrame, size: str = matrix.MATRIX_SIZE,
                              slide: str = matrix.MATRIX_SLIDE, grace: str = MATRIX_GRACE,
                              time_col: str = "record_time") -> DataFrame:
    """Cell counts emitted once per closed window (use output mode append)."""
    return (clicks.where(F.col("visitor_id").isNotNull())
            .withWatermark(time_col, grace)
            .groupBy(F.window(F.col(time_col), size, slide).alias("window"),
                     "visitor_id", "item_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def start_matrix_stream(spark: SparkSession, click_messages: DataFrame, out_dir: str,
                        checkpoint_dir: str, size: str = matrix.MATRIX_SIZE,
                        slide: str = matrix.MATRIX_SLIDE, grace: str = MATRIX_GRACE,
                        trigger: dict | None = None,
                        publish_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Start the matrix query; documents land in ``out_dir/matrix/batch=<id>``.

    When ``publish_options`` name a Kafka cluster and ``topic``, each batch's
    documents are also sent there, keyed by ``ALL`` and the window start.
    """
    decoded = decode_messages(click_messages, with_click_fields=True)
    clicks = accepted(decoded, with_click_fields=True).where(F.col("item_id").isNotNull())

    def emit(batch: DataFrame, batch_id: int) -> None:
        documents = (matrix.matrix_documents(flatten_window(batch))
                     .withColumn("message_key", window_message_key(F.col("window_start"))))
        path = f"{out_dir}/matrix/batch={batch_id}"
        documents.write.mode("overwrite").parquet(path)
        if publish_options:
            publish_windows(spark.read.schema(WINDOW_DOCUMENT).parquet(path), "kafka",
                            publish_options)

    cells = (final_visitor_item_counts(clicks, size, slide, grace).writeStream
             .outputMode("append").foreachBatch(emit)
             .option("checkpointLocation", f"{checkpoint_dir}/matrix"))
    quarantine = (rejected(decoded).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/rejected")
                  .option("path", f"{out_dir}/rejected"))
    return [apply_trigger(cells, trigger).start(), apply_trigger(quarantine, trigger).start()]


def read_matrix(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(WINDOW_DOCUMENT).parquet(f"{out_dir}/matrix")
            .select("window_start", "window_end", "document", "message_key"))
