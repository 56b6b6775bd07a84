"""Drop redelivered messages while a log streams in.

Every micro-batch is reduced to the first delivery of each value, values kept
within the last hour before a message's own time are dropped, and the rest is
written under the batch's id.  A batch only looks at earlier ids, so a retried
batch writes the same rows again.  No message is dropped for being late.

Kept messages are partitioned by hour, and a batch reads the hours that its own
messages can repeat, so its cost does not grow with the age of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shoplens import schemas
from shoplens.operators.deliveries import first_deliveries, not_yet_delivered
from shoplens.streaming.common import apply_trigger, read_if_present


# A kept message with its batch and the hour of its time.
KEPT = StructType([*schemas.MESSAGE.fields, StructField("batch", LongType()),
                   StructField("hour", LongType())])


def keep_first_deliveries(batch: DataFrame, batch_id: int, out_dir: str,
                          memory_minutes: int = 60) -> None:
    """Write the messages of one batch that are no copies of kept ones."""
    fresh = first_deliveries(batch)
    kept = read_if_present(batch.sparkSession, out_dir, KEPT)
    if kept is not None:
        first, last = batch.agg(F.min(F.unix_seconds("timestamp")),
                                F.max(F.unix_seconds("timestamp"))).first()
        if first is not None:
            hours = F.col("hour").between((first - memory_minutes * 60) // 3600, last // 3600)
            kept = kept.where((F.col("batch") < batch_id) & hours)
            fresh = not_yet_delivered(fresh, kept, memory_minutes)
    (fresh.withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))
     .write.mode("overwrite").partitionBy("hour").parquet(f"{out_dir}/batch={batch_id}"))


def start_deduplication(messages: DataFrame, out_dir: str, checkpoint_dir: str,
                        memory_minutes: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Start de-duplicating a message stream into ``out_dir``."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: keep_first_deliveries(batch, batch_id, out_dir, memory_minutes))
    return apply_trigger(writer, trigger).start()


def read_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages kept so far.

    Where an earlier copy arrived in a later batch, it takes the place of the
    one kept before.
    """
    kept = read_if_present(spark, out_dir)
    if kept is None:
        return spark.createDataFrame([], schemas.MESSAGE)
    return first_deliveries(kept.select(*[f.name for f in schemas.MESSAGE.fields]))
