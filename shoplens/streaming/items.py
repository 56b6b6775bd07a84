"""Item table kept up to date by merging each micro-batch of clicks.

Every micro-batch of the raw log is decoded, routed and reduced to one
row per clicked item; the rows are added to the stored item table under the
batch's id, so a re-run batch leaves the table as a single run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.items import add_item_batch
from shoplens.operators.routing import click_log, route_pages, valid_clicks
from shoplens.sources.messages import accepted, decode_messages
from shoplens.streaming.common import apply_trigger


def start_item_table(spark: SparkSession, messages: DataFrame, table_path: str,
                     checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start merging the valid clicks of a raw message stream into the item table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        add_item_batch(spark, table_path, valid_clicks(click_log(route_pages(batch))), batch_id)

    writer = (accepted(decode_messages(messages)).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    return apply_trigger(writer, trigger).start()
