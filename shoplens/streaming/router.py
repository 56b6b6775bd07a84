"""Streaming router: raw page-view log to click, search, cart and order logs.

One query writes every published route as message rows (key = URL, value
= JSON record) to a parquet file sink partitioned by ``route``, so each
route has its own destination folder and the input is scanned once.  A
second query writes undecodable messages, with their reason, to a
separate quarantine folder.  File sinks commit each micro-batch once, so
a restart from the checkpoints neither loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shoplens import schemas
from shoplens.operators.routing import router_output
from shoplens.sources.encode import JSON_WRITE_OPTIONS, _page_view_fields
from shoplens.sources.messages import accepted, decode_messages, rejected
from shoplens.streaming.common import apply_trigger, as_messages

# Topic of each published route.
ROUTE_TOPICS = {"click": "ClickLog", "search": "SearchLog", "cart": "CartLog",
                "order_complete": "OrderCompleteLog"}


def routed_messages(page_views: DataFrame) -> DataFrame:
    """Published routes as message rows keyed by URL, with a ``route`` column.

    Click records carry ``itemId`` and ``categoryId``, search records
    ``searchQuery``; message position and time are those of the raw
    message, whose topic is kept as ``source_topic``.
    """
    routed = router_output(page_views).withColumn("source_topic", F.col("topic"))
    base = _page_view_fields(False)
    click = F.to_json(F.struct(*base, F.col("item_id").alias("itemId"),
                               F.col("category_id").alias("categoryId")), JSON_WRITE_OPTIONS)
    search = F.to_json(F.struct(*base, F.col("search_query").alias("searchQuery")),
                       JSON_WRITE_OPTIONS)
    plain = F.to_json(F.struct(*base), JSON_WRITE_OPTIONS)
    value = (F.when(F.col("route") == "click", click)
             .when(F.col("route") == "search", search).otherwise(plain))
    topic = F.element_at(F.create_map(*[F.lit(x) for kv in ROUTE_TOPICS.items() for x in kv]),
                         F.col("route"))
    return as_messages(routed, F.encode(F.col("key"), "UTF-8"), F.encode(value, "UTF-8"), topic)


def start_router(spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None, sink_format: str = "parquet",
                 sink_options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Start the routing and quarantine queries over a raw message stream.

    With a file format, routed logs go to ``out_dir/routes/route=<route>/``;
    with ``kafka`` (``sink_options`` holding ``kafka.bootstrap.servers``),
    each route goes to its own topic (ClickLog, SearchLog, CartLog,
    OrderCompleteLog).  Rejected messages always go to ``out_dir/rejected/``.
    """
    decoded = decode_messages(messages)
    routed = routed_messages(accepted(decoded))
    if sink_format == "kafka":
        routes = (routed.select("key", "value", "topic").writeStream.format("kafka")
                  .options(**(sink_options or {})))
    else:
        routes = (routed.writeStream.format(sink_format).partitionBy("route")
                  .options(**(sink_options or {})).option("path", f"{out_dir}/routes"))
    routes = routes.option("checkpointLocation", f"{checkpoint_dir}/routes")
    quarantine = (rejected(decoded).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/rejected")
                  .option("path", f"{out_dir}/rejected"))
    return [apply_trigger(routes, trigger).start(), apply_trigger(quarantine, trigger).start()]


def read_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the router has published, decoded from its messages.

    Page-view columns as in the raw log, then ``route``, ``key`` and the
    item, category and search term that the router extracted.
    """
    schema = StructType([*schemas.MESSAGE.fields, StructField("source_topic", StringType()),
                         StructField("route", StringType())])
    stored = spark.read.schema(schema).parquet(f"{out_dir}/routes")
    decoded = decode_messages(stored, True, keep=("key", "source_topic", "route"))
    search_query = F.when(F.col("route") == "search", F.get_json_object(
        F.col("value").cast("string"), "$.searchQuery"))
    return decoded.select(
        F.col("source_topic").alias("topic"), *schemas.DECODED_COLUMNS[1:], "route",
        F.col("key").cast("string").alias("key"), "item_id", "category_id",
        search_query.alias("search_query"))
