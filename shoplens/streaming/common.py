"""Stream sources and sink helpers shared by the streaming jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from shoplens import schemas
from shoplens.sources.messages import read_message_stream


# A published window document as it is stored.
WINDOW_DOCUMENT = ("window_start timestamp, window_end timestamp, document string, "
                   "message_key binary")


def table_stream(spark: SparkSession, tables_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files of one table in a tables folder.

    A table is either a folder of parquet files, streamed as it is, or a
    single parquet file, streamed from the tables folder with a file-name
    filter (a file stream needs a folder).
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.getFileStatus(target).isDirectory():
        options["pathGlobFilter"] = f"{table}.parquet"
        return read_message_stream(spark, "parquet", options, tables_dir)
    return read_message_stream(spark, "parquet", options, path)


def folder_stream(spark: SparkSession, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message rows written as parquet files under ``folder``."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return read_message_stream(spark, "parquet", options, folder)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if it is missing: a file stream needs its folder to exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def routed_log_stream(spark: SparkSession, routes_dir: str, topic: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one topic of the router's output folder, which may still be empty.

    The folder is read as a whole, because its commit log lies at the top:
    files that a failed write left in a route's own folder are not read.
    """
    # The folder's partition column comes last, as Spark adds it once there are files.
    schema = StructType([*schemas.MESSAGE.fields, StructField("route", StringType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(make_folder(spark, routes_dir)).where(F.col("topic") == topic)
            .select(*schemas.MESSAGE.names))


def read_if_present(spark: SparkSession, path: str,
                    schema: StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def apply_trigger(writer, trigger: dict | None):
    """``trigger`` as for ``DataStreamWriter.trigger``; default: all available data."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed its available input."""
    for query in queries:
        query.awaitTermination()


# Far past any real message.
CLOSING_TIME = dt.datetime(2999, 12, 31)
EMPTY_SEARCH = "/m/search.html?s="


def send_closing_message(spark: SparkSession, inbox: str, url: str = EMPTY_SEARCH) -> None:
    """Add a valid message of either topic, far in the future, to a folder being streamed.

    It is a page view of ``url`` and, on the click log, a click on an empty item.
    """
    value = json.dumps({"piwikId": "", "time": str(CLOSING_TIME), "itemId": "", "url": url})
    rows = [(None, value.encode(), "closing", 0, 0, CLOSING_TIME, 0)]
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(inbox)


def run_and_close(spark: SparkSession, messages: DataFrame, root: str,
                  start: Callable[[DataFrame], list[StreamingQuery]],
                  closing_url: str = EMPTY_SEARCH) -> None:
    """Run final-result streams over a log that has ended, its last windows included.

    A window is emitted once a later message moves the watermark past it, so
    the last windows of a finite log would stay open.  After the input is
    drained, ``start`` runs again from the same checkpoints with one message
    far in the future, a view of ``closing_url``, which must be a page that the streams use.
    That message's own window stays open and is never emitted.
    """
    inbox = make_folder(spark, f"{root}/closing")
    messages = messages.unionByName(folder_stream(spark, inbox))
    finish(start(messages))
    send_closing_message(spark, inbox, closing_url)
    finish(start(messages))


def as_messages(df: DataFrame, key, value, topic, timestamp="message_time") -> DataFrame:
    """Rows shaped as messages of a topic, plus their ``route`` and ``source_topic`` if present."""
    return df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value"),
        topic.alias("topic"), F.col("partition"), F.col("offset"),
        F.col(timestamp).alias("timestamp"), F.lit(0).alias("timestampType"),
        *[c for c in df.columns if c in ("source_topic", "route")])
