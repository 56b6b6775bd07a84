"""Reading and decoding page-view messages.

A message source delivers ``(key, value, topic, partition, offset,
timestamp, timestampType)`` rows, from Kafka, from files of such rows, or
from a batch table.  ``decode_messages`` parses the JSON payload once with
a fixed schema and classifies every message: accepted messages become
typed page views, the rest carry the first reason that applies:

* ``empty``      the value is null or has no bytes
* ``not_json``   the value is not a JSON object (truncated text, ``null``)
* ``bad_field``  ``time``, ``visitCount`` or ``dateId`` is present, not null
                 and not readable
* ``no_url``     the ``url`` field is absent, null or no string

Accepted and rejected rows together are exactly the input.  Unknown JSON
fields are ignored and no text is trimmed or normalised.  Any text after the
object's closing brace, a second object included, makes the message ``not_json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoplens import schemas
from shoplens.functions.timecols import (DATE_TEXT, INTEGER_TEXT, epoch_millis_to_date,
                                         parse_utc_seconds)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_BAD_FIELD = "bad_field"
REASON_NO_URL = "no_url"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A batch of messages stored as parquet with the message schema."""
    return spark.read.schema(schemas.MESSAGE).parquet(path)


def read_message_stream(spark: SparkSession, source_format: str, options: dict[str, str],
                        path: str | None = None) -> DataFrame:
    """Subscribe to a message log.

    ``source_format`` is ``kafka`` (options such as ``subscribe`` and
    ``kafka.bootstrap.servers``) or a file format holding message rows,
    such as ``parquet``.  File sources are read with the fixed message
    schema; incoming keys are never used.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if source_format != "kafka":
        reader = reader.schema(schemas.MESSAGE)
    stream = reader.load(path) if path else reader.load()
    return stream.select(*[F.col(f.name) for f in schemas.MESSAGE.fields])


def _integer_text(text: Column, type_name: str) -> Column:
    """Whole-number text as ``type_name``; null when not such a number or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def _date_from_field(text: Column) -> Column:
    """``dateId`` as epoch milliseconds or a ``yyyy-MM-dd`` string."""
    return (F.when(text.rlike(INTEGER_TEXT), epoch_millis_to_date(text.try_cast("bigint")))
            .when(text.rlike(DATE_TEXT), text.try_cast("date")))


def end_mark() -> Column:
    """What stands behind a message's value while it is parsed: a hash of that value.

    No message can hold its own hash, so text inside a message does not pass for the mark.
    """
    return F.xxhash64("value").cast("string")


def marked_json(mark: Column) -> Column:
    """The value as the first element of a JSON array, with the end mark as the second.

    Spark's parser stops after the first complete value.  Read this way, a
    message counts only if it is one value as a whole.
    """
    return F.concat(F.lit("["), F.col("value").cast("string"),
                    F.lit(f',{{"{schemas.END_FIELD}":"'), mark, F.lit('"}]'))


def decode_messages(messages: DataFrame, with_click_fields: bool = False,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Parse every message; keep all decoded columns plus ``reason`` (null when accepted).

    ``keep`` names further columns of ``messages`` to carry along.
    """
    elements = F.from_json(marked_json(end_mark()),
                           ArrayType(schemas.payload_schema(with_click_fields)), JSON_OPTIONS)
    # The elements are produced by a generator (a one-element explode) so that
    # filters on parsed fields stay above it: pushed below a projection,
    # every field reference would re-parse the JSON.
    parsed = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("message_time"),
        F.col("value"), *keep, F.explode(F.array(elements)).alias("elements"))
    payload = F.get("elements", F.lit(0))
    is_object = (payload.isNotNull() & (F.size("elements") == 2)
                 & (F.get("elements", F.lit(1))[schemas.END_FIELD] == end_mark()))

    def p(name: str) -> Column:
        return payload[name]

    # As a variant the URL keeps its JSON type: a number or an object is no URL.
    url = F.when(F.schema_of_variant(p("url")) == "STRING",
                 F.variant_get(p("url"), "$", "string"))
    plain = {"visitor_id": p("piwikId"), "is_app": p("isApp"), "is_mobile": p("isMobile"),
             "title": p("title"), "referrer_url": p("urlref")}
    if with_click_fields:
        plain |= {"item_id": p("itemId"), "category_id": p("categoryId")}
    converted = {"event_time": parse_utc_seconds(p("time")),
                 "visit_count": _integer_text(p("visitCount"), "int"),
                 "url": url, "log_date": _date_from_field(p("dateId"))}
    position = ["topic", "partition", "offset", "message_time", "value", *keep]
    typed = parsed.select(*position, "elements",
                          *[c.alias(name) for name, c in {**plain, **converted}.items()])
    bad_field = ((p("time").isNotNull() & F.col("event_time").isNull())
                 | (p("visitCount").isNotNull() & F.col("visit_count").isNull())
                 | (p("dateId").isNotNull() & F.col("log_date").isNull()))
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit(REASON_EMPTY))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit(REASON_NOT_JSON))
              .when(bad_field, F.lit(REASON_BAD_FIELD))
              .when(F.col("url").isNull(), F.lit(REASON_NO_URL)))
    # A second generator, for the same cause: filters on the reason, the URL or a
    # time use the converted values instead of converting them again.
    decoded = (typed.withColumn("reason", reason)
               .select(*position, *plain,
                       F.explode(F.array(F.struct(*converted, "reason"))).alias("converted"))
               .select(*position, *plain, "converted.*")
               .withColumn("visit_count", F.coalesce("visit_count", F.lit(0)))
               .withColumn("record_time", F.coalesce("event_time", "message_time")))
    columns = schemas.CLICK_COLUMNS if with_click_fields else schemas.DECODED_COLUMNS
    return decoded.select(*columns, *keep, "value", "reason")


def accepted(decoded: DataFrame, with_click_fields: bool = False) -> DataFrame:
    """Typed page views of the accepted messages."""
    cols = schemas.CLICK_COLUMNS if with_click_fields else schemas.DECODED_COLUMNS
    return decoded.where(F.col("reason").isNull()).select(*cols)


def rejected(decoded: DataFrame) -> DataFrame:
    """Messages that could not be decoded, with the value as text and the reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "message_time",
                    F.col("value").cast("string").alias("value"), "reason"))


def decode_page_views(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw page-view topic to ``(page views, rejects)``."""
    decoded = decode_messages(messages)
    return accepted(decoded), rejected(decoded)


def decode_clicks(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Click-log topic to ``(clicks with item and category as sent, rejects)``."""
    decoded = decode_messages(messages, with_click_fields=True)
    return accepted(decoded, with_click_fields=True), rejected(decoded)
