"""Fixed schemas of the page-view log.

Nothing is inferred: messages are read with ``MESSAGE``, their JSON payload
with ``PAGE_VIEW_JSON`` (every field as text, so that a quoted number or a
malformed time can be told apart from a missing one), and history rows
with ``HISTORY_ROW``.
"""

from pyspark.sql import types as T

# A message of the raw or click-log topic, as a message source delivers it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Marks the end of a message's text while it is parsed.
END_FIELD = "_end"

# JSON fields of a page view, in the order they are written.
PAGE_VIEW_FIELDS = ["piwikId", "time", "visitCount", "isApp", "isMobile",
                    "title", "url", "urlref", "dateId"]
# Extra JSON fields of a click-log message.
CLICK_FIELDS = ["itemId", "categoryId"]


def payload_schema(with_click_fields: bool) -> T.StructType:
    """Every payload field as text, the URL with its JSON type, and the end mark."""
    names = PAGE_VIEW_FIELDS + (CLICK_FIELDS if with_click_fields else []) + [END_FIELD]
    return T.StructType([T.StructField(n, T.VariantType() if n == "url" else T.StringType())
                         for n in names])


# A row of the stored page-view history table.
HISTORY_ROW = T.StructType([
    T.StructField("piwik_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("visit_cnt", T.IntegerType()),
    T.StructField("is_app", T.StringType()),
    T.StructField("is_mobile", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlref", T.StringType()),
    T.StructField("date_id", T.DateType()),
])

# Columns of a typed page view, shared by decoded messages and history.
PAGE_VIEW_COLUMNS = ["visitor_id", "event_time", "visit_count", "is_app", "is_mobile",
                     "title", "url", "referrer_url", "log_date"]

# Message position and times carried by rows decoded from a topic.
POSITION_COLUMNS = ["topic", "partition", "offset"]
DECODED_COLUMNS = POSITION_COLUMNS + PAGE_VIEW_COLUMNS + ["message_time", "record_time"]
CLICK_COLUMNS = DECODED_COLUMNS + ["item_id", "category_id"]
