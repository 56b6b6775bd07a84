"""Sources and sinks: message logs, stored history and message encoding."""

from shoplens.sources.messages import (accepted, decode_clicks, decode_messages,
                                       decode_page_views, read_message_stream, read_messages,
                                       rejected)
from shoplens.sources.history import (HistorySource, day_bounds, extract_log_days,
                                      extract_logs_since, normalize_history_rows)
from shoplens.sources.encode import encode_page_views, page_view_json, write_messages

__all__ = [
    "accepted", "decode_clicks", "decode_messages", "decode_page_views",
    "read_message_stream", "read_messages", "rejected",
    "HistorySource", "day_bounds", "extract_log_days", "extract_logs_since",
    "normalize_history_rows", "encode_page_views", "page_view_json", "write_messages",
]
