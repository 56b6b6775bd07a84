"""Column expressions shared by the operators.

All but one are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never call Python.  The exception is
``text.readable_term``, a vectorised pandas UDF for Unicode normalisation,
which Spark lacks.
"""

from shoplens.functions.timecols import (epoch_millis_to_date, format_utc_seconds,
                                         hour_start, parse_utc_seconds, utc_day)
from shoplens.functions.urls import (category_from_url, item_from_url, page_of,
                                     referrer_host, search_term_from_url, text_after_marker)
from shoplens.functions.routing import DEFAULT_RULES, Rule, route_column
from shoplens.functions.messages import window_message_key

__all__ = [
    "epoch_millis_to_date", "format_utc_seconds", "hour_start", "parse_utc_seconds", "utc_day",
    "category_from_url", "item_from_url", "page_of", "referrer_host", "search_term_from_url",
    "text_after_marker", "DEFAULT_RULES", "Rule", "route_column", "window_message_key",
]
