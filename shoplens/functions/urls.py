"""Fields read out of page URLs.

The shop's URLs carry the item in ``branduid=``, the category in ``xcode=``
and the search term in ``s=``.  The fields are read the way the shop's
router always read them: a case-sensitive marker anywhere in the URL, the
value running to the next stop text.  Parameter boundaries are not
respected (``oldbranduid=7`` yields item ``7``; ``items=20&s=x`` yields the
search term ``20``) and nothing is percent-decoded, so the identifiers
match those already published downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_MARKER = "branduid="
CATEGORY_MARKER = "xcode="
SEARCH_MARKER = "s="


def text_after_marker(url: Column, marker: str, stops: Sequence[str]) -> Column:
    """Text after the first ``marker`` up to the next marker or stop text.

    Null when the URL does not contain the marker; empty when nothing
    follows it.
    """
    value = F.split_part(url, F.lit(marker), F.lit(2))
    for stop in stops:
        value = F.split_part(value, F.lit(stop), F.lit(1))
    return F.when(F.contains(url, F.lit(marker)), value)


def item_from_url(url: Column) -> Column:
    """Item id: after ``branduid=``, cut at ``&`` or ``#``."""
    return text_after_marker(url, ITEM_MARKER, ["&", "#"])


def category_from_url(url: Column) -> Column:
    """Category id: after ``xcode=``, cut at ``&`` only, so a fragment stays."""
    return text_after_marker(url, CATEGORY_MARKER, ["&"])


def search_term_from_url(url: Column) -> Column:
    """Search term as sent: after ``s=``, cut at ``&``; not decoded or trimmed."""
    return text_after_marker(url, SEARCH_MARKER, ["&"])


def order_number_from_url(url: Column) -> Column:
    """Order number: after the first ``ordernum=``, cut at ``&`` or ``#``; null when empty."""
    return F.nullif(F.regexp_extract(url, r"ordernum=([^&#]*)", 1), F.lit(""))


def page_of(url: Column) -> Column:
    """URL up to, not including, its first ``?`` or ``#``."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def referrer_host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.lower(host))
