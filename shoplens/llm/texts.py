"""Helpers for long texts and for joins that should not move them."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers that every executor can hold.
SMALL_ROWS = 1_000_000
SPACE = re.compile(rb"[ \t-\r]")


def byte_blocks(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut UTF-8 bytes into blocks of about ``size``, each ending before white space.

    Words are never cut, so a single word longer than ``size`` stays whole.
    """
    start = 0
    while len(data) - start > size:
        cut = SPACE.search(data, start + size)
        if cut is None:
            break
        yield data[start:cut.start()]
        start = cut.start()
    yield data[start:]


def small_side(rows: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """``rows``, broadcast in joins if there are at most ``most`` of them.

    ``rows`` is a written table of short rows, so counting it is cheap.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
