"""Sliding-window visitor-by-item click matrix.

The long table of cells (window, visitor, item, count) is the main result
and stays distributed.  Visitor vectors gather one visitor's cells of one
window, and matrix documents render a whole window as one JSON object for
publishing; a document is one row, so it is built from per-visitor text
fragments that are rendered in parallel and only concatenated per window.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.messages import window_message_key
from shoplens.operators.windows import flatten_window, window_column

MATRIX_SIZE = "2 minutes"
MATRIX_SLIDE = "1 minute"
# Windows counted side by side, a column for each.
STRETCH = 12


def visitor_item_counts(clicks: DataFrame, size: str = MATRIX_SIZE, slide: str = MATRIX_SLIDE,
                        time_col: str = "record_time", keep_stretch: bool = False) -> DataFrame:
    """Clicks per sliding window, visitor and item; clicks without a visitor are left out.

    Windows are numbered by their start and taken together in stretches of as many as
    lie over one moment, at most ``STRETCH``.  A click is sent once to each stretch that
    has a window over it, and counted there for all these windows at once.
    ``keep_stretch`` keeps the number of the stretch as a column, by which
    ``matrix_documents`` gathers the cells without moving them again.
    """
    length, every = (int(pd.Timedelta(text).total_seconds()) for text in (size, slide))
    step = math.gcd(length, every)  # no window cuts a step
    in_stretch = min(math.ceil(length / every), STRETCH)
    seconds = F.unix_seconds("step")
    first, last = F.floor((seconds - length) / every) + 1, F.floor(seconds / every)
    start = F.col("stretch") * in_stretch
    sent = (clicks.where(F.col("visitor_id").isNotNull())
            .select(window_column(time_col, f"{step} seconds")["start"].alias("step"),
                    "visitor_id", "item_id")
            .withColumn("stretch", F.explode(F.sequence(F.floor(first / in_stretch),
                                                        F.floor(last / in_stretch))))
            .repartition("stretch", "visitor_id"))
    places = range(in_stretch)
    counts = (sent.select("stretch", "visitor_id", "item_id",
                          (first - start).alias("first"), (last - start).alias("last"))
              .groupBy("stretch", "visitor_id", "item_id")
              .agg(*[F.count_if(F.lit(i).between(F.col("first"), F.col("last"))).alias(f"clicks_{i}")
                     for i in places]))
    began = [(start + i) * every for i in places]
    cells = counts.select("stretch", "visitor_id", "item_id", F.inline(F.array(*[
        F.struct(F.struct(F.timestamp_seconds(began[i]).alias("start"),
                          F.timestamp_seconds(began[i] + length).alias("end")).alias("window"),
                 F.col(f"clicks_{i}").alias("click_count")) for i in places])))
    return flatten_window(cells.where(F.col("click_count") > 0)).select(
        *["stretch"] * keep_stretch, "window_start", "window_end", "visitor_id", "item_id",
        "click_count")


def visitor_vectors(cells: DataFrame) -> DataFrame:
    """One sparse item vector per window and visitor, items in ascending order."""
    entries = F.array_sort(F.collect_list(F.struct("item_id", "click_count")))
    return (cells.groupBy("window_start", "window_end", "visitor_id")
            .agg(F.map_from_entries(entries).alias("items")))


def _json_string(text: Column) -> Column:
    """``text`` as a JSON string literal, with standard escaping."""
    quoted = F.to_json(F.array(text))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def matrix_documents(cells: DataFrame) -> DataFrame:
    """One JSON object per window: visitor to item to count, keys in ascending order.

    Cells may carry the ``stretch`` that ``visitor_item_counts`` keeps on request.
    """
    items = F.array_sort(F.collect_list(F.struct("item_id", "click_count")))
    stretch = [c for c in cells.columns if c == "stretch"]
    fragments = (cells.groupBy(*stretch, "window_start", "window_end", "visitor_id")
                 .agg(F.to_json(F.map_from_entries(items)).alias("items_json"))
                 .select("window_start", "window_end", "visitor_id",
                         F.concat(_json_string(F.col("visitor_id")), F.lit(":"),
                                  F.col("items_json")).alias("fragment")))
    ordered = F.array_sort(F.collect_list(F.struct("visitor_id", "fragment")))
    return (fragments.groupBy("window_start", "window_end")
            .agg(F.concat(F.lit("{"),
                          F.array_join(F.transform(ordered, lambda e: e["fragment"]), ","),
                          F.lit("}")).alias("document")))


def matrix_messages(documents: DataFrame) -> DataFrame:
    """Documents as messages keyed by ``ALL`` and the window start."""
    return documents.select(window_message_key(F.col("window_start")).alias("key"),
                            F.col("document").alias("value"))
