"""Reminders for baskets left behind, while the raw log streams in.

A basket view calls for a reminder when its visitor neither views the basket
again nor completes an order within the wait.  Every view falls into two
overlapping windows, each twice as long as the wait: a window judges the
basket views of its first half and sees all that may follow them.  A window is
closed once, when the watermark has passed it, so each reminder is written
once, also across restarts from the checkpoint.

The state of a window is the set of a visitor's distinct times, which Spark
combines before the shuffle: a crawler that reloads its basket all day holds no
more than one entry per second and kind of page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import routing


def cart_reminders(page_views: DataFrame, wait_minutes: int = 60,
                   grace: str = "1 hour") -> DataFrame:
    """One row per visitor and time of a basket view left for ``wait_minutes``.

    An order at the basket view's own time counts as completing it; another
    basket view at that time is the same view.  Views without a visitor are
    left out.  Works on a stream (output mode append) and on a table alike.
    """
    wait = F.make_dt_interval(mins=F.lit(wait_minutes))
    views = (routing.with_route(page_views)
             .where(F.col("visitor_id").isNotNull()
                    & F.col("route").isin("cart", "order_complete"))
             .withWatermark("record_time", grace))
    seen = F.collect_set(F.struct(F.col("record_time").alias("at"),
                                  (F.col("route") == "order_complete").alias("is_order")))
    windows = views.groupBy(
        F.window("record_time", f"{2 * wait_minutes} minutes", f"{wait_minutes} minutes")
        .alias("window"), "visitor_id").agg(seen.alias("seen"))
    # In order of time, with an order behind a basket view of the same time, the entry
    # after a basket view is the first one that can make its reminder needless.
    ordered = windows.select("window", "visitor_id", F.array_sort("seen").alias("this"))
    following = ordered.select("*", F.slice("this", 2, F.size("this")).alias("next"))
    steps = following.select("window", "visitor_id", F.inline(F.arrays_zip("this", "next")))
    left = (~F.col("this.is_order")
            & (F.col("this.at") < F.col("window.start") + wait)
            & (F.col("next").isNull() | (F.col("next.at") > F.col("this.at") + wait)))
    return steps.where(left).select("visitor_id", F.col("this.at").alias("cart_time"),
                                    (F.col("this.at") + wait).alias("remind_at"))
