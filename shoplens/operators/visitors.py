"""Visitors over several sources: profiles, and unique visitors of any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import utc_day
from shoplens.functions.urls import item_from_url
from shoplens.operators.routing import with_route

# Base-2 logarithm of a sketch's counters; standard error about 0.8%.
SKETCH_SIZE = 14


def visitor_profiles(views: DataFrame) -> DataFrame:
    """One profile per visitor from page views ``(visitor_id, seen_at, url)``.

    Views equal in all three columns are one page view, so sources may overlap
    and deliver again.  Views without a visitor or URL are left out.
    ``top_item`` is the item clicked most, the least id among equals.

    Every view is counted under its day and, if it is a click, under its
    item.  Those counts combine before the shuffle, so neither a busy visitor
    nor a long history gathers in one task.
    """
    once = (views.where(F.col("visitor_id").isNotNull() & F.col("url").isNotNull())
            .select("visitor_id", "seen_at", "url").distinct())
    item = F.when(F.col("route") == "click", item_from_url(F.col("url")))
    nothing = F.lit(None)
    by_day = F.struct(utc_day(F.col("seen_at")).alias("day"), nothing.cast("string").alias("item"))
    by_item = F.struct(nothing.cast("date").alias("day"), item.alias("item"))
    counted = (with_route(once)
               .select("visitor_id", "seen_at", "route",
                       F.inline(F.when(item.isNotNull(), F.array(by_day, by_item))
                                .otherwise(F.array(by_day))))
               .groupBy("visitor_id", "day", "item")
               .agg(F.count(F.lit(1)).alias("views"),
                    *[F.count_if(F.col("route") == route).alias(route)
                      for route in ("click", "search", "order_complete")],
                    F.min("seen_at").alias("first"), F.max("seen_at").alias("last")))

    def total(column: str):
        return F.sum(F.when(F.col("day").isNotNull(), F.col(column)).otherwise(0))

    best = F.min(F.when(F.col("item").isNotNull(), F.struct(-F.col("views"), F.col("item"))))
    return counted.groupBy("visitor_id").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.count("day").alias("active_days"), total("views").alias("page_views"),
        total("click").alias("clicks"), total("search").alias("searches"),
        total("order_complete").alias("orders"), best["item"].alias("top_item"))


def store_daily_visitors(views: DataFrame, summaries_dir: str, load: str) -> None:
    """Summarise page views ``(visitor_id, day)`` into one small row per day.

    Each load has a name and rows of its own, so later page views are added
    without reading earlier ones, and a load that is repeated counts once.
    """
    (views.where(F.col("visitor_id").isNotNull()).groupBy("day")
     .agg(F.count(F.lit(1)).alias("page_views"),
          F.hll_sketch_agg("visitor_id", SKETCH_SIZE).alias("visitors"))
     .write.mode("overwrite").parquet(f"{summaries_dir}/load={load}"))


def unique_visitors_by_range(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Page views and estimated unique visitors of every range between two stored days.

    Reads the summaries only.  The ranges that start on one day share a
    running union, so a range costs one merge however long it is.
    """
    days = (spark.read.parquet(summaries_dir).groupBy("day")
            .agg(F.sum("page_views").alias("page_views"),
                 F.hll_union_agg("visitors").alias("visitors")))
    # One value for each day of the calendar that has page views.
    known = [F.lit(r["day"]) for r in days.select("day").orderBy("day").collect()]
    firsts = F.filter(F.array(*known).cast("array<date>"), lambda first: first <= F.col("day"))
    so_far = (Window.partitionBy("first_day").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.select("*", F.explode(firsts).alias("first_day"))
            .select("first_day", F.col("day").alias("last_day"),
                    F.sum("page_views").over(so_far).cast("bigint").alias("page_views"),
                    F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far))
                    .alias("est_visitors")))
