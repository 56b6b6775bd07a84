"""Backtest of item recommendations: what was known before a day against the clicks after it.

Two ways to recommend are compared per visitor: the most popular items, and
items clicked together with those the visitor already clicked.  Scores are
sparse: no visitor is scored against the whole catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.indexing import ordered_index
from shoplens.operators.matrix import visitor_item_counts
from shoplens.operators.partners import best_partners
from shoplens.session import materialize, write_scratch

METHODS = ("popular", "coclick")


def popular_candidates(known: DataFrame, tested: DataFrame, n: int) -> DataFrame:
    """Enough popular items for each tested visitor to find ``n`` unknown ones among them.

    A visitor with k known items finds them among the first n + k of the list, so
    the rows grow with the known items and not with visitors times items.
    """
    popularity = known.groupBy("item_id").agg(F.count(F.lit(1)).alias("score"))
    ranked = ordered_index(popularity, [F.desc("score"), F.asc("item_id")], "place")
    places = tested.select("visitor_id", F.explode(F.sequence(F.lit(1), F.col("known_items") + n))
                           .alias("place"))
    return places.join(ranked, "place").select("visitor_id", "item_id", "score")


def coclick_candidates(past: DataFrame, known: DataFrame, tested: DataFrame, n: int) -> DataFrame:
    """The ``n`` best unknown items clicked together with a tested visitor's known items."""
    return best_partners(known.join(tested.select("visitor_id"), "visitor_id"),
                         visitor_item_counts(past), n)


def recommendation_hits(clicks: DataFrame, split: dt.datetime, n: int = 10) -> DataFrame:
    """Per method and visitor: the ``n`` items recommended at ``split`` and how many were clicked.

    ``clicks`` has ``visitor_id``, ``item_id`` and ``record_time``.  Visitors
    count who clicked before the split and clicked an item new to them after it.
    Only clicks before the split decide ``items``: the highest scores above 0
    among new items, ties by item id.
    """
    clicks, _ = write_scratch(clicks.select("visitor_id", "item_id", "record_time"), "clicks")
    is_past = F.col("record_time") < F.lit(split)
    items, _ = write_scratch(clicks.groupBy("visitor_id", "item_id")
                             .agg(F.max(is_past).alias("known")), "clicked-items")
    known = items.where("known").select("visitor_id", "item_id")
    tested = materialize(items.groupBy("visitor_id")
                         .agg(F.count_if("known").cast("int").alias("known_items"),
                              F.count_if(~F.col("known")).alias("new_items"))
                         .where("known_items > 0 and new_items > 0"))
    candidates = (
        popular_candidates(known, tested, n).withColumn("method", F.lit(METHODS[0]))
        .unionByName(coclick_candidates(clicks.where(is_past), known, tested, n)
                     .withColumn("method", F.lit(METHODS[1]))))
    best = Window.partitionBy("method", "visitor_id").orderBy(F.desc("score"), "item_id")
    top = (candidates.join(items, ["visitor_id", "item_id"], "left")
           .where(~F.coalesce("known", F.lit(False)))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n))
    lists = (top.groupBy("method", "visitor_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("ranked"),
                  F.count("known").alias("hits")))
    return (tested.select("visitor_id", "new_items",
                          F.explode(F.array(*map(F.lit, METHODS))).alias("method"))
            .join(lists, ["method", "visitor_id"], "left")
            .select("visitor_id", "method",
                    F.coalesce(F.col("ranked.item_id"), F.array().cast("array<string>"))
                    .alias("items"),
                    "new_items", F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits")))
