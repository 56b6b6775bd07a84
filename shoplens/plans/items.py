"""Item graph, navigation and model queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.routing import NO_ROUTE
from shoplens.functions.timecols import utc_day
from shoplens.functions.urls import item_from_url, page_of
from shoplens.operators import routing
from shoplens.operators.backtest import recommendation_hits
from shoplens.operators.graph import damped_rank, group_components
from shoplens.operators.models import als_recommendations, propensity_scores
from shoplens.operators.pairs import cooccurrence
from shoplens.operators.similarity import cosine_top_neighbors
from shoplens.plans import tables
from shoplens.plans.matrix import (VISITOR_ITEM_WINDOW_COUNTS_SQL, visitor_item_totals,
                                   visitor_item_window_counts)
from shoplens.session import materialize

TRAIN_UNTIL = dt.date(2020, 9, 26)
BACKTEST_FROM = dt.datetime(2020, 9, 27, tzinfo=dt.timezone.utc)


def item_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-visitor combinations (2-minute matrix) holding both items of a pair."""
    return cooccurrence(visitor_item_window_counts(spark, tables_dir))


def item_similarity_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most similar items per item by cosine of per-visitor click counts."""
    return cosine_top_neighbors(visitor_item_totals(spark, tables_dir), n=10)


def item_cooccurrence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of items clicked by one visitor in one 2-minute window."""
    cells = visitor_item_window_counts(spark, tables_dir)
    return group_components(cells, ["window_start", "visitor_id"])


def page_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped random-walk importance of shop pages in the referrer-to-page graph."""
    views = tables.page_views(spark, tables_dir).where(
        F.col("url").isNotNull() & F.col("referrer_url").isNotNull())
    edges = (views.groupBy(page_of(F.col("referrer_url")).alias("src"),
                           page_of(F.col("url")).alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    edges = materialize(edges)  # read by the ranking and by the in-view totals
    scores = damped_rank(edges)
    in_views = edges.groupBy("dst").agg(F.sum("weight").alias("in_views"))
    return (scores.join(in_views, scores["node"] == in_views["dst"], "left")
            .select(F.col("node").alias("page"), "score",
                    F.coalesce("in_views", F.lit(0)).cast("bigint").alias("in_views")))


def item_als_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended items per visitor from implicit-feedback ALS on click counts."""
    return als_recommendations(visitor_item_totals(spark, tables_dir), n=10)


def visitor_day_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visitor and UTC day: browsing counts and whether an order completed."""
    rows = routing.route_or_none(
        tables.page_views(spark, tables_dir).where(F.col("visitor_id").isNotNull()))
    item = F.when(F.col("route") == "click", item_from_url(F.col("url")))

    def count_route(route):
        return F.count(F.when(F.col("route") == route, 1))

    return (rows.groupBy("visitor_id", utc_day(F.col("record_time")).alias("day"))
            .agg(count_route("click").alias("clicks"), count_route("search").alias("searches"),
                 count_route("cart").alias("carts"),
                 count_route("order_attempt").alias("order_attempts"),
                 count_route(NO_ROUTE).alias("other_pages"),
                 F.count_distinct(item).alias("distinct_items"),
                 F.max(F.when(F.col("route") == "order_complete", 1).otherwise(0))
                 .alias("label")))


def purchase_propensity(spark: SparkSession, tables_dir: str,
                        train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """Probability that a visitor completes an order on a day after ``train_until``."""
    return propensity_scores(visitor_day_examples(spark, tables_dir), train_until)


def recommendation_backtest(spark: SparkSession, tables_dir: str,
                            split: dt.datetime = BACKTEST_FROM) -> DataFrame:
    """Recommend from clicks before ``split`` and count what visitors then clicked.

    Compares items co-clicked with a visitor's past items with the most popular ones.
    """
    clicks = tables.good_clicks(spark, tables_dir).where(
        F.col("visitor_id").isNotNull() & (F.col("item_id") != ""))
    return recommendation_hits(clicks, split)


# Reference SQL (DuckDB dialect) for item pair counts.
ITEM_PAIR_COOCCURRENCE_SQL = VISITOR_ITEM_WINDOW_COUNTS_SQL.replace(
    "\nSELECT * FROM cells", """
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS windows
FROM cells a JOIN cells b
  ON a.window_start = b.window_start AND a.visitor_id = b.visitor_id AND a.item_id < b.item_id
GROUP BY ALL""")
