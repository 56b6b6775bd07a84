"""Routing and URL fields: worked URLs and a whole-table check."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import routing
from shoplens.plans import routes
from tests import brute

# URLs made up for the test: (url, route, item_id, category_id, search_query);
# "-" means the table has no such column.
CASES = [
    ("/m/product.html?branduid=10&xcode=001", "click", "10", "001", "-"),
    ("/m/product.html?branduid=10#review", "click", "10", None, "-"),
    ("/m/product.html?branduid=10&xcode=001#top", "click", "10", "001#top", "-"),
    ("/m/product.html?xcode=001", "click", None, "001", "-"),
    ("/m/product.html?branduid=&xcode=001", "click", "", "001", "-"),
    ("/m/product.html?branduid=", "click", "", None, "-"),
    ("/m/product.html?branduid=&", "click", "", None, "-"),
    ("/m/product.html?branduid=10&xcode=", "click", "10", "", "-"),
    ("/m/product.html?branduid=1&branduid=2", "click", "1", None, "-"),
    ("/m/product.html?oldbranduid=7&branduid=8", "click", "7", None, "-"),
    ("https://example.com/product.html?branduid=5", "click", "5", None, "-"),
    ("/m/search.html?s=x&from=/m/product.html", "click", None, None, "-"),
    ("/m/search.html?s=shoes&page=2", "search", "-", "-", "shoes"),
    ("/m/search.html?s=", "search", "-", "-", ""),
    ("/m/search.html?q=shoes", "search", "-", "-", None),
    ("/m/search.html?items=20&s=shoes", "search", "-", "-", "20"),
    ("/m/search.html?s=red%20hat#top", "search", "-", "-", "red%20hat#top"),
    ("/m/search.html?s=bags=1", "search", "-", "-", "bag"),
    ("/m/order.html", "order_attempt", "-", "-", "-"),
    ("/m/order_complete.html", "order_complete", "-", "-", "-"),
    ("/m/basket.html", "cart", "-", "-", "-"),
    ("/M/PRODUCT.HTML", None, "-", "-", "-"),
    ("", None, "-", "-", "-"),
]


def test_worked_urls(spark):
    df = spark.createDataFrame([(u,) for u, *_ in CASES], "url string")
    routed = {r["url"]: r["route"] for r in routing.with_route(df).collect()}
    clicks = {r["url"]: r for r in routing.click_log(routing.route_pages(df)).collect()}
    searches = {r["url"]: r for r in routing.search_log(routing.route_pages(df)).collect()}
    for url, route, item, cat, term in CASES:
        assert routed[url] == route, url
        if route == "click":
            assert (clicks[url]["item_id"], clicks[url]["category_id"]) == (item, cat), url
        if route == "search":
            assert searches[url]["search_query"] == term, url
        assert (item, cat, term) == ("-", "-", "-") or route in ("click", "search")
        assert route == "click" or (item, cat) == ("-", "-")
        assert item == "-" or brute.item(url) == item
        assert cat == "-" or brute.category(url) == cat
        assert term == "-" or brute.search_term(url) == term


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routes_match_row_by_row(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    rows, _ = brute.decoded_rows(f"{tables_dir}/log_messages.parquet")
    want = {(r["topic"], r["partition"], r["offset"]): brute.route(r["url"]) for r in rows}
    got = {(r["topic"], r["partition"], r["offset"]): r["route"]
           for r in routes.route_page_views(spark, tables_dir).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}

    clicks = {(r["topic"], r["partition"], r["offset"]): (r["item_id"], r["category_id"])
              for r in routes.click_log(spark, tables_dir).collect()}
    by_pos = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    assert clicks == {k: (brute.item(by_pos[k]["url"]), brute.category(by_pos[k]["url"]))
                      for k, v in want.items() if v == "click"}
    terms = {(r["topic"], r["partition"], r["offset"]): r["search_query"]
             for r in routes.search_log(spark, tables_dir).collect()}
    assert terms == {k: brute.search_term(by_pos[k]["url"])
                     for k, v in want.items() if v == "search"}


def test_router_laws(spark, small_tables):
    out = routes.router_job(spark, small_tables)
    assert out.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    assert out.where(F.col("key") != F.col("url")).count() == 0
    published = collections.Counter(r["route"] for r in out.select("route").collect())
    assert set(published) <= {"click", "search", "cart", "order_complete"}
    assert published["click"] == routes.valid_clicks(spark, small_tables).count()
    assert published["search"] == routes.search_log(spark, small_tables).count()
    assert published["cart"] == routes.cart_log(spark, small_tables).count()
    assert published["order_complete"] == routes.order_complete_log(spark, small_tables).count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_rule_table_default_equals_builtin(spark, small_tables):
    a = routes.route_with_rule_table(spark, small_tables, rule_set="default")
    b = routes.route_page_views(spark, small_tables)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rule_list_of_any_length(spark):
    from pyspark.sql import functions as F
    from shoplens.functions.routing import first_route, rule_list
    rules = spark.createDataFrame(
        [("long", i, f"/page{i}.", f"r{i}") for i in range(1, 1501)] + [("other", 0, "/", "x")],
        "rule_set string, priority int, marker string, route string")
    urls = spark.createDataFrame([("/page1500.html",), ("/page7./page3.",), ("/none",), (None,)],
                                 "url string")
    got = urls.select("url", rule_list(rules, "long").alias("rules")).select(
        "url", first_route(F.col("url"), F.col("rules")).alias("route")).collect()
    assert {r["url"]: r["route"] for r in got} == {
        "/page1500.html": "r1500", "/page7./page3.": "r3", "/none": None, None: None}
