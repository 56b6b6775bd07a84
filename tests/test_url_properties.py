"""Routing and URL fields on generated URLs, against the plain-Python statement."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import routing
from tests import brute

PIECES = ["m/product.html", "m/search.html", "m/order.html", "m/order_complete.html",
          "m/basket.html", "branduid=", "xcode=", "s=", "&", "#", "?", "/", "=", "a", "7",
          "s", "M/PRODUCT.HTML", "oldbranduid=", " ", "%20", "+", "상품"]

urls = st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(urls, min_size=50, max_size=200))
def test_generated_urls(spark, batch):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(batch)], "id int, url string")
    routed = {r["id"]: r["route"] for r in routing.with_route(df).collect()}
    out = routing.router_output(df.withColumnRenamed("id", "pos")).collect()
    fields = {r["pos"]: r for r in out}
    for i, url in enumerate(batch):
        route = brute.route(url)
        assert routed[i] == route, url
        published = route in ("cart", "order_complete", "search") or (
            route == "click" and brute.item(url) is not None)
        assert (i in fields) == published, url
        if i in fields:
            row = fields[i]
            if route == "click":
                assert (row["item_id"], row["category_id"]) == (brute.item(url),
                                                                brute.category(url)), url
            if route == "search":
                assert row["search_query"] == brute.search_term(url), url
