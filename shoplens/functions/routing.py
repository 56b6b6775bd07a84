"""Routing rules: which page table a page view belongs to.

A rule is a case-sensitive marker text and a route.  A page view takes the
route of the first rule, in list order, whose marker occurs anywhere in
its URL; a page view that matches none has no route.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    marker: str
    route: str


# The shop's mobile routing rules, first match wins.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("m/product.html", "click"),
    Rule("m/order.html", "order_attempt"),
    Rule("m/order_complete.html", "order_complete"),
    Rule("m/basket.html", "cart"),
    Rule("m/search.html", "search"),
)

NO_ROUTE = "none"


def route_column(url: Column, rules=DEFAULT_RULES) -> Column:
    """First matching route as an ordered CASE expression; null when none matches."""
    expr = None
    for marker, route in rules:
        hit = F.contains(url, F.lit(marker))
        expr = F.when(hit, F.lit(route)) if expr is None else expr.when(hit, F.lit(route))
    return expr if expr is not None else F.lit(None).cast("string")


def rule_list(rules_table: DataFrame, rule_set: str) -> Column:
    """One rule list of a rules table, in ascending priority, as an array attached to every row."""
    rules = F.sort_array(F.collect_list(F.struct("priority", "marker", "route")))
    return rules_table.where(F.col("rule_set") == rule_set).agg(rules).scalar()


def first_route(url: Column, rules: Column) -> Column:
    """Route of the first rule of an array whose marker occurs in the URL, else null."""
    hits = F.filter(rules, lambda rule: F.contains(url, rule["marker"]))
    return F.get(hits, F.lit(0))["route"]
