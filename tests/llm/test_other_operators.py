"""Vector search, tool calls and URL lists against brute force and worked cases (made-up rows)."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from shoplens.llm.pivot_index import nearest_by_pivots
from shoplens.llm.threshold_topk import exact_top
from shoplens.llm.tool_calls import linked_calls
from shoplens.llm.url_lists import judged_captures

VECTORS = "vec_id long, embedding array<float>"


def vectors(spark, count=700, width=12):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=width).astype(np.float32).tolist()) for i in range(count)]
    rows += [(i, rows[5][1]) for i in range(count, count + 60)]  # equal vectors
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * width), (2003, [None] * width),
           (None, rows[0][1]), (2004, [0.0] * width), (2005, [float("inf")] * width)]
    return spark.createDataFrame(rows + odd, VECTORS), rows


def best(rows, query, k, change):
    matrix = np.array([change(np.array(v, np.float64)) for _, v in rows])
    ids = np.array([i for i, _ in rows])
    scores = (matrix * matrix[ids == query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return [(int(ids[i]), scores[i]) for i in order]


def test_exact_top(spark):
    table, rows = vectors(spark)
    got = exact_top(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    whole = rows + [(2004, [0.0] * 12)]
    for query in {r.query_id for r in got}:
        want = best(whole, query, 10, lambda v: np.floor(1024 * v))
        assert [(r.vec_id, r.score) for r in got if r.query_id == query] == want
    assert exact_top(table.limit(0), table.limit(0)).count() == 0


def test_nearest_by_pivots(spark):
    table, rows = vectors(spark)
    got = nearest_by_pivots(table, table.where("vec_id % 20 = 0"), 20).collect()
    queries = {r.query_id for r in got}
    assert queries == {i for i, _ in rows if i % 20 == 0}
    found = sum(len({r.vec_id for r in got if r.query_id == q}
                    & {i for i, _ in best(rows, q, 20, lambda v: v)}) for q in queries)
    assert found >= 0.9 * 20 * len(queries)
    assert nearest_by_pivots(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("search", [exact_top, nearest_by_pivots])
def test_repeated_vector_ids(spark, search):
    rows = [(1, [1.0, 0.0])] * 4 + [(2, [3.0, 0.0])] * 4 + [(3, [3.0, 0.0]), (4, [2.0, 0.0]),
                                                           (4, [5.0, 1.0]), (5, [1.0, 1.0])]
    table = spark.createDataFrame(rows, VECTORS)
    got = search(table, table.where("vec_id in (1, 4)"), 3).orderBy("query_id", "rank").collect()
    scale = 1024 ** 2 if search is exact_top else 1
    assert [(r.query_id, r.rank, r.vec_id, r.score / scale) for r in got] == [
        (1, 1, 4, 5), (1, 2, 2, 3), (1, 3, 3, 3), (4, 1, 2, 15), (4, 2, 3, 15), (4, 3, 5, 6)]


def test_linked_calls(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}'), (1, 3, "b", "add", '{"x": "$a", "y": 3}'),
        (1, 5, "c", "add", '{"x": "$b", "y": "$a"}'), (1, 7, "d", "add", '{"x": true, "z": 1}'),
        (1, 9, "e", "none", "{broken"), (2, 1, "p", "add", '{"x": "$q", "y": 1}'),
        (2, 2, "q", "add", '{"x": "$p", "y": 1}'), (None, 1, "a", "add", "{}"),
        (3, 1, "a", None, None)],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 4, "b", "6"), (1, 4, "a", "later"),
                                     (1, 6, "c", None), (4, 1, "z", "alone")],
                                    "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", True)],
                                  "name string, parameter string, type string, required boolean")
    rows = linked_calls(calls, results, tools).collect()
    assert len(rows) == 11
    spare = {(r.conv_id, r.call_id, r.turn): r.errors for r in rows
             if {"no identifier", "repeated identifier"} & set(r.errors)}
    assert spare == {(None, "a", 1): ["no identifier", "missing x", "missing y"],
                     (1, "a", 4): ["repeated identifier"]}
    got = {(r.conv_id, r.call_id): r for r in rows if (r.conv_id, r.call_id, r.turn) not in spare}
    assert len(got) == 9
    assert [got[1, c].level for c in "abcd"] == [0, 1, 2, 0]
    assert got[2, "p"].level is None and got[2, "q"].level is None
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert got[1, "a"].errors == [] and got[1, "c"].errors == []
    assert got[1, "d"].errors == ["no result", "missing y", "type of x", "unknown z"]
    assert got[1, "e"].errors == ["no result", "unknown tool", "no JSON object"]
    assert got[4, "z"].errors == ["no call"] and got[1, "e"].message is None
    assert json.loads(got[1, "b"].message)["arguments"] == {"x": "$a", "y": 3}


def test_dollar_strings_and_repeated_calls(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "buy", '{"n": "$5.99", "s": "$HOME"}'), (1, 2, "b", "buy", '{"n": "$a", "s": "$a"}'),
        (1, 3, "b", "buy", '{"n": "$b", "s": "x"}'), (1, 3, "b", "buy", '{"n": "$b", "s": "x"}'),
        (1, 4, None, "buy", '{"n": 1, "s": "$b"}')],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 5, "a", "r"), (1, 5, "a", "r"), (1, 6, None, "r"), (1, 7, "b", "r")],
                                    "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("buy", "n", "integer", True), ("buy", "s", "string", True)],
                                  "name string, parameter string, type string, required boolean")
    got = sorted((r.turn, r.call_id or "", r.level, r.errors)
                 for r in linked_calls(calls, results, tools).collect())
    again, unnamed = ["repeated identifier"], ["no identifier"]
    assert got == [(1, "a", 0, ["type of n"]), (2, "b", 1, []), (3, "b", 2, again), (3, "b", 2, again),
                   (4, "", 2, unnamed), (5, "a", 0, again), (6, "", 0, unnamed)]


def test_judged_captures(spark):
    day = dt.datetime(2024, 1, 1)
    days = [day + dt.timedelta(i) for i in range(10)]
    entries = spark.createDataFrame([
        ("spam", "bad.example", "add", days[2]), ("spam", "bad.example", "remove", days[5]),
        ("adult", "x.bad.example", "add", days[4]), ("spam", None, "add", days[0])],
        "list_name string, host string, action string, since timestamp")
    captures = spark.createDataFrame(
        [(i, url, days[at], "kept") for i, (url, at) in enumerate([
            ("http://bad.example/a", 1), ("http://bad.example:80/a", 2), ("https://X.bad.example", 4),
            ("http://bad.example/", 5), ("http://x.bad.example/", 9), ("http://notbad.example/", 3),
            ("no url", 3), (None, 3)])], "id long, url string, fetched_at timestamp, _host string")
    got = judged_captures(captures, entries).orderBy("id").collect()
    assert [r.lists for r in got] == ["", "spam", "adult,spam", "", "adult", "", "", ""]
    assert [r.blocked for r in got] == [False, True, True, False, True, False, False, False]
    assert judged_captures(captures.limit(0), entries).count() == 0
