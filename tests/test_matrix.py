"""Sliding-window matrix: cells, vectors and documents."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import matrix
from shoplens.plans import matrix as matrix_plans
from tests import brute


def _minute(ts):
    return ts.replace(second=0, microsecond=0)


def _expected_cells(tables_dir, size_min, slide_min):
    rows, _ = brute.decoded_rows(f"{tables_dir}/log_messages.parquet")
    cells = collections.Counter()
    for r in rows:
        if brute.route(r["url"]) != "click" or r["visitor_id"] is None:
            continue
        item = brute.item(r["url"])
        if item is None:
            continue
        t = r["record_time"]
        epoch_min = int((t - dt.datetime(1970, 1, 1)).total_seconds() // 60)
        last_start = epoch_min - epoch_min % slide_min
        start = last_start
        while start > epoch_min - size_min:
            ws = dt.datetime(1970, 1, 1) + dt.timedelta(minutes=start)
            cells[(ws, r["visitor_id"], item)] += 1
            start -= slide_min
    return cells


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cells_match_row_by_row(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    got = {(r["window_start"], r["visitor_id"], r["item_id"]): r["click_count"]
           for r in matrix_plans.visitor_item_window_counts(spark, tables_dir).collect()}
    assert got == dict(_expected_cells(tables_dir, 2, 1))
    got3 = {(r["window_start"], r["visitor_id"], r["item_id"]): r["click_count"]
            for r in matrix_plans.visitor_item_counts_3h(spark, tables_dir).collect()}
    assert got3 == dict(_expected_cells(tables_dir, 180, 15))


def test_vectors_and_documents_parse_back(spark, small_tables):
    cells = matrix_plans.visitor_item_window_counts(spark, small_tables)
    want = collections.defaultdict(dict)
    for r in cells.collect():
        want[r["window_start"]].setdefault(r["visitor_id"], {})[r["item_id"]] = r["click_count"]
    for r in matrix.visitor_vectors(cells).collect():
        assert dict(r["items"]) == want[r["window_start"]][r["visitor_id"]]
    docs = matrix.matrix_documents(cells).collect()
    assert len(docs) == len(want)
    for r in docs:
        parsed = json.loads(r["document"], object_pairs_hook=list)
        visitors = [v for v, _ in parsed]
        assert visitors == sorted(visitors)
        assert {v: dict(items) for v, items in parsed} == want[r["window_start"]]
        for _, items in parsed:
            assert [i for i, _ in items] == sorted(i for i, _ in items)


def test_worked_matrix_keeps_every_item(spark):
    day = dt.datetime(2020, 9, 21, 10)
    rows = [(day + dt.timedelta(seconds=s), v, i) for s, v, i in
            [(10, "u1", "A"), (20, "u1", "A"), (30, "u1", "B"), (60, "u2", "A"),
             (110, "u2", "C"), (40, "u2", "B"), (120, "u3", "C"), (50, "u3", "A"),
             (30, None, "A")]]
    df = spark.createDataFrame(rows, "record_time timestamp, visitor_id string, item_id string")
    docs = {r["window_start"]: r["document"]
            for r in matrix.matrix_documents(matrix.visitor_item_counts(df)).collect()}
    assert docs[day - dt.timedelta(minutes=1)] == \
        '{"u1":{"A":2,"B":1},"u2":{"B":1},"u3":{"A":1}}'
    assert docs[day] == '{"u1":{"A":2,"B":1},"u2":{"A":1,"B":1,"C":1},"u3":{"A":1}}'
    assert docs[day + dt.timedelta(minutes=1)] == '{"u2":{"A":1,"C":1},"u3":{"C":1}}'
    assert docs[day + dt.timedelta(minutes=2)] == '{"u3":{"C":1}}'


def test_cell_counts_sum_to_twice_the_clicks(spark, small_tables):
    from shoplens.plans import routes
    cells = matrix_plans.visitor_item_window_counts(spark, small_tables)
    clicks = routes.valid_clicks(spark, small_tables).where(F.col("visitor_id").isNotNull())
    assert cells.agg(F.sum("click_count")).first()[0] == 2 * clicks.count()


@pytest.mark.parametrize("size, slide", [("3 hours", "15 minutes"), ("2 minutes", "1 minute"),
                                         ("5 minutes", "2 minutes"), ("1 hour", "1 hour"),
                                         ("1 hour", "2 minutes")])
def test_cells_equal_spark_windows(spark, size, slide):
    start = dt.datetime(1969, 12, 31, 20, tzinfo=dt.timezone.utc)
    rows = [(v, i, start + dt.timedelta(seconds=997.5 * k))
            for k in range(60) for v in ("a", "b", "", None) for i in ("x", None, f"i{k % 3}")]
    rows += [*rows[:30], ("a", "x", None)]
    clicks = spark.createDataFrame(rows, "visitor_id string, item_id string, record_time timestamp")
    want = (clicks.where("visitor_id IS NOT NULL")
            .groupBy(F.window("record_time", size, slide).alias("w"), "visitor_id", "item_id").count()
            .select("w.start", "w.end", "visitor_id", "item_id", "count"))
    got = matrix.visitor_item_counts(clicks, size, slide)
    assert collections.Counter(got.collect()) == collections.Counter(want.collect())


def test_long_window_documents_move_clicks_once_and_texts_once(spark, small_tables):
    docs = matrix_plans.matrix_documents_3h(spark, small_tables)
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    apart = matrix.matrix_documents(matrix_plans.visitor_item_counts_3h(spark, small_tables))
    assert sorted(docs.collect()) == sorted(apart.collect())
