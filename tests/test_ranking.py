"""Hourly item counts, top-n and ranking documents."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest

from shoplens.operators import ranking
from shoplens.plans import ranking as ranking_plans
from tests import brute


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def _expected_counts(tables_dir):
    rows, _ = brute.decoded_rows(f"{tables_dir}/log_messages.parquet")
    counts = collections.Counter()
    for r in rows:
        if brute.route(r["url"]) == "click" and brute.item(r["url"]) is not None:
            counts[(_hour(r["record_time"]), brute.item(r["url"]))] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_and_top_n_match_row_by_row(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    counts = _expected_counts(tables_dir)
    got = {(r["window_start"], r["item_id"]): r["click_count"]
           for r in ranking_plans.hourly_item_counts(spark, tables_dir).collect()}
    assert got == dict(counts)
    for n in (3, 100):
        per_window = collections.defaultdict(list)
        for (w, item), c in counts.items():
            per_window[w].append((-c, item))
        want = set()
        for w, entries in per_window.items():
            for rank, (neg, item) in enumerate(sorted(entries)[:n], start=1):
                want.add((w, rank, item, -neg))
        top = ranking_plans.hourly_top_items(spark, tables_dir, n=n)
        assert {(r["window_start"], r["rank"], r["item_id"], r["click_count"])
                for r in top.collect()} == want


def test_documents_parse_back_in_rank_order(spark, small_tables):
    top = ranking_plans.hourly_top_items(spark, small_tables)
    docs = ranking.ranking_documents(top)
    by_window = collections.defaultdict(list)
    for r in top.collect():
        by_window[r["window_start"]].append((r["rank"], r["item_id"], r["click_count"]))
    for r in docs.collect():
        parsed = json.loads(r["document"], object_pairs_hook=list)
        assert parsed == [(i, c) for _, i, c in sorted(by_window[r["window_start"]])]
        assert ": " not in r["document"] and ", " not in r["document"]


def test_worked_ranking(spark):
    day = dt.datetime(2020, 9, 21)
    clicks = [("10:00:00", "A"), ("10:01:00", "A"), ("10:02:00", "9"), ("10:03:00", "10"),
              ("10:04:00", "B"), ("10:30:00", "A"), ("10:59:59", "B"), ("11:00:00", "A")]
    rows = [(day + dt.timedelta(hours=int(t[:2]), minutes=int(t[3:5]), seconds=int(t[6:])), i)
            for t, i in clicks]
    df = spark.createDataFrame(rows, "record_time timestamp, item_id string")
    docs = {r["window_start"]: r["document"] for r in
            ranking.ranking_documents(ranking.top_items(ranking.item_counts(df), 3)).collect()}
    assert docs[day.replace(hour=10)] == '{"A":3,"B":2,"10":1}'
    assert docs[day.replace(hour=11)] == '{"A":1}'
    keys = ranking.ranking_messages(spark.createDataFrame(
        [(day.replace(hour=10), "{}")], "window_start timestamp, document string")).first()
    assert bytes(keys["key"]).hex().upper() == "414C4C00000174B01B1900"


def test_top_n_plan_limits_before_exchange(spark, small_tables):
    top = ranking_plans.hourly_top_items(spark, small_tables)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan


def test_processing_time_counts_fall_into_the_hours_of_the_run(spark, small_tables):
    hour = dt.timedelta(hours=1)
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = ranking_plans.wallclock_item_counts(spark, small_tables).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert all(before - hour < r["window_start"] <= after for r in rows)
    by_event_time = ranking_plans.hourly_item_counts(spark, small_tables).collect()
    totals = [collections.Counter(), collections.Counter()]
    for total, counts in zip(totals, (rows, by_event_time)):
        for r in counts:
            total[r["item_id"]] += r["click_count"]
    assert totals[0] == totals[1]
