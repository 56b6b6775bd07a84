"""Reminders, search follow-up items, archive, field profile and visitor reports.

Each job is compared with a plain-Python version of its rules, over the small
tables and over the odd ones (nulls, repeated rows and keys), and over
rows made up for the test where the tables lack a case.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.text import readable
from shoplens.operators.fields import field_profile
from shoplens.operators.visitors import store_daily_visitors, unique_visitors_by_range
from shoplens.plans import estimates, history, search, streams, tables
from shoplens.sources import archive
from shoplens.sources.messages import accepted, decode_messages
from shoplens.streaming.common import folder_stream, run_and_close
from shoplens.streaming.reminders import cart_reminders
from shoplens.streaming.reports import decoded_stream, start_report
from tests import brute

NOON = dt.datetime(2020, 9, 21, 12)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _page_views(folder, table="log_messages"):
    rows, _ = brute.decoded_rows(f"{folder}/{table}.parquet", table != "log_messages")
    return [r for r in rows if r["visitor_id"] is not None]


def _message(offset, visitor, second, url, topic="LogDataRaw"):
    """A page-view message made up for the test, ``second`` seconds after noon."""
    at = NOON + dt.timedelta(seconds=second)
    value = json.dumps({"piwikId": visitor, "time": str(at), "url": url}).encode()
    return (None, value, topic, 0, offset, at, 0)


# --- basket reminders

def _expected_reminders(rows):
    times = collections.defaultdict(set)
    for r in rows:
        times[r["visitor_id"], brute.route(r["url"])].add(r["record_time"])
    return {(visitor, t) for (visitor, route), carts in times.items() if route == "cart"
            for t in carts
            if not any(t < later <= t + HOUR for later in carts)
            and not any(t <= order <= t + HOUR
                        for order in times.get((visitor, "order_complete"), ()))}


def test_reminders_of_a_log(spark, folder):
    rows = [tuple(r) for r in streams.cart_reminder_job(spark, folder).collect()]
    assert sorted(rows) == sorted((v, t, t + HOUR) for v, t in _expected_reminders(
        _page_views(folder)))


def test_reminders_come_once_across_restarts(spark, scratch):
    basket, order = "/m/basket.html", "/m/order_complete.html"
    files = [
        [("a", 0, basket), ("a", 3600, order), ("b", 0, basket), ("b", 3601, order),
         ("c", 10, basket), ("c", 10, basket), ("c", 10, order), ("d", 20, order),
         ("d", 20, basket)],
        [("crawler", second, basket) for second in range(0, 9000, 7)] + [(None, 30, basket)],
        [("e", 7200, basket), ("e", 10800, basket), ("late", 3601, basket)],
        [("f", 50_000, basket)],
    ]
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    sent, offset = [], 0
    for i, views in enumerate(files):
        rows = [_message(offset + n, *view) for n, view in enumerate(views)]
        offset += len(rows)
        sent += rows
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(f"{inbox}/{i}")
        if i < len(files) - 1:  # every run restarts from the checkpoint of the one before
            start_report(cart_reminders(decoded_stream(folder_stream(spark, inbox + "/*"))),
                         out, f"{scratch}/checkpoint").awaitTermination()
    run_and_close(spark, folder_stream(spark, inbox + "/*"), f"{scratch}/end", lambda log: [
        start_report(cart_reminders(decoded_stream(log)), f"{scratch}/all", f"{scratch}/ckpt")],
        basket)
    whole = [tuple(r)[:2] for r in spark.read.parquet(f"{scratch}/all").collect()]
    expected = {("b", 0), ("crawler", 8995), ("e", 10800), ("late", 3601), ("f", 50_000)}
    assert sorted(whole) == sorted((v, NOON + dt.timedelta(seconds=s)) for v, s in expected)
    batch = cart_reminders(accepted(decode_messages(
        spark.createDataFrame(sent, schemas.MESSAGE)))).collect()
    assert sorted(tuple(r)[:2] for r in batch) == sorted(whole)
    # What the restarted runs wrote so far came once and is part of the whole.
    restarted = [tuple(r)[:2] for r in spark.read.parquet(out).collect()]
    assert ("b", NOON) in restarted
    assert len(restarted) == len(set(restarted)) and set(restarted) <= set(whole)


# --- items clicked after a search

def _expected_term_items(rows):
    searches, clicks = collections.defaultdict(list), []
    for r in rows:
        route = brute.route(r["url"])
        if route == "search" and readable(brute.search_term(r["url"])):
            searches[r["visitor_id"]].append(
                (r["record_time"], r["message_time"], r["topic"], r["partition"], r["offset"],
                 readable(brute.search_term(r["url"]))))
        elif route == "click" and brute.item(r["url"]) is not None:
            clicks.append((r["visitor_id"], r["record_time"], brute.item(r["url"])))
    visitors = collections.defaultdict(list)
    for visitor, t, item in clicks:
        before = [s for s in searches[visitor]
                  if t - dt.timedelta(minutes=10) <= s[0] < t]
        if before:
            visitors[max(before)[-1], item].append(visitor)
    out, ranks = [], collections.Counter()
    for (term, item), found in sorted(visitors.items(),
                                      key=lambda e: (e[0][0], -len(e[1]), e[0][1])):
        ranks[term] += 1
        out.append((term, item, len(found), len(set(found)), ranks[term]))
    return out


def test_search_term_items(spark, folder):
    found = [tuple(r) for r in search.search_term_items(spark, folder).collect()]
    assert sorted(found) == sorted(_expected_term_items(_page_views(folder)))


def test_search_term_items_with_ties_and_a_crawler(spark, scratch):
    views = [("v", 0, "/m/search.html?s=Red+Shoe"), ("v", 0, "/m/search.html?s=blue"),
             ("v", 0, "/m/product.html?branduid=1"),      # not after its search
             ("v", 600, "/m/product.html?branduid=2"),    # ten minutes after
             ("v", 601, "/m/product.html?branduid=3"),
             ("w", 5, "/m/search.html?s=red%20shoe"), ("w", 6, "/m/search.html?s=%20"),
             ("w", 7, "/m/product.html?branduid=")]
    for second in range(0, 4000, 3):
        views += [("crawler", second, f"/m/search.html?s=t{second % 5}"),
                  ("crawler", second + 1, f"/m/product.html?branduid={second % 7}")]
    rows = [_message(n, *view) for n, view in enumerate(views)]
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(
        f"{scratch}/log_messages.parquet")
    found = [tuple(r) for r in search.search_term_items(spark, scratch).collect()]
    path = f"{scratch}/log_messages.parquet"
    assert sorted(found) == sorted(_expected_term_items(brute.decoded_rows(path)[0]))
    assert ("blue", "2", 1, 1, 1) in found and ("red shoe", "", 1, 1, 1) in found


# --- archive

def _expected_archive(folder, before):
    first, unnamed = {}, []
    for m in brute.load_messages(f"{folder}/log_messages.parquet"):
        order = (m["timestamp"], m["partition"], m["offset"])
        if m["value"] is None:
            unnamed.append(order)
        elif m["value"] not in first or order < first[m["value"]]:
            first[m["value"]] = order
    new, rejects = set(), len(unnamed)
    for value, order in first.items():
        row, _ = brute.decode(value, order[0])
        if row is None:
            rejects += 1
            continue
        new.add((row["visitor_id"], row["record_time"].replace(microsecond=0),
                 row["visit_count"], row["is_app"], row["is_mobile"], row["title"], row["url"],
                 row["referrer_url"], row["log_date"]))
    return collections.Counter(before) + collections.Counter(new - set(before)), rejects


def test_archiving_twice_adds_nothing(spark, folder, scratch):
    source = tables.history_source(folder)
    before = [tuple(r) for r in source.read(spark).collect()]
    expected, rejects = _expected_archive(folder, before)
    for _ in range(2):
        archive.archive_messages(spark, tables.raw_messages(spark, folder), source,
                                 f"{scratch}/added", f"{scratch}/rejected")
        after = archive.archived_history(spark, source, f"{scratch}/added").collect()
        assert collections.Counter(tuple(r) for r in after) == expected
        assert spark.read.parquet(f"{scratch}/rejected").count() == rejects
    rows = history.raw_log_archive_job(spark, folder).collect()
    assert collections.Counter(tuple(r) for r in rows) == expected


# --- JSON fields

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object",
         list: "array", type(None): "null"}


def _expected_fields(messages, source, known):
    seen = collections.defaultdict(list)
    for m in messages:
        try:
            found = json.loads((m["value"] or b"").decode())
        except ValueError:
            continue
        if isinstance(found, dict):
            for field in {*found, *known}:
                kind = KINDS[type(found[field])] if field in found else "absent"
                seen[field, kind].append(m["timestamp"])
    return [(source, field, kind, field in known, len(times), min(times), max(times))
            for (field, kind), times in seen.items()]


def test_field_profile_of_unusual_objects(spark):
    values = [b'{"a":1,"b":"x","a":null}', b'{"a":{"c":1},"b":[1,"2"]}', b'{"a":true,"":1.5}',
              b'{}', b'[]', b'[{"a":1}]', b'"a"', b'{"a":1} {"a":1}', b'{"a":1},{"_end":"26"}]',
              b'{"a":1', b'', None]
    rows = [(None, value, "t", 0, n, NOON, 0) for n, value in enumerate(values)]
    found = field_profile(spark.createDataFrame(rows, schemas.MESSAGE), ["a", "b"]).collect()
    expected = _expected_fields([{"value": v, "timestamp": NOON} for v in values], "", ["a", "b"])
    assert sorted(tuple(r) for r in found) == sorted(row[1:] for row in expected)


# --- visitors over all sources

def _all_views(spark, folder):
    stored = [(r["piwik_id"], r["time"], r["url"])
              for r in tables.history_source(folder).read(spark).collect()]
    logs = [(r["visitor_id"], r["record_time"], r["url"])
            for table in ("log_messages", "click_log_messages")
            for r in _page_views(folder, table)]
    return [v for v in stored if v[0] is not None], logs


def test_visitor_profiles(spark, folder):
    stored, logs = _all_views(spark, folder)
    views = collections.defaultdict(list)
    for visitor, t, url in {v for v in stored + logs if v[2] is not None}:
        views[visitor].append((t, url, brute.route(url)))
    expected = []
    for visitor, seen in views.items():
        times = [t for t, _, _ in seen]
        routes = collections.Counter(route for _, _, route in seen)
        items = collections.Counter(brute.item(url) for _, url, route in seen if route == "click")
        items.pop(None, None)
        top = min(items, key=lambda item: (-items[item], item)) if items else None
        expected.append((visitor, min(times), max(times), len({t.date() for t in times}),
                         len(seen), routes["click"], routes["search"], routes["order_complete"],
                         top))
    found = [tuple(r) for r in history.visitor_profile_job(spark, folder).collect()]
    assert sorted(found) == sorted(expected)


def test_unique_visitors_of_every_range(spark, folder):
    stored, _ = _all_views(spark, folder)
    views = collections.defaultdict(list)
    for visitor, t, _ in stored + [(r["visitor_id"], r["record_time"], r["url"])
                                   for r in _page_views(folder)]:
        views[t.date()].append(visitor)
    found = {(r[0], r[1]): (r[2], r[3])
             for r in estimates.unique_visitors_any_range(spark, folder).collect()}
    assert set(found) == {(a, b) for a in views for b in views if a <= b}
    for (first, last), (page_views, estimate) in found.items():
        seen = [v for day, visitors in views.items() if first <= day <= last for v in visitors]
        assert page_views == len(seen)
        assert abs(estimate - len(set(seen))) <= max(2, 0.05 * len(set(seen)))


def test_daily_summaries_count_a_repeated_load_once(spark, scratch):
    rows = [(f"v{n % 40}", NOON.date() + dt.timedelta(days=n % 3)) for n in range(600)]
    views = spark.createDataFrame(rows, "visitor_id string, day date")
    for load in ("monday", "tuesday", "tuesday"):
        store_daily_visitors(views, f"{scratch}/days", load)
    whole = unique_visitors_by_range(spark, f"{scratch}/days").orderBy(
        "first_day", F.desc("last_day")).first()
    assert whole["page_views"] == 1200 and abs(whole["est_visitors"] - 40) <= 2
