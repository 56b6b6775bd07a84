"""Report queries checked against plain-Python versions over whole small tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.text import readable
from shoplens.plans import audience, estimates, ranking, routes, search
from tests import brute

EPOCH = dt.datetime(1970, 1, 1)


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    tables_dir = os.path.join(data_dir, request.param)
    rows, _ = brute.decoded_rows(f"{tables_dir}/log_messages.parquet")
    for r in rows:
        r["route"] = brute.route(r["url"])
        r["day"] = r["record_time"].date()
    return tables_dir, rows


def _clicks(rows):
    out = []
    for r in rows:
        if r["route"] == "click" and brute.item(r["url"]) is not None:
            out.append(dict(r, item_id=brute.item(r["url"]),
                            category_id=brute.category(r["url"])))
    return out


def test_daily_unique_visitors(spark, case):
    tables_dir, rows = case
    groups = collections.defaultdict(lambda: [set(), 0])
    for r in rows:
        if r["visitor_id"] is None:
            continue
        for route in (r["route"] or "none", "all"):
            g = groups[(r["day"], route)]
            g[0].add(r["visitor_id"])
            g[1] += 1
    want = {k: (len(v), n) for k, (v, n) in groups.items()}
    got = {(r["day"], r["route"]): (r["visitors"], r["page_views"])
           for r in audience.daily_unique_visitors(spark, tables_dir).collect()}
    assert got == want


def test_conversion_funnel(spark, case):
    tables_dir, rows = case
    per = collections.defaultdict(set)
    for r in rows:
        if r["visitor_id"] is not None and r["route"] is not None:
            per[(r["day"], r["visitor_id"])].add(r["route"])
    want = collections.defaultdict(lambda: [0] * 5)
    for (day, _), seen in per.items():
        w = want[day]
        w[0] += 1
        for i, route in enumerate(["click", "cart", "order_attempt", "order_complete"], 1):
            w[i] += route in seen
    got = {r["day"]: [r["visitors"], r["clicked"], r["carted"], r["attempted"], r["completed"]]
           for r in audience.conversion_funnel_daily(spark, tables_dir).collect()}
    assert got == dict(want)


def test_visitor_sessions(spark, case):
    tables_dir, rows = case
    by_visitor = collections.defaultdict(list)
    for r in rows:
        if r["visitor_id"] is not None:
            by_visitor[r["visitor_id"]].append(r)
    want = set()
    for v, rs in by_visitor.items():
        rs.sort(key=lambda r: r["record_time"])
        cur = None
        for r in rs:
            if cur is None or r["record_time"] - cur["end"] > dt.timedelta(minutes=30):
                if cur:
                    want.add((v, cur["start"], cur["end"], cur["n"], cur["c"], cur["o"]))
                cur = {"start": r["record_time"], "end": r["record_time"], "n": 0, "c": 0,
                       "o": False}
            cur["end"] = r["record_time"]
            cur["n"] += 1
            cur["c"] += r["route"] == "click"
            cur["o"] = cur["o"] or r["route"] == "order_complete"
        want.add((v, cur["start"], cur["end"], cur["n"], cur["c"], cur["o"]))
    got = {tuple(r) for r in audience.visitor_sessions(spark, tables_dir).collect()}
    assert got == want


def test_sessions_continue_across_time_buckets(spark):
    from shoplens.operators.sessions import sessionize
    base = dt.datetime(2020, 9, 21, 10, 0, 0)
    times = [0, 4, 9, 39, 69, 99.5, 129.5, 161]  # minutes; gaps of exactly 30 continue
    rows = [("v", base + dt.timedelta(minutes=m), False, m == 129.5) for m in times]
    df = spark.createDataFrame(rows, "visitor_id string, record_time timestamp, "
                                     "is_click boolean, is_order boolean")
    got = sorted(tuple(r) for r in sessionize(df, 30, bucket_minutes=5).collect())
    assert got == [("v", base, base + dt.timedelta(minutes=69), 5, 0, False),
                   ("v", base + dt.timedelta(minutes=99.5), base + dt.timedelta(minutes=129.5),
                    2, 0, True),
                   ("v", base + dt.timedelta(minutes=161), base + dt.timedelta(minutes=161),
                    1, 0, False)]


def test_search_click_through(spark, case):
    tables_dir, rows = case
    clicks = collections.defaultdict(list)
    for c in _clicks(rows):
        if c["visitor_id"] is not None:
            clicks[c["visitor_id"]].append(c["record_time"])
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        q = brute.search_term(r["url"]) if r["route"] == "search" else None
        if not q or r["visitor_id"] is None:
            continue
        t = r["record_time"]
        hit = any(t < c <= t + dt.timedelta(minutes=10) for c in clicks[r["visitor_id"]])
        want[q][0] += 1
        want[q][1] += hit
    got = {r["search_query"]: [r["searches"], r["followed"]]
           for r in audience.search_click_through(spark, tables_dir).collect()}
    assert got == dict(want)


def test_heavy_visitors(spark, case):
    tables_dir, rows = case
    counts = collections.Counter((_hour(r["record_time"]), r["visitor_id"])
                                 for r in rows if r["visitor_id"] is not None)
    totals = collections.Counter()
    per = collections.defaultdict(list)
    for (h, v), n in counts.items():
        totals[h] += n
        per[h].append((-n, v))
    want = set()
    for h, entries in per.items():
        for rank, (neg, v) in enumerate(sorted(entries)[:10], 1):
            want.add((h, rank, v, -neg, round(-neg / totals[h], 12)))
    got = {(r["window_start"], r["rank"], r["visitor_id"], r["page_views"], round(r["share"], 12))
           for r in audience.heavy_visitors_hourly(spark, tables_dir).collect()}
    assert got == want


def test_referrer_hosts(spark, case):
    tables_dir, rows = case

    def host(u):
        if u is None or "://" not in u:
            return None
        rest = u.split("://", 1)[1]
        for stop in "/?#":
            rest = rest.split(stop, 1)[0]
        return rest.lower()

    want = collections.Counter((r["day"], host(r["referrer_url"])) for r in rows)
    got = {(r["day"], r["host"]): r["page_views"]
           for r in audience.referrer_host_counts_daily(spark, tables_dir).collect()}
    assert got == dict(want)
    assert urlsplit  # the split rule differs from urlsplit on purpose (no port handling)


def test_client_mix(spark, case):
    tables_dir, rows = case

    def bucket(n):
        return "0" if n <= 0 else str(n) if n <= 9 else "10+"

    groups = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        g = groups[(r["day"], r["is_app"], r["is_mobile"], bucket(r["visit_count"]))]
        g[0] += 1
        if r["visitor_id"] is not None:
            g[1].add(r["visitor_id"])
    want = {k: (n, len(v)) for k, (n, v) in groups.items()}
    got = {(r["day"], r["is_app"], r["is_mobile"], r["visit_bucket"]):
           (r["page_views"], r["visitors"])
           for r in audience.client_mix_daily(spark, tables_dir).collect()}
    assert got == want


def _lags(rows):
    out = collections.defaultdict(list)
    for r in rows:
        if r["event_time"] is not None:
            out[r["event_time"]].append((r["message_time"] - r["event_time"]).total_seconds())
    return out


def test_message_lag(spark, case):
    tables_dir, rows = case
    want = collections.defaultdict(list)
    for et, lags in _lags(rows).items():
        want[_hour(et)].extend(lags)
    got = audience.message_lag_report(spark, tables_dir).collect()
    assert {r["window_start"] for r in got} == set(want)
    for r in got:
        lags = want[r["window_start"]]
        assert r["messages"] == len(lags)
        assert r["late_1m"] == sum(x > 60 for x in lags)
        assert r["late_23h"] == sum(x > 82_800 for x in lags)
        assert math.isclose(r["max_lag_seconds"], max(lags), abs_tol=1e-6)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_quantile_estimates(spark, case):
    tables_dir, rows = case
    per_day = collections.defaultdict(list)
    for et, lags in _lags(rows).items():
        per_day[et.date()].extend(lags)
    for r in estimates.approx_message_lag_quantiles(spark, tables_dir).collect():
        lags = per_day[r["day"]]
        assert r["messages"] == len(lags)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok([round(x, 6) for x in lags], q, round(r[name], 6)), (r, name)
    visits = collections.defaultdict(list)
    for r in rows:
        visits[r["day"]].append(r["visit_count"])
    for r in estimates.approx_visit_count_quantiles(spark, tables_dir).collect():
        assert r["page_views"] == len(visits[r["day"]])
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(visits[r["day"]], q, r[name])


def test_distinct_estimates(spark, case):
    tables_dir, rows = case
    hourly = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        if r["visitor_id"] is not None:
            h = hourly[_hour(r["record_time"])]
            h[0] += 1
            h[1].add(r["visitor_id"])
    for r in estimates.approx_hourly_unique_visitors(spark, tables_dir).collect():
        n, vs = hourly[r["window_start"]]
        assert r["page_views"] == n
        assert abs(r["est_visitors"] - len(vs)) <= max(0.05 * len(vs), 2)
    per_item = collections.defaultdict(lambda: [0, set()])
    for c in _clicks(rows):
        if c["visitor_id"] is not None:
            g = per_item[(c["day"], c["item_id"])]
            g[0] += 1
            g[1].add(c["visitor_id"])
    got = estimates.approx_item_daily_unique_visitors(spark, tables_dir).collect()
    assert {(r["day"], r["item_id"]) for r in got} == set(per_item)
    for r in got:
        n, vs = per_item[(r["day"], r["item_id"])]
        assert r["clicks"] == n
        assert abs(r["est_visitors"] - len(vs)) <= max(0.05 * len(vs), 2)


def test_heavy_hitter_estimates(spark, case):
    tables_dir, rows = case
    counts = collections.defaultdict(collections.Counter)
    for c in _clicks(rows):
        counts[_hour(c["record_time"])][c["item_id"]] += 1
    got = collections.defaultdict(dict)
    for r in estimates.approx_hourly_top_items(spark, tables_dir).collect():
        got[r["window_start"]][r["item_id"]] = r["est_count"]
    assert set(got) == set(counts)
    for w, reported in got.items():
        true = counts[w]
        total = sum(true.values())
        assert len(reported) <= 20
        for item, est in reported.items():
            assert true[item] <= est <= true[item] + 0.001 * total
        twentieth = sorted(true.values(), reverse=True)[:20][-1]
        for item, n in true.items():
            if n > twentieth + 0.001 * total:
                assert item in reported


def test_search_terms(spark, case):
    tables_dir, rows = case
    counts = collections.Counter()
    for r in rows:
        q = brute.search_term(r["url"]) if r["route"] == "search" else None
        if q:
            counts[(_hour(r["record_time"]), q)] += 1
    per = collections.defaultdict(list)
    for (h, q), n in counts.items():
        per[h].append((-n, q))
    want = {(h, rank, q, -neg) for h, e in per.items()
            for rank, (neg, q) in enumerate(sorted(e)[:20], 1)}
    got = {tuple(r) for r in search.hourly_top_search_terms(spark, tables_dir).collect()}
    assert got == want


def test_readable_terms():
    assert readable("%EB%A7%A4+Loafers") == "매 loafers"
    assert readable("  Red%20%20HAT ") == "red hat"
    assert readable("100%") == "100%" and readable("%zz") == "%zz"
    assert readable("café") == "café"
    assert readable("+") == ""
    assert readable("%FF") == "%ff" and readable("%FE") == "%fe" and readable("a%ffb%20c") == "a%ffb c"


def test_decoded_search_terms(spark, case):
    tables_dir, rows = case
    groups = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        q = brute.search_term(r["url"]) if r["route"] == "search" else None
        if q is None or not readable(q):
            continue
        g = groups[(r["day"], readable(q))]
        g[0] += 1
        g[1].add(q)
    want = {k: (n, len(v)) for k, (n, v) in groups.items()}
    got = {(r["day"], r["term"]): (r["searches"], r["raw_forms"])
           for r in search.decoded_search_term_counts(spark, tables_dir).collect()}
    assert got == want


def test_item_reports(spark, case):
    tables_dir, rows = case
    clicks = _clicks(rows)
    latest = {}
    for c in clicks:
        k = (c["record_time"], c["message_time"], c["partition"], c["offset"])
        cur = latest.get(c["item_id"])
        if cur is None or k > cur[0]:
            latest[c["item_id"]] = (k, c["title"])
    got = {r["item_id"]: r for r in ranking.latest_item_titles(spark, tables_dir).collect()}
    assert set(got) == set(latest)
    for item, (_, title) in latest.items():
        times = [c["record_time"] for c in clicks if c["item_id"] == item]
        assert got[item]["title"] == title
        assert (got[item]["first_seen"], got[item]["last_seen"], got[item]["clicks"]) == \
            (min(times), max(times), len(times))

    per = collections.defaultdict(collections.Counter)
    for c in clicks:
        if c["category_id"] is not None:
            per[c["item_id"]][c["category_id"]] += 1
    want = {}
    for item, cats in per.items():
        best = sorted(cats.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[item] = (best[0], best[1], len(cats))
    got = {r["item_id"]: (r["category_id"], r["clicks"], r["categories"])
           for r in ranking.item_first_category(spark, tables_dir).collect()}
    assert got == want


def test_category_reports(spark, case):
    tables_dir, rows = case
    clicks = _clicks(rows)
    hourly = collections.Counter((_hour(c["record_time"]), c["category_id"]) for c in clicks)
    got = {(r["window_start"], r["category_id"]): r["click_count"]
           for r in ranking.hourly_category_counts(spark, tables_dir).collect()}
    assert got == dict(hourly)
    daily = collections.Counter((c["day"], c["category_id"]) for c in clicks
                                if c["category_id"] is not None)
    per = collections.defaultdict(list)
    for (d, cat), n in daily.items():
        per[d].append((-n, cat))
    want = {(d, rank, cat, -neg) for d, e in per.items()
            for rank, (neg, cat) in enumerate(sorted(e)[:10], 1)}
    got = {tuple(r) for r in ranking.daily_top_categories(spark, tables_dir).collect()}
    assert got == want


def test_click_quality(spark, case):
    tables_dir, rows = case
    want = collections.defaultdict(lambda: [0] * 5)
    for r in rows:
        if r["route"] != "click":
            continue
        item, cat = brute.item(r["url"]), brute.category(r["url"])
        w = want[r["day"]]
        w[0] += 1
        w[1] += item is None
        w[2] += item == ""
        w[3] += cat is None
        w[4] += r["visitor_id"] is None
    got = {r["day"]: list(r)[1:] for r in routes.click_quality_report(spark, tables_dir).collect()}
    assert got == dict(want)


def test_rank_changes(spark, case):
    tables_dir, _ = case
    top = {(r["window_start"], r["item_id"]): r["rank"]
           for r in ranking.hourly_top_items(spark, tables_dir).collect()}
    got = ranking.ranking_rank_changes(spark, tables_dir).collect()
    assert len(got) == len(top)
    for r in got:
        prev = top.get((r["window_start"] - dt.timedelta(hours=1), r["item_id"]))
        assert r["previous_rank"] == prev
        assert r["change"] == (None if prev is None else prev - r["rank"])


def test_item_table_merge_equals_whole(spark, small_tables, scratch, monkeypatch):
    from shoplens.operators import items
    from shoplens.operators.items import (add_item_batch, item_rows, merge_item_tables,
                                          read_item_report)
    clicks = routes.valid_clicks(spark, small_tables)
    early = clicks.where(F.col("offset") % 2 == 0)
    late = clicks.where(F.col("offset") % 2 == 1)
    merged = merge_item_tables(item_rows(early), item_rows(late)).select(
        "item_id", "title", "first_seen", "last_seen", "clicks")
    whole = ranking.latest_item_titles(spark, small_tables)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    table = os.path.join(scratch, "items")
    monkeypatch.setattr(items, "COMPACT_EVERY", 2)
    third = F.col("offset") % 3 == 0
    # Batch 2 is combined with those before it; batches 1 and 2 are retried.
    for batch_id, part in [(0, early), (1, late.where(third)), (1, late.where(third)),
                           (2, late.where(~third)), (2, late.where(~third)),
                           (3, late.where("false"))]:
        add_item_batch(spark, table, part, batch_id)
    stored = read_item_report(spark, table)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0


def test_cart_abandonment(spark, case):
    tables_dir, rows = case
    per = collections.defaultdict(set)
    for r in rows:
        if r["visitor_id"] is not None and r["route"] is not None:
            per[(r["day"], r["visitor_id"])].add(r["route"])
    want = collections.defaultdict(lambda: [0, 0])
    for (day, _), seen in per.items():
        if "cart" in seen:
            want[day][0] += 1
            want[day][1] += "order_complete" in seen
    got = {r["day"]: [r["carted"], r["completed"]]
           for r in audience.cart_abandonment_daily(spark, tables_dir).collect()}
    assert got == dict(want)


def test_item_conversion_rates(spark, case):
    tables_dir, rows = case
    by_visitor = collections.defaultdict(list)
    for r in rows:
        if r["visitor_id"] is not None:
            by_visitor[r["visitor_id"]].append(r)
    clickers = collections.defaultdict(set)
    converted = collections.defaultdict(set)
    for v, rs in by_visitor.items():
        rs.sort(key=lambda r: r["record_time"])
        sessions, last = [], None
        for r in rs:
            if last is None or r["record_time"] - last > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(r)
            last = r["record_time"]
        for session in sessions:
            ordered = any(r["route"] == "order_complete" for r in session)
            for r in session:
                item = brute.item(r["url"]) if r["route"] == "click" else None
                if item is not None:
                    clickers[item].add(v)
                    if ordered:
                        converted[item].add(v)
    want = {i: (len(vs), len(converted[i])) for i, vs in clickers.items()}
    got = {r["item_id"]: (r["clickers"], r["converted"])
           for r in audience.item_conversion_rates(spark, tables_dir).collect()}
    assert got == want


def _first(values):
    """Smallest tuple with nulls ordered first."""
    return min(values, key=lambda t: tuple((v is not None, v) for v in t))


def test_referrer_funnel(spark, case):
    tables_dir, rows = case

    def host(u):
        if u is None or "://" not in u:
            return None
        rest = u.split("://", 1)[1]
        for stop in "/?#":
            rest = rest.split(stop, 1)[0]
        return rest.lower()

    per = collections.defaultdict(list)
    for r in rows:
        if r["visitor_id"] is not None and r["route"] is not None:
            per[(r["day"], r["visitor_id"])].append(r)
    want = collections.defaultdict(lambda: [0] * 5)
    for (day, _), views in per.items():
        entry = _first([(v["record_time"], v["partition"], v["offset"], host(v["referrer_url"]))
                        for v in views])[3]
        seen = {v["route"] for v in views}
        w = want[(day, entry)]
        w[0] += 1
        for i, route in enumerate(["click", "cart", "order_attempt", "order_complete"], 1):
            w[i] += route in seen
    got = {(r["day"], r["entry_host"]): [r["visitors"], r["clicked"], r["carted"],
                                         r["attempted"], r["completed"]]
           for r in audience.referrer_funnel_daily(spark, tables_dir).collect()}
    assert got == dict(want)
    funnel = {r["day"]: r["visitors"]
              for r in audience.conversion_funnel_daily(spark, tables_dir).collect()}
    by_day = collections.Counter()
    for (day, _), w in want.items():
        by_day[day] += w[0]
    assert dict(by_day) == funnel


def _late_corrections(clicks, n):
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for c in clicks:
        start = _hour(c["record_time"])
        end = start + dt.timedelta(hours=1)
        k = counts[(start, c["item_id"])]
        k[0] += 1
        msg = c["message_time"]
        k[1] += msg is not None and msg < end
        k[2] += msg is not None and msg >= end + dt.timedelta(hours=23)
    hours = sorted({h for h, _ in counts})
    out = {}
    for h in hours:
        items = {i: v for (hh, i), v in counts.items() if hh == h}
        final = sorted(items, key=lambda i: (-items[i][0], i))[:n]
        closing = sorted((i for i in items if items[i][1] > 0),
                         key=lambda i: (-items[i][1], i))[:n]
        entered = len(set(final) - set(closing))
        left = len(set(closing) - set(final))
        both = set(final) & set(closing)
        moved = sum(final.index(i) != closing.index(i) for i in both)
        recounted = sum(items[i][0] != items[i][1] for i in both)
        if entered + left + moved + recounted:
            total = sum(v[0] for v in items.values())
            late = total - sum(v[1] for v in items.values())
            out[h] = (total, late, sum(v[2] for v in items.values()), entered, left, moved,
                      recounted)
    return out


def _correction_rows(df):
    return {r["window_start"]: (r["clicks"], r["late_clicks"], r["late_after_grace"],
                                r["items_entered"], r["items_left"], r["items_moved"],
                                r["items_recounted"])
            for r in df.collect()}


def test_ranking_late_corrections(spark, case):
    tables_dir, rows = case
    want = _late_corrections(_clicks(rows), 100)
    assert _correction_rows(ranking.ranking_late_corrections(spark, tables_dir)) == want


def test_ranking_late_corrections_built_log(spark, scratch):
    # Made-up page-view messages: one hour corrected by late and very late clicks,
    # one hour without late clicks, plus a click without item, a redelivered copy
    # and a message that is not JSON.
    hour = dt.datetime(2020, 9, 21, 10, 0, 0)

    def click(item, minute, delivered):
        url = f"http://m.shop.example/m/product.html?branduid={item}&xcode=7"
        if item is None:
            url = "http://m.shop.example/m/product.html?xcode=7"
        event = hour + dt.timedelta(minutes=minute)
        value = ('{"piwikId":"v1","time":"%s","url":"%s"}'
                 % (event.strftime("%Y-%m-%d %H:%M:%S"), url)).encode()
        return value, event + delivered

    on_time, late = dt.timedelta(seconds=5), dt.timedelta(minutes=90)
    very_late = dt.timedelta(days=1, hours=2)
    sent = ([click("A", 5, on_time)] * 3 + [click("B", 10, on_time)] * 2
            + [click("B", 20, late)] * 2 + [click("C", 30, very_late)] * 4
            + [click("E", 40, on_time)] * 2 + [click(None, 41, late)]
            + [click("D", 125, on_time)] + [(b"{not json", hour)])
    rows = [(None, value, "LogDataRaw", 0, i, at, 0) for i, (value, at) in enumerate(sent)]
    spark.createDataFrame(rows, schemas.MESSAGE).write.parquet(f"{scratch}/log_messages.parquet")
    got = _correction_rows(ranking.ranking_late_corrections(spark, scratch, n=2))
    # Closing list: A 3, B 2 (B before E on the tie).  Final list: B 4, C 4.
    assert got == {hour: (13, 6, 4, 1, 1, 1, 1)}


def test_trending_items(spark, case):
    tables_dir, rows = case
    counts = collections.Counter((_hour(c["record_time"]), c["item_id"]) for c in _clicks(rows))
    per_hour = collections.defaultdict(list)
    for (hour, item), n in counts.items():
        before = counts.get((hour - dt.timedelta(days=1), item), 0)
        if n - before > 0:
            per_hour[hour].append((-(n - before), -n, item, n, before))
    want = set()
    for hour, entries in per_hour.items():
        for rank, (_, _, item, n, before) in enumerate(sorted(entries)[:20], 1):
            want.add((hour, rank, item, n, before, n - before))
    got = {(r["window_start"], r["rank"], r["item_id"], r["click_count"], r["previous_clicks"],
            r["rise"]) for r in ranking.trending_items_hourly(spark, tables_dir).collect()}
    assert got == want
    assert any(w[4] > 0 for w in want)
