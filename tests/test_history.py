"""Stored history: day extraction (parquet and JDBC), normalisation, replay and backfills."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import history as history_plans
from shoplens.sources.history import HistorySource, extract_log_days, extract_logs_since
from shoplens.sources.messages import decode_page_views
from tests import brute

TIMES = ["2020-09-19 23:59:59", "2020-09-20 00:00:00", "2020-09-20 12:00:00",
         "2020-09-21 00:00:00", "2020-09-21 23:59:59", "2020-09-22 00:00:00"]
IN_DAYS = [False, True, True, True, True, False]
IN_SINCE = [False, False, True, True, True, True]


def _rows():
    """History rows made up for the test, placed around two midnights."""
    out = []
    for i, t in enumerate(TIMES):
        moment = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        out.append((f"v{i}", moment, None if i == 2 else i, "0", "1", f"title {i}",
                    f"/m/product.html?branduid={i}", None, moment.date()))
    return out


def _check(spark, source):
    days = {r["piwik_id"] for r in extract_log_days(spark, source, dt.date(2020, 9, 21), 1)
            .collect()}
    since = {r["piwik_id"] for r in extract_logs_since(spark, source, dt.datetime(2020, 9, 20))
             .collect()}
    assert days == {f"v{i}" for i, keep in enumerate(IN_DAYS) if keep}
    assert since == {f"v{i}" for i, keep in enumerate(IN_SINCE) if keep}


def test_day_slices_over_parquet(spark, scratch):
    path = os.path.join(scratch, "logdata.parquet")
    spark.createDataFrame(_rows(), schemas.HISTORY_ROW).write.parquet(path)
    _check(spark, HistorySource(kind="parquet", path=path))


def test_time_ranges_quote_the_column_as_the_database_does(spark):
    def text(url):
        return HistorySource(kind="jdbc", url=url).range_predicate(
            spark, dt.datetime(2020, 9, 21), dt.datetime(2020, 9, 22))

    assert text("jdbc:mysql://db/shop") == ("`time` >= {ts '2020-09-21 00:00:00'} "
                                            "AND `time` < {ts '2020-09-22 00:00:00'}")
    assert text("jdbc:postgresql://db/shop").startswith('"time" >=')


def test_day_slices_over_jdbc(spark):
    url = "jdbc:derby:memory:shoplens_history;create=true"
    spark.createDataFrame(_rows(), schemas.HISTORY_ROW).write.mode("overwrite").jdbc(
        url, "logdata", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    source = HistorySource(kind="jdbc", url=url, table="logdata",
                           properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    _check(spark, source)
    # One partition per hour of each day: the predicates reach the database.
    days = extract_log_days(spark, source, dt.date(2020, 9, 21), 1)
    assert days.rdd.getNumPartitions() == 48
    whole_days = source.read_days(spark, [(dt.datetime(2020, 9, 20), dt.datetime(2020, 9, 21)),
                                          (dt.datetime(2020, 9, 21), dt.datetime(2020, 9, 22))],
                                  slices_per_day=1)
    assert whole_days.rdd.getNumPartitions() == 2
    assert whole_days.count() == days.count() == sum(IN_DAYS)


def test_parquet_day_filters_reach_the_scan(spark, small_tables):
    df = history_plans.extract_log_days(spark, small_tables)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                                "formatted")
    # Both days, as one disjunction of ranges, are handed to the parquet reader.
    assert ("PushedFilters: [Or(And(GreaterThanOrEqual(time,2020-09-20 00:00:00.0),"
            "LessThan(time,2020-09-21 00:00:00.0)),And(GreaterThanOrEqual(time,"
            "2020-09-21 00:00:00.0),LessThan(time,2020-09-22 00:00:00.0)))]") in plan
    assert plan.split("\n\n")[0].count("Scan parquet") == 1


def _history(tables_dir):
    rows = pq.read_table(f"{tables_dir}/logdata.parquet").to_pylist()
    for r in rows:
        if r["time"] is not None and r["time"].tzinfo is not None:
            r["time"] = r["time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalize_and_replay_round_trip(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    normalized = history_plans.normalize_history_rows(spark, tables_dir).collect()
    raw = _history(tables_dir)
    assert len(normalized) == len(raw)
    want = collections.Counter(
        (r["piwik_id"], r["time"], r["visit_cnt"] if r["visit_cnt"] is not None else 0,
         r["title"], r["url"], r["urlref"], r["date_id"]) for r in raw)
    got = collections.Counter(
        (r["visitor_id"], r["event_time"], r["visit_count"], r["title"], r["url"],
         r["referrer_url"], r["log_date"]) for r in normalized)
    assert got == want

    replay = history_plans.history_replay_job(spark, tables_dir, dt.date(2020, 9, 21), 21)
    assert replay.where(F.col("key").isNotNull()).count() == 0
    messages = replay.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("LogDataRaw").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(dt.datetime(2020, 10, 1)).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    decoded, rejects = decode_page_views(messages)
    assert rejects.where(F.col("reason") != "no_url").count() == 0
    back = collections.Counter(
        (r["visitor_id"], r["event_time"], r["visit_count"], r["title"], r["url"],
         r["referrer_url"], r["log_date"]) for r in decoded.collect())
    in_range = collections.Counter(
        (r["piwik_id"], r["time"], r["visit_cnt"] if r["visit_cnt"] is not None else 0,
         r["title"], r["url"], r["urlref"], r["date_id"]) for r in raw
        if r["url"] is not None and dt.datetime(2020, 8, 31) <= r["time"] < dt.datetime(2020, 9, 22))
    assert back == in_range
    first = json.loads(replay.first()["value"])
    assert list(first) == ["piwikId", "time", "visitCount", "isApp", "isMobile", "title", "url",
                           "urlref", "dateId"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_backfills(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    counts, cells = collections.Counter(), collections.Counter()
    for r in _history(tables_dir):
        if r["url"] is None or r["time"] is None or brute.route(r["url"]) != "click":
            continue
        item = brute.item(r["url"])
        if item is None:
            continue
        t = r["time"]
        counts[(t.replace(minute=0, second=0), item)] += 1
        if r["piwik_id"] is not None:
            start = t.replace(second=0)
            for back in (0, 1):
                cells[(start - dt.timedelta(minutes=back), r["piwik_id"], item)] += 1
    per = collections.defaultdict(list)
    for (w, item), n in counts.items():
        per[w].append((-n, item))
    want = {(w, rank, item, -neg) for w, e in per.items()
            for rank, (neg, item) in enumerate(sorted(e)[:100], 1)}
    got = {(r["window_start"], r["rank"], r["item_id"], r["click_count"])
           for r in history_plans.history_hourly_ranking(spark, tables_dir).collect()}
    assert got == want
    got_cells = {(r["window_start"], r["visitor_id"], r["item_id"]): r["click_count"]
                 for r in history_plans.history_matrix_backfill(spark, tables_dir).collect()}
    assert got_cells == dict(cells)


def test_click_backfill_messages(spark, small_tables):
    out = history_plans.history_click_backfill(spark, small_tables).collect()
    assert out
    for r in out:
        record = json.loads(r["value"])
        assert bytes(r["key"]).decode() == record["url"]
        assert record["itemId"] == brute.item(record["url"])
        assert record["categoryId"] == brute.category(record["url"])
        assert brute.route(record["url"]) == "click"


def test_backfill_and_publish_write_messages(spark, small_tables, scratch):
    from shoplens.plans import ranking
    from shoplens.sources.encode import backfill_raw, publish_windows
    from shoplens.sources.history import normalize_history_rows
    rows = history_plans.extract_log_days(spark, small_tables)
    raw_path = os.path.join(scratch, "raw")
    backfill_raw(normalize_history_rows(rows), "parquet", {}, raw_path)
    written = spark.read.parquet(raw_path)
    assert written.count() == rows.count()
    assert written.where(F.col("key").isNotNull()).count() == 0
    docs = ranking.ranking_documents(spark, small_tables)
    out = os.path.join(scratch, "published")
    publish_windows(docs, "parquet", {}, out)
    published = spark.read.parquet(out)
    want = ranking.ranking_messages(spark, small_tables)
    assert published.exceptAll(want).count() == 0 and want.exceptAll(published).count() == 0
