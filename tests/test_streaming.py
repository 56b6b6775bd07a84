"""Streaming jobs: file-by-file arrival, restarts from checkpoints, stream equals batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.items import COMPACT_EVERY
from shoplens.operators.routing import router_output
from shoplens.plans import matrix, ranking, routes, tables
from shoplens.streaming.common import folder_stream, table_stream
from shoplens.streaming.matrix import read_matrix, start_matrix_stream
from shoplens.streaming.pipeline import (PipelineLayout, run_pipeline_to_end, start_click_stages,
                                         start_router_stage)
from shoplens.streaming.ranking import merge_ranking_batch, read_ranking, start_live_ranking
from shoplens.streaming.deliveries import (keep_first_deliveries, read_deliveries,
                                          start_deduplication)
from shoplens.streaming.reports import run_report

DAY = dt.datetime(2020, 9, 21)


def _click_message(offset, clock, item, visitor="u1"):
    """A click-log message made up for the test."""
    t = DAY + dt.timedelta(hours=int(clock[:2]), minutes=int(clock[3:5]),
                           seconds=int(clock[6:]))
    record = {"piwikId": visitor, "time": t.strftime("%Y-%m-%d %H:%M:%S"), "visitCount": 1,
              "isApp": "0", "isMobile": "1", "title": "t",
              "url": f"/m/product.html?branduid={item}", "urlref": None,
              "dateId": 1600646400000, "itemId": item, "categoryId": None}
    return (None, json.dumps(record).encode(), "ClickLog", 0, offset, t, 0)


def _drop_file(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.parquet(
        os.path.join(folder, name))


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_live_ranking_file_by_file(spark, scratch):
    inbox, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    files = [
        [("10:00:00", "A"), ("10:01:00", "A"), ("10:02:00", "9"), ("10:03:00", "10"),
         ("10:04:00", "B")],
        [("10:30:00", "A")],
        [("10:59:59", "B"), ("11:00:00", "A")],
    ]
    expected = ['{"A":2,"10":1,"9":1}', '{"A":3,"10":1,"9":1}', '{"A":3,"B":2,"10":1}']
    offset = 0
    for i, clicks in enumerate(files):
        rows = []
        for clock, item in clicks:
            rows.append(_click_message(offset, clock, item))
            offset += 1
        _drop_file(spark, inbox, f"part{i}", rows)
        # Every run restarts from the checkpoint of the previous one.
        _run(start_live_ranking(spark, folder_stream(spark, inbox + "/*"), out, ckpt, n=3))
        docs = {r["window_start"]: r["document"] for r in read_ranking(spark, out).collect()}
        assert docs[DAY.replace(hour=10)] == expected[i]
    assert docs[DAY.replace(hour=11)] == '{"A":1}'
    published = spark.read.parquet(f"{out}/published").collect()
    assert {bytes(r["key"]).hex().upper() for r in published} >= {"414C4C00000174B01B1900"}


def _counts(spark, rows):
    """Running counts ``(hour, item, count)`` of one batch, made up for the test."""
    hours = [(DAY + dt.timedelta(hours=h), DAY + dt.timedelta(hours=h + 1), item, n)
             for h, item, n in rows]
    return spark.createDataFrame(hours, "window_start timestamp, window_end timestamp, "
                                        "item_id string, click_count bigint")


def test_live_ranking_survives_a_lost_batch(spark, scratch):
    table = f"{scratch}/ranking"

    def documents():
        return {r["window_start"].hour: r["document"] for r in read_ranking(spark, scratch).collect()}

    merge_ranking_batch(spark, _counts(spark, [(1, "A", 5), (1, "B", 4), (2, "A", 1)]), table, 0, 2)
    second = _counts(spark, [(1, "C", 5)])
    merge_ranking_batch(spark, second, table, 1, 2)
    want = {1: '{"A":5,"C":5}', 2: '{"A":1}'}
    assert documents() == want
    # The batch's files are lost before it counts as done; the stream sends it again.
    shutil.rmtree(f"{table}/first=1")
    merge_ranking_batch(spark, second, table, 1, 2)
    assert documents() == want
    # From time to time all batches are combined, and a batch sent again still fits in.
    for _ in range(2):
        merge_ranking_batch(spark, _counts(spark, [(2, "B", 9)]), table, COMPACT_EVERY, 2)
        assert documents() == {1: want[1], 2: '{"B":9,"A":1}'}
    merge_ranking_batch(spark, _counts(spark, [(1, "B", 6)]), table, COMPACT_EVERY + 1, 2)
    assert documents() == {1: '{"B":6,"A":5}', 2: '{"B":9,"A":1}'}


def test_all_jobs_close_the_last_matrix_windows(spark, scratch, small_tables):
    layout = PipelineLayout(f"{scratch}/out", f"{scratch}/ckpt")
    run_pipeline_to_end(spark, table_stream(spark, small_tables, "log_messages"), layout)
    _same(read_matrix(spark, layout.matrix_out).select("window_start", "document"),
          matrix.matrix_documents(spark, small_tables).select("window_start", "document"))
    _same(read_ranking(spark, layout.ranking_out).select("window_start", "document"),
          ranking.ranking_documents(spark, small_tables).select("window_start", "document"))


def test_matrix_stream_emits_each_window_once(spark, scratch):
    inbox, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    files = [
        [("10:00:10", "u1", "A"), ("10:00:20", "u1", "A"), ("10:00:30", "u1", "B"),
         ("10:01:00", "u2", "A")],
        [("10:01:50", "u2", "C")],
        [("10:00:40", "u2", "B")],
        [("10:02:00", "u3", "C")],
        [("10:00:50", "u3", "A")],
        [("10:10:00", "u9", "Z")],
    ]
    offset = 0
    seen = []
    for i, clicks in enumerate(files):
        rows = []
        for clock, visitor, item in clicks:
            rows.append(_click_message(offset, clock, item, visitor))
            offset += 1
        _drop_file(spark, inbox, f"part{i}", rows)
        _run(start_matrix_stream(spark, folder_stream(spark, inbox + "/*"), out, ckpt))
        if os.path.exists(f"{out}/matrix"):
            seen.append({r["window_start"].strftime("%H:%M"): r["document"]
                         for r in read_matrix(spark, out).collect()})
        else:
            seen.append({})
    assert seen[2] == {}
    assert seen[3] == {"09:59": '{"u1":{"A":2,"B":1},"u2":{"B":1}}'}
    assert seen[4] == seen[3]
    assert seen[5] == {
        "09:59": '{"u1":{"A":2,"B":1},"u2":{"B":1}}',
        "10:00": '{"u1":{"A":2,"B":1},"u2":{"A":1,"B":1,"C":1},"u3":{"A":1}}',
        "10:01": '{"u2":{"A":1,"C":1},"u3":{"C":1}}',
        "10:02": '{"u3":{"C":1}}',
    }
    # Each window is written by exactly one batch.
    batches = spark.read.parquet(f"{out}/matrix").groupBy("window_start").count()
    assert batches.where("count > 1").count() == 0


def _same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_linked_jobs_read_committed_clicks_only(spark, scratch, small_tables):
    layout = PipelineLayout(f"{scratch}/out", f"{scratch}/ckpt")
    _run(start_click_stages(spark, layout))  # before the router has written anything
    raw = table_stream(spark, small_tables, "log_messages")
    _run(start_router_stage(spark, raw, layout))
    # A file that a failed write left behind.
    spark.read.parquet(f"{layout.routes}/route=click").write.parquet(f"{scratch}/copy")
    for name in os.listdir(f"{scratch}/copy"):
        if name.endswith(".parquet"):
            shutil.copy(f"{scratch}/copy/{name}", f"{layout.routes}/route=click/left-{name}")
    _run(start_click_stages(spark, layout))
    _same(read_ranking(spark, layout.ranking_out).select("window_start", "document"),
          ranking.ranking_documents(spark, small_tables).select("window_start", "document"))


def _in_files(spark, tables_dir, table, folder, n=3):
    """The table cut by message time into ``n`` files, written one after the other."""
    messages = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    part = F.ntile(n).over(Window.orderBy("timestamp"))
    for i in range(1, n + 1):
        (messages.withColumn("part", part).where(F.col("part") == i).drop("part").coalesce(1)
         .write.mode("append").parquet(f"{folder}/{table}.parquet"))
    return folder


def test_router_over_several_files(spark, scratch, small_tables):
    folder = _in_files(spark, small_tables, "log_messages", scratch)
    _same(routes.router_job(spark, folder, max_files_per_trigger=1),
          router_output(tables.page_views(spark, small_tables)))


def test_click_jobs_over_several_files(spark, scratch, small_tables):
    """Every click on time counts; those past the grace may be left out."""
    folder = _in_files(spark, small_tables, "click_log_messages", scratch)
    clicks = tables.decoded_click_log(spark, small_tables).where("item_id IS NOT NULL")

    def check(got, keys, clicks, grace, *window):
        late = F.col("message_time") > F.col("w.end") + F.expr(f"INTERVAL {grace}")
        bounds = (clicks.withColumn("w", F.window("record_time", *window))
                  .groupBy(F.col("w.start").alias("window_start"), *keys)
                  .agg(F.count(F.when(~late, 1)).alias("low"), F.count("*").alias("high")))
        both = bounds.join(got, ["window_start", *keys], "full").fillna(0, ["low", "high", "n"])
        assert got.count() > 0
        assert both.where("n < low OR n > high").count() == 0

    live = matrix.click_matrix_job(spark, folder, max_files_per_trigger=1)
    assert live.groupBy("window_start").count().where("count > 1").count() == 0
    cells = (live.select("window_start", F.explode(F.from_json(
                 "document", "map<string,map<string,bigint>>")).alias("visitor_id", "items"))
             .select("window_start", "visitor_id", F.explode("items").alias("item_id", "n")))
    check(cells, ["visitor_id", "item_id"], clicks.where("visitor_id IS NOT NULL"), "1 MINUTE",
          "2 minutes", "1 minute")
    live = ranking.click_ranking_job(spark, folder, max_files_per_trigger=1)
    counts = live.select("window_start", F.explode(F.from_json(
        "document", "map<string,bigint>")).alias("item_id", "n"))
    check(counts, ["item_id"], clicks, "23 HOURS", "1 hour")


def _deduplicated(spark, scratch, inbox):
    out = os.path.join(scratch, "out")
    start_deduplication(folder_stream(spark, inbox + "/*", max_files_per_trigger=1), out,
                        os.path.join(scratch, "ckpt")).awaitTermination()
    return sorted((r["partition"], r["offset"]) for r in read_deliveries(spark, out).collect())


def test_streaming_dedup_keeps_earliest_copy(spark, scratch):
    t0 = dt.datetime(2020, 9, 21, 10)
    minute = dt.timedelta(minutes=1)
    inbox = os.path.join(scratch, "in")
    _drop_file(spark, inbox, "part0", [
        (None, b"v1", "LogDataRaw", 5, 1, t0 + 5 * minute, 0),
        (None, b"v1", "LogDataRaw", 2, 9, t0 + 20 * minute, 0),
        (None, b"v1", "LogDataRaw", 1, 3, t0 + 5 * minute, 0),
        (None, None, "LogDataRaw", 1, 4, t0, 0),
        (None, None, "LogDataRaw", 1, 5, t0, 0),
        (None, b"v2", "LogDataRaw", 3, 1, t0, 0),
        (None, b"v3", "LogDataRaw", 3, 2, t0 + 300 * minute, 0)])
    assert _deduplicated(spark, scratch, inbox) == [(1, 3), (1, 4), (1, 5), (3, 1), (3, 2)]
    # Long after 15:00 was seen: late rows, a null value, a copy, and an earlier copy of v3.
    _drop_file(spark, inbox, "part1", [
        (None, None, "LogDataRaw", 7, 1, t0 + 30 * minute, 0),
        (None, b"late", "LogDataRaw", 7, 2, t0 + 30 * minute, 0),
        (None, b"v1", "LogDataRaw", 7, 3, t0 + 40 * minute, 0),
        (None, b"v3", "LogDataRaw", 7, 4, t0 + 299 * minute, 0)])
    want = [(1, 3), (1, 4), (1, 5), (3, 1), (7, 1), (7, 2), (7, 4)]
    assert _deduplicated(spark, scratch, inbox) == want
    out = os.path.join(scratch, "out")
    batch = spark.read.parquet(inbox + "/part1*")
    keep_first_deliveries(batch, 1, out)  # the same batch again
    assert sorted((r["partition"], r["offset"])
                  for r in read_deliveries(spark, out).collect()) == want
    # A batch reads only the hours that its messages can repeat: other hours may be unreadable.
    kept_at_ten = f"{out}/batch=0/hour={int((t0 - dt.datetime(1970, 1, 1)).total_seconds()) // 3600}"
    for name in os.listdir(kept_at_ten):
        if name.endswith(".parquet"):
            with open(f"{kept_at_ten}/{name}", "wb") as broken:
                broken.write(b"made up for the test: no parquet")
            os.remove(f"{kept_at_ten}/.{name}.crc")
    later = spark.createDataFrame([(None, b"v3", "LogDataRaw", 8, 1, t0 + 330 * minute, 0)],
                                  schemas.MESSAGE)
    keep_first_deliveries(later, 2, out)
    assert spark.read.schema(schemas.MESSAGE).parquet(f"{out}/batch=2").count() == 0


def test_windowed_report_streams_equal_batch(spark, small_tables):
    from shoplens.operators import routing
    from shoplens.plans import streams
    views = tables.page_views(spark, small_tables)
    got = streams.streaming_route_counts(spark, small_tables)
    want = (routing.route_or_none(views)
            .groupBy(F.window("record_time", "10 minutes").alias("w"), "route")
            .agg(F.count("*").alias("page_views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "route", "page_views"))
    _same(got, want)

    got = streams.streaming_search_term_counts(spark, small_tables)
    searches = tables.searches(spark, small_tables).where(F.col("search_query").isNotNull())
    want = (searches.groupBy(F.window("record_time", "1 hour").alias("w"), "search_query")
            .agg(F.count("*").alias("searches"))
            .select(F.col("w.start").alias("window_start"), "search_query", "searches"))
    _same(got, want)


def test_streaming_sessions_close(spark, small_tables):
    from shoplens.plans import audience, streams
    got = streams.streaming_visitor_sessions(spark, small_tables)
    _same(got, audience.visitor_sessions(spark, small_tables))


def test_streaming_sessions_keep_an_exact_gap(spark, scratch):
    from shoplens.streaming.reports import decoded_stream, visitor_session_windows
    t0 = dt.datetime(2020, 9, 21, 10)

    def view(visitor, minutes, page):
        at = t0 + dt.timedelta(minutes=minutes)
        return json.dumps({"piwikId": visitor, "time": at.strftime("%Y-%m-%d %H:%M:%S"),
                           "url": f"http://m.shop.example/m/{page}"}).encode(), at

    # Made-up page views: "a" continues across an exact 30-minute gap and splits at a gap
    # one second longer; "z" arrives hours later and moves the watermark past "a".
    sent = [view("a", 0, "product.html?branduid=1"), view("a", 30, "basket.html"),
            view("a", 60 + 1 / 60, "order_complete.html"), view("z", 300, "index.html")]
    rows = [(None, value, "LogDataRaw", 0, i, at, 0) for i, (value, at) in enumerate(sent)]
    inbox = os.path.join(scratch, "in")
    _drop_file(spark, inbox, "part0", rows)
    sessions = visitor_session_windows(decoded_stream(folder_stream(spark, inbox + "/*")))
    got = run_report(spark, sessions, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", t0, t0 + dt.timedelta(minutes=30), 2, 1, False),
        ("a", t0 + dt.timedelta(minutes=60, seconds=1), t0 + dt.timedelta(minutes=60, seconds=1),
         1, 0, True)]


def test_item_table_merges_each_batch(spark, scratch, small_tables):
    from shoplens.operators.items import item_table, read_item_report
    from shoplens.plans import routes
    from shoplens.streaming.items import start_item_table
    inbox = os.path.join(scratch, "in")
    raw = spark.read.parquet(f"{small_tables}/log_messages.parquet")
    raw.where(F.col("partition") < 30).coalesce(1).write.parquet(f"{inbox}/part0")
    raw.where(F.col("partition") >= 30).coalesce(1).write.parquet(f"{inbox}/part1")
    table = os.path.join(scratch, "items")
    query = start_item_table(spark, folder_stream(spark, inbox + "/*", max_files_per_trigger=1),
                             table, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 1
    got = read_item_report(spark, table)
    want = item_table(routes.valid_clicks(spark, small_tables))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_table_stream_reads_file_and_folder_tables(spark, scratch, small_tables):
    raw = spark.read.parquet(f"{small_tables}/log_messages.parquet")
    folder_tables = os.path.join(scratch, "tables")
    raw.repartition(3).write.parquet(f"{folder_tables}/log_messages.parquet")
    for tables_dir in (small_tables, folder_tables):
        out = os.path.join(scratch, "copy-" + os.path.basename(tables_dir))
        query = (table_stream(spark, tables_dir, "log_messages").writeStream
                 .format("parquet").option("checkpointLocation", out + "-ckpt")
                 .trigger(availableNow=True).start(out))
        query.awaitTermination()
        assert spark.read.parquet(out).count() == raw.count()
