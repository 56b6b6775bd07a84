"""Message decoding: worked cases and a row-by-row check over whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.sources.messages import decode_clicks, decode_page_views
from tests import brute

# A page-view message made up for the test; the cases below corrupt it on purpose.
GOOD = ('{"piwikId":"u1","time":"2020-09-21 10:00:05","visitCount":3,"isApp":"0",'
        '"isMobile":"1","title":"운동화","url":"/m/product.html?branduid=10","urlref":null,'
        '"dateId":1600646400000}')
MSG_TIME = dt.datetime(2020, 9, 21, 10, 0, 7)


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "LogDataRaw", 0, i, MSG_TIME, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _decode(spark, values):
    good, bad = decode_page_views(_messages(spark, values))
    return ({r["offset"]: r for r in good.collect()},
            {r["offset"]: r["reason"] for r in bad.collect()})


def test_worked_messages(spark):
    values = [
        GOOD,
        GOOD.replace('"dateId":1600646400000', '"dateId":"2020-09-21"'),
        GOOD.replace('"visitCount":3,', ""),
        GOOD.replace('"time":"2020-09-21 10:00:05",', ""),
        GOOD.replace('"urlref":null', '"urlref":null,"extra":{"a":[1]}'),
        "{bad", "null", "", None,
        GOOD.replace("2020-09-21 10:00:05", "nope"),
        GOOD.replace('"url":"/m/product.html?branduid=10",', ""),
        GOOD.replace('"visitCount":3', '"visitCount":"3"'),
        GOOD.replace("2020-09-21 10:00:05", "2020-09-21T10:00:05Z"),
        GOOD.replace('"visitCount":3', '"visitCount":"3x"'),
        GOOD.replace('"url":"/m/product.html?branduid=10"', '"url":null'),
        "[1, 2]",
        GOOD + "x",
        GOOD + " \n",
        GOOD + GOOD, GOOD + "," + GOOD, GOOD + "x}", GOOD + ',{"_end":"1"}],{}', "{}",
        *[GOOD.replace('"/m/product.html?branduid=10"', url)
          for url in ("5", "true", '{"x":1}', '["a"]')],
        GOOD.replace('"/m/product.html?branduid=10"', '"5"'),
    ]
    good, bad = _decode(spark, values)
    assert good[0]["log_date"] == dt.date(2020, 9, 21)
    assert good[0]["event_time"] == dt.datetime(2020, 9, 21, 10, 0, 5)
    assert good[0]["record_time"] == good[0]["event_time"]
    assert good[0]["title"] == "운동화" and good[0]["referrer_url"] is None
    assert good[1]["log_date"] == dt.date(2020, 9, 21)
    assert good[2]["visit_count"] == 0
    assert good[3]["event_time"] is None and good[3]["record_time"] == MSG_TIME
    assert 4 in good
    assert bad[5] == "not_json" and bad[6] == "not_json" and bad[15] == "not_json"
    assert bad[7] == "empty" and bad[8] == "empty"
    assert bad[9] == "bad_field" and bad[12] == "bad_field" and bad[13] == "bad_field"
    assert bad[10] == "no_url" and bad[14] == "no_url"
    assert good[11]["visit_count"] == 3
    assert bad[16] == "not_json" and 17 in good
    assert [bad[i] for i in range(18, 22)] == ["not_json"] * 4
    assert [bad[i] for i in range(22, 27)] == ["no_url"] * 5
    assert good[27]["url"] == "5"
    assert set(good) | set(bad) == set(range(len(values)))
    assert not set(good) & set(bad)


def _compare_table(spark, path, click_fields):
    expected, expected_rejects = brute.decoded_rows(path, click_fields)
    messages = spark.read.schema(schemas.MESSAGE).parquet(path)
    good, bad = (decode_clicks if click_fields else decode_page_views)(messages)
    got = {(r["topic"], r["partition"], r["offset"]): r.asDict() for r in good.collect()}
    want = {(r["topic"], r["partition"], r["offset"]): r for r in expected}
    assert got.keys() == want.keys()
    for key, row in want.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col, got[key][col], value)
    got_bad = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in bad.collect()}
    assert got_bad == dict(expected_rejects)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_raw_log_matches_row_by_row_decoding(spark, data_dir, folder):
    _compare_table(spark, os.path.join(data_dir, folder, "log_messages.parquet"), False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_log_matches_row_by_row_decoding(spark, data_dir, folder):
    _compare_table(spark, os.path.join(data_dir, folder, "click_log_messages.parquet"), True)


def test_a_message_cannot_pass_for_its_own_end(spark):
    forged = '{"url":"x"},{"_end":"26"}]'  # states its own length; made up for the test
    assert _decode(spark, [forged]) == ({}, {0: "not_json"})


def test_decoding_has_no_python_udf(spark, small_tables):
    good, _ = decode_page_views(
        spark.read.schema(schemas.MESSAGE).parquet(f"{small_tables}/log_messages.parquet"))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert good.where(F.col("record_time").isNull()).count() == 0


def test_event_time_falls_back_to_message_time(spark):
    from shoplens.operators.windows import assign_event_time
    df = spark.createDataFrame(
        [(dt.datetime(2020, 9, 21, 10), MSG_TIME), (None, MSG_TIME)],
        "event_time timestamp, message_time timestamp")
    got = [r["record_time"] for r in assign_event_time(df).collect()]
    assert got == [dt.datetime(2020, 9, 21, 10), MSG_TIME]
