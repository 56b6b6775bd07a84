"""Message classification on generated payloads, against the plain-Python statement.

All payloads are made up by the test; truncated ones are corrupted on purpose.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens import schemas
from shoplens.sources.messages import decode_messages
from tests import brute

MSG_TIME = dt.datetime(2020, 9, 21, 12, 0, 0)

times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1))
    .map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["nope", "2020-09-22T10:50:27Z", "2020-02-30 10:00:00", "2020-9-1 1:2:3",
                     "2020-09-21 24:00:00", ""]),
    st.integers(min_value=0, max_value=10**10))
visit_counts = st.one_of(
    st.none(), st.integers(min_value=-10, max_value=10**6),
    st.integers(min_value=2**31, max_value=2**40),
    st.integers(min_value=0, max_value=99).map(str),
    st.sampled_from(["3x", "", " 3", "3.0", "-0"]), st.floats(min_value=0, max_value=10),
    st.booleans())
date_ids = st.one_of(
    st.none(), st.integers(min_value=0, max_value=4 * 10**12),
    st.integers(min_value=10**17, max_value=10**18),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 1, 1)).map(str),
    st.sampled_from(["2020-13-01", "2020-09-21T00:00:00", "20200921", "x"]),
    st.integers(min_value=0, max_value=4 * 10**12).map(str))
texts = st.one_of(st.none(), st.text(max_size=12))

payloads = st.fixed_dictionaries(
    {},
    optional={"piwikId": texts, "time": times, "visitCount": visit_counts, "isApp": texts,
              "isMobile": texts, "title": texts, "url": texts, "urlref": texts,
              "dateId": date_ids, "extra": st.integers()})


def _encode(payload, cut):
    text = json.dumps(payload, ensure_ascii=False, separators=(",", ":"))
    return text[:cut] if cut is not None and cut < len(text) else text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(payloads, st.one_of(st.none(), st.integers(min_value=0, max_value=60))),
                min_size=50, max_size=150))
def test_generated_messages(spark, batch):
    values = [_encode(p, cut).encode("utf-8") for p, cut in batch]
    rows = [(None, v, "LogDataRaw", 0, i, MSG_TIME, 0) for i, v in enumerate(values)]
    decoded = {r["offset"]: r for r in
               decode_messages(spark.createDataFrame(rows, schemas.MESSAGE)).collect()}
    for i, value in enumerate(values):
        row, reason = brute.decode(value, MSG_TIME)
        got = decoded[i]
        assert got["reason"] == reason, (value, got["reason"], reason)
        if row is not None:
            for col in ("visitor_id", "event_time", "visit_count", "title", "url",
                        "referrer_url", "log_date", "record_time"):
                assert got[col] == row[col], (value, col, got[col], row[col])
