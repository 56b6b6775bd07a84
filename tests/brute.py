"""Plain-Python statement of the decoding, routing and URL rules.

Used by the tests as an independent, row-by-row version of what the Spark
operators compute over whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INT_RE = re.compile(r"-?[0-9]+")
RULES = [("m/product.html", "click"), ("m/order.html", "order_attempt"),
         ("m/order_complete.html", "order_complete"), ("m/basket.html", "cart"),
         ("m/search.html", "search")]
EPOCH = dt.date(1970, 1, 1)


def _time(v):
    if not isinstance(v, str) or not TIME_RE.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and INT_RE.fullmatch(v):
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    return None


def _from_millis(ms):
    try:
        return EPOCH + dt.timedelta(days=ms // 86_400_000)
    except OverflowError:
        return None


def _date(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return _from_millis(v)
    if isinstance(v, str) and INT_RE.fullmatch(v):
        return _from_millis(int(v))
    if isinstance(v, str) and DATE_RE.fullmatch(v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def decode(value: bytes | None, message_time, click_fields=False):
    """``(row, None)`` for an accepted message, ``(None, reason)`` otherwise."""
    if value is None or len(value) == 0:
        return None, "empty"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    t, vc, di = obj.get("time"), obj.get("visitCount"), obj.get("dateId")
    et, vcount, ld = _time(t), _int(vc), _date(di)
    if (t is not None and et is None) or (vc is not None and vcount is None) \
            or (di is not None and ld is None):
        return None, "bad_field"
    if not isinstance(obj.get("url"), str):
        return None, "no_url"
    row = {
        "visitor_id": obj.get("piwikId"), "event_time": et,
        "visit_count": vcount if vcount is not None else 0,
        "is_app": obj.get("isApp"), "is_mobile": obj.get("isMobile"),
        "title": obj.get("title"), "url": obj.get("url"), "referrer_url": obj.get("urlref"),
        "log_date": ld, "message_time": message_time,
        "record_time": et if et is not None else message_time,
    }
    if click_fields:
        row["item_id"] = obj.get("itemId")
        row["category_id"] = obj.get("categoryId")
    return row, None


def route(url):
    for marker, name in RULES:
        if marker in url:
            return name
    return None


def after_marker(url, marker, stops):
    if url is None or marker not in url:
        return None
    value = url[url.index(marker) + len(marker):]
    cut = value.find(marker)
    if cut >= 0:
        value = value[:cut]
    for stop in stops:
        cut = value.find(stop)
        if cut >= 0:
            value = value[:cut]
    return value


def item(url):
    return after_marker(url, "branduid=", ["&", "#"])


def category(url):
    return after_marker(url, "xcode=", ["&"])


def search_term(url):
    return after_marker(url, "s=", ["&"])


def load_messages(path):
    """Message rows with naive-UTC timestamps."""
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        ts = r["timestamp"]
        if ts is not None and ts.tzinfo is not None:
            r["timestamp"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def decoded_rows(path, click_fields=False):
    out, rejects = [], []
    for m in load_messages(path):
        row, reason = decode(m["value"], m["timestamp"], click_fields)
        pos = (m["topic"], m["partition"], m["offset"])
        if row is None:
            rejects.append((pos, reason))
        else:
            row.update(topic=pos[0], partition=pos[1], offset=pos[2])
            out.append(row)
    return out, rejects
