"""Check page captures against the entries of dated URL lists that held when they were fetched.

A list adds and removes hosts over time.  Each addition holds until the next
change of that host on that list, and a capture is judged by the entries whose
interval contains its fetch time.  An entry covers its host and all hosts
below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import write_scratch

HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without port and final dot; null if it has none."""
    host = F.regexp_replace(F.regexp_extract(F.lower(url), HOST, 1), r"\.+$", "")
    return F.when(host != "", host)


def covering_hosts(host: Column) -> Column:
    """The host itself and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``host``, ``valid_from`` and ``valid_to`` of every addition.

    ``entries`` has list_name, host, action (``add`` or ``remove``) and since.
    ``valid_to`` is excluded, and null while the entry still holds.  Of changes at
    the same moment a removal wins.  Rows with a null host or time are left out.
    """
    changes = (entries.where(F.col("host").isNotNull() & F.col("since").isNotNull())
               .groupBy("list_name", F.lower("host").alias("host"), "since")
               .agg(F.max("action").alias("action")))
    later = Window.partitionBy("list_name", "host").orderBy("since")
    return (changes.withColumn("valid_to", F.lead("since").over(later))
            .where(F.col("action") == "add")
            .select("list_name", "host", F.col("since").alias("valid_from"), "valid_to"))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``blocked`` and ``lists``, the lists that hold it.

    ``captures`` has ``url`` and ``fetched_at``; its other columns stay.
    Without a host or a fetch time a capture is on no list.
    """
    intervals, _ = write_scratch(validity_intervals(entries), "intervals")
    # Lists are looked up once per host and fetch time, however many pages share them.
    moments = (captures.select(url_host(F.col("url")).alias("_host"),
                               F.col("fetched_at").alias("_at")).dropna().distinct()
               .select("*", F.explode(covering_hosts(F.col("_host"))).alias("_cover")))
    active = (moments.join(intervals, (F.col("_cover") == F.col("host"))
                           & (F.col("_at") >= F.col("valid_from"))
                           & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
              .groupBy("_host", "_at").agg(F.array_sort(F.collect_set("list_name")).alias("_lists")))
    active, _ = write_scratch(active, "active")
    found = captures.select(F.struct("*").alias("_row"), url_host(F.col("url")).alias("_page_host"),
                            F.col("fetched_at").alias("_page_at"))
    joined = found.join(active, (F.col("_page_host") == F.col("_host"))
                        & (F.col("_page_at") == F.col("_at")), "left")
    kept = [F.col("_row")[c].alias(c) for c in captures.columns
            if c not in ("host", "blocked", "lists")]
    return joined.select(*kept, F.col("_page_host").alias("host"),
                         F.col("_lists").isNotNull().alias("blocked"),
                         F.coalesce(F.array_join("_lists", ","), F.lit("")).alias("lists"))
