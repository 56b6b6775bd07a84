"""Loading the shop's tables from a folder of parquet files.

A tables folder holds one parquet dataset per table, named
``<table>.parquet``: ``log_messages`` (raw page-view topic),
``click_log_messages`` (click-log topic), ``logdata`` (stored history) and
``route_rules`` (routing rule lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.routing import click_log, route_pages, search_log, valid_clicks
from shoplens.sources.history import HistorySource
from shoplens.sources.messages import accepted, decode_messages, read_messages, rejected


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "log_messages"))


def click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "click_log_messages"))


def history_source(tables_dir: str) -> HistorySource:
    return HistorySource(kind="parquet", path=table_path(tables_dir, "logdata"))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted raw page views."""
    return accepted(decode_messages(raw_messages(spark, tables_dir)))


def raw_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected(decode_messages(raw_messages(spark, tables_dir)))


def routed_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_pages(page_views(spark, tables_dir))


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product clicks of the raw log, null items included."""
    return click_log(routed_page_views(spark, tables_dir))


def good_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product clicks of the raw log that carry an item id."""
    return valid_clicks(clicks(spark, tables_dir))


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_log(routed_page_views(spark, tables_dir))


def decoded_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted click-log messages, item and category as sent."""
    return accepted(decode_messages(click_messages(spark, tables_dir), with_click_fields=True),
                    with_click_fields=True)


def click_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected(decode_messages(click_messages(spark, tables_dir), with_click_fields=True))
