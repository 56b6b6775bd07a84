"""Plan shapes: JVM-only batch plans, one JSON parse per message, pruned scans."""

from __future__ import annotations

import pytest

from shoplens.plans import audience, estimates, history, matrix, ranking, routes, search
from shoplens.sources.messages import accepted, decode_messages, read_messages, rejected
from shoplens.streaming.router import routed_messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_QUERIES = [
    
    routes.router_job, routes.route_counts_daily,
    routes.click_quality_report, ranking.hourly_top_items, ranking.ranking_documents,
    ranking.click_ranking_job, ranking.latest_item_titles, ranking.item_first_category,
    ranking.ranking_rank_changes, matrix.matrix_documents, matrix.visitor_item_vectors,
    matrix.click_matrix_job, history.history_replay_job, history.history_hourly_ranking,
    history.history_matrix_backfill, audience.daily_unique_visitors, audience.visitor_sessions,
    audience.search_click_through, audience.heavy_visitors_hourly, audience.client_mix_daily,
    audience.message_lag_report, estimates.approx_hourly_top_items,
    estimates.approx_message_lag_quantiles, search.hourly_top_search_terms,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, small_tables, query):
    plan = _plan(query(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_readable_terms_are_the_only_python_step(spark, small_tables):
    plan = _plan(search.decoded_search_term_counts(spark, small_tables))
    assert "ArrowEvalPython" in plan


def test_each_field_is_converted_once(spark, small_tables):
    decoded = decode_messages(read_messages(spark, f"{small_tables}/log_messages.parquet"))
    for rows in (routed_messages(accepted(decoded)), rejected(decoded)):
        optimized = rows._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("variant_get") == 1
        assert optimized.count("make_timestamp") == 1


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(ranking.hourly_top_items(spark, small_tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in scan


SINGLE_SCAN_QUERIES = [
    audience.daily_unique_visitors, audience.heavy_visitors_hourly, audience.referrer_funnel_daily,
    ranking.ranking_rank_changes, ranking.trending_items_hourly, history.extract_log_days,
    history.history_replay_job,
]


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES, ids=lambda q: q.__name__)
def test_each_table_is_scanned_once(spark, small_tables, query):
    plan = _plan(query(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
