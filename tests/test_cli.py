"""The command line lists every query and runs one into a folder."""

from __future__ import annotations

import os

from shoplens.__main__ import main
from shoplens.plans.catalog import named_queries


def test_catalog_holds_the_queries():
    names = named_queries()
    for name in ("router_job", "hourly_top_items", "matrix_documents", "run_all_jobs",
                 "item_similarity_top10", "extract_log_days"):
        assert name in names
    assert "first_deliveries" not in names and "history_clicks" not in names


def test_run_writes_the_result(spark, small_tables, scratch, capsys):
    assert main(["list"]) == 0
    assert "hourly_top_items" in capsys.readouterr().out
    out = os.path.join(scratch, "top")
    assert main(["run", "hourly_top_items", "--tables", small_tables, "--out", out]) == 0
    from shoplens.plans import ranking
    written = spark.read.parquet(out)
    expected = ranking.hourly_top_items(spark, small_tables)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
