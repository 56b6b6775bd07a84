"""The three jobs together: router, live ranking and matrix.

The router reads the raw log and writes the click log; the ranking and
matrix jobs read the click log the router wrote.  Every query has its own
checkpoint folder, so each can be stopped and restarted on its own; file
sinks and batch-id keyed writes keep restarts free of gaps and
duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.common import (finish, folder_stream, make_folder, routed_log_stream,
                                       send_closing_message)
from shoplens.streaming.matrix import start_matrix_stream
from shoplens.streaming.ranking import start_live_ranking
from shoplens.streaming.router import ROUTE_TOPICS, start_router


@dataclass
class PipelineLayout:
    """Folders of one pipeline deployment."""
    out_root: str
    checkpoint_root: str

    @property
    def router_out(self) -> str:
        return f"{self.out_root}/router"

    @property
    def routes(self) -> str:
        return f"{self.router_out}/routes"

    @property
    def ranking_out(self) -> str:
        return f"{self.out_root}/ranking"

    @property
    def matrix_out(self) -> str:
        return f"{self.out_root}/matrix"


def start_router_stage(spark: SparkSession, raw_messages: DataFrame, layout: PipelineLayout,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    return start_router(spark, raw_messages, layout.router_out,
                        f"{layout.checkpoint_root}/router", trigger)


def start_click_stages(spark: SparkSession, layout: PipelineLayout,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Start ranking and matrix on the click log the router writes.

    They may start before the router has written anything.
    """
    clicks = routed_log_stream(spark, layout.routes, ROUTE_TOPICS["click"])
    ranking = start_live_ranking(spark, clicks, layout.ranking_out,
                                 f"{layout.checkpoint_root}/ranking", trigger=trigger)
    return ranking + start_matrix_stage(spark, layout, trigger)


def start_matrix_stage(spark: SparkSession, layout: PipelineLayout,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    clicks = routed_log_stream(spark, layout.routes, ROUTE_TOPICS["click"])
    return start_matrix_stream(spark, clicks, layout.matrix_out,
                               f"{layout.checkpoint_root}/matrix", trigger=trigger)


def start_pipeline(spark: SparkSession, raw_messages: DataFrame, layout: PipelineLayout,
                   interval: str = "1 minute") -> list[StreamingQuery]:
    """Start all three jobs together, each taking new input every ``interval``."""
    trigger = {"processingTime": interval}
    return (start_router_stage(spark, raw_messages, layout, trigger)
            + start_click_stages(spark, layout, trigger))


def run_pipeline_once(spark: SparkSession, raw_messages: DataFrame,
                      layout: PipelineLayout) -> None:
    """Process everything available now: route first, then feed both click jobs."""
    finish(start_router_stage(spark, raw_messages, layout))
    finish(start_click_stages(spark, layout))


def run_pipeline_to_end(spark: SparkSession, raw_messages: DataFrame,
                        layout: PipelineLayout) -> None:
    """Run all jobs over a log that has ended, its last matrix windows included.

    A far-future click passes through the router to the matrix job and closes
    the windows still open.  The ranking, which has no open windows, never sees it.
    """
    inbox = make_folder(spark, f"{layout.out_root}/closing")
    messages = raw_messages.unionByName(folder_stream(spark, inbox))
    run_pipeline_once(spark, messages, layout)
    send_closing_message(spark, inbox, "/m/product.html?branduid=")
    finish(start_router_stage(spark, messages, layout))
    finish(start_matrix_stage(spark, layout))
