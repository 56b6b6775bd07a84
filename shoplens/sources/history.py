"""Stored page-view history: extraction by day and normalisation.

History lives in a relational table (``logdata``) or in a parquet copy of
it.  ``HistorySource`` hides the difference: both read whole UTC days as
half-open ranges ``[day, day + 1)``, so a row at exactly midnight belongs
to the day it starts.  Over JDBC every day is read as hour slices, each a
partition with its own pushed-down range predicate, so one busy day is read
by many tasks; over parquet every day is a scan whose range filter reaches
the reader, which skips row groups and date partitions outside it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.timecols import parse_utc_seconds

HISTORY_COLUMNS = [f.name for f in schemas.HISTORY_ROW.fields]


def day_bounds(anchor: dt.date, days_back: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``days_back + 1`` whole UTC days ending with ``anchor``, oldest first."""
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    first = anchor - dt.timedelta(days=days_back)
    out = []
    for i in range(days_back + 1):
        start = dt.datetime.combine(first + dt.timedelta(days=i), dt.time())
        out.append((start, start + dt.timedelta(days=1)))
    return out


def _ts_literal(moment: dt.datetime) -> str:
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _utc_literal(moment: dt.datetime):
    """A naive datetime taken as UTC, independent of driver and session time zones."""
    return parse_utc_seconds(F.lit(_ts_literal(moment)))


@dataclass
class HistorySource:
    """Where the history table lives.

    Use ``parquet`` for a path, or ``jdbc`` with ``url``, ``table`` and
    connection ``properties`` supplied by the caller.
    """
    kind: str
    path: str | None = None
    url: str | None = None
    table: str = "logdata"
    properties: dict[str, str] = field(default_factory=dict)
    time_column: str = "time"

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kind == "parquet":
            return spark.read.parquet(self.path).select(*HISTORY_COLUMNS)
        if self.kind == "jdbc":
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        raise ValueError(f"unknown history source kind {self.kind!r}")

    def range_predicate(self, spark: SparkSession, start: dt.datetime, end: dt.datetime) -> str:
        """A time range as SQL of the connected database.

        The column is quoted as that database quotes names; JDBC escape
        timestamps are read by every driver.
        """
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        col = dialect.quoteIdentifier(self.time_column)
        return (f"{col} >= {{ts '{_ts_literal(start)}'}} "
                f"AND {col} < {{ts '{_ts_literal(end)}'}}")

    def read_days(self, spark: SparkSession, days: list[tuple[dt.datetime, dt.datetime]],
                  slices_per_day: int = 24) -> DataFrame:
        """The rows of the given disjoint UTC days, as a single DataFrame.

        Over JDBC each day is further cut into ``slices_per_day`` equal time
        ranges, each its own partition and database query, so a busy day
        does not land in one task.
        """
        if self.kind == "jdbc":
            predicates = []
            for start, end in days:
                step = (end - start) / slices_per_day
                for i in range(slices_per_day):
                    predicates.append(self.range_predicate(spark, start + i * step,
                                                           start + (i + 1) * step))
            return spark.read.jdbc(self.url, self.table, predicates=predicates,
                                   properties=self.properties)
        # Over files the days are one scan: a disjunction of the (disjoint) day
        # ranges, pushed down to the reader, which splits the files itself.
        time = F.col(self.time_column)
        wanted = None
        for start, end in days:
            day = (time >= _utc_literal(start)) & (time < _utc_literal(end))
            wanted = day if wanted is None else wanted | day
        return self.read(spark).where(wanted)


def extract_log_days(spark: SparkSession, source: HistorySource,
                     anchor: dt.date = dt.date(2020, 9, 21), days_back: int = 1) -> DataFrame:
    """History rows of the ``days_back + 1`` UTC days ending at ``anchor``; duplicates kept."""
    return source.read_days(spark, day_bounds(anchor, days_back)).select(*HISTORY_COLUMNS)


def extract_logs_since(spark: SparkSession, source: HistorySource,
                       since: dt.datetime = dt.datetime(2020, 9, 20)) -> DataFrame:
    """History rows strictly after ``since``; null times never qualify."""
    table = source.read(spark)
    return table.where(F.col(source.time_column) > _utc_literal(since)).select(*HISTORY_COLUMNS)


def normalize_history_rows(rows: DataFrame) -> DataFrame:
    """History rows renamed and typed as page views; a missing visit count becomes 0."""
    return rows.select(
        F.col("piwik_id").cast("string").alias("visitor_id"),
        F.col("time").cast("timestamp").alias("event_time"),
        F.coalesce(F.col("visit_cnt").cast("int"), F.lit(0)).alias("visit_count"),
        F.col("is_app").cast("string").alias("is_app"),
        F.col("is_mobile").cast("string").alias("is_mobile"),
        F.col("title").cast("string").alias("title"),
        F.col("url").cast("string").alias("url"),
        F.col("urlref").cast("string").alias("referrer_url"),
        F.col("date_id").cast("date").alias("log_date"),
    )
