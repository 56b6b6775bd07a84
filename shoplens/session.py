"""Spark session settings and shared storage locations.

All shoplens jobs interpret times in UTC.  The session builder pins the
session time zone and turns on adaptive query execution, which coalesces
small shuffle partitions and splits skewed ones at run time: the click log
has a crawler that produces a large share of all rows and a few items
that take a large share of all clicks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size, not to the core count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables: ``spark.checkpoint.dir``.

    Every executor must reach it, so there is no machine-local fallback: a
    session without the setting gets an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and intermediate tables")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` with a reliable checkpoint and continue from the written copy.

    Used where one intermediate result is read several times: the plan
    above it reads the written copy instead of re-running the scan and the
    message parsing, and a lost executor recomputes nothing below it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a parquet table of its own below the checkpoint root.

    Returns the table as read back, and its folder.  Unlike a checkpoint it
    keeps its size, so joins with a small one need no shuffle, and
    ``remove_scratch`` can delete it as soon as it has served.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_scratch`` made earlier in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
