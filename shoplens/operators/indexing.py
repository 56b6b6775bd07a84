"""Dense integer ids and places in an order, assigned across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

INDEX_BUCKETS = 1024


def dense_index(values: DataFrame, column: str, index_col: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2, ... across partitions.

    Values are numbered in order within hash buckets, and each bucket starts
    where the one before it ends.  An id depends on the values alone, so a
    second evaluation of the plan gives the same ids.
    """
    bucketed = values.select(column, F.pmod(F.xxhash64(column), F.lit(INDEX_BUCKETS))
                             .alias("_bucket")).distinct()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: INDEX_BUCKETS rows at most.
    starts = (bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
              .select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0))
                      .alias("_start")))
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(column))
    return (bucketed.withColumn("_position", position)
            .join(F.broadcast(starts), "_bucket")
            .select(column, (F.col("_start") + F.col("_position") - 1).cast("int")
                    .alias(index_col)))


def ordered_index(rows: DataFrame, order: Sequence[Column], index_col: str) -> DataFrame:
    """``rows`` with their place 1, 2, 3, ... in ``order``, which must have no ties.

    Rows are sorted into ranges, numbered within each, and each range starts
    where the one before it ends.  The ranges are written once, so that every
    reader sees the same ones.
    """
    ranged = materialize(rows.repartitionByRange(*order)
                         .withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so no more than there are shuffle partitions.
    starts = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
              .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                      .alias("_start")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn("_place", place).join(F.broadcast(starts), "_range")
            .select(*rows.columns, (F.col("_start") + F.col("_place")).cast("int")
                    .alias(index_col)))
