"""Item pairs that share a group: co-occurrence counts.

Every group (a visitor in a matrix window) holding both items of a pair
adds one to the pair's count.  The counts are the off-diagonal entries of
the item-by-item product of the binary group-by-item matrix, computed as a
blocked product (``partner_lists``): numpy accumulates each pair of
item blocks, so a crawler window holding many items adds to a dense block
instead of producing one row per item pair.  Counts travel as one list per
item and block, and become rows only in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.indexing import ordered_index
from shoplens.operators.similarity import SLICE_ENTRIES, partner_lists
from shoplens.session import write_scratch

BLOCK_SIZE = 1024


def cooccurrence_lists(cells: DataFrame, group_cols: Sequence[str] = ("window_start", "visitor_id"),
                       block_size: int = BLOCK_SIZE, slice_entries: int = SLICE_ENTRIES,
                       mirrored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Items that share a group, numbered in the order of their ids, and their partner lists."""
    groups = (cells.groupBy(*group_cols).agg(F.collect_set("item_id").alias("items"))
              .where(F.size("items") > 1)
              .select(F.monotonically_increasing_id().alias("v"), "items"))
    groups, _ = write_scratch(groups, "groups")
    members = groups.select("v", F.explode("items").alias("item_id"),
                            F.lit(1).cast("bigint").alias("c"))
    ordered = ordered_index(members.select("item_id").distinct(), [F.col("item_id")], "place")
    items, _ = write_scratch(ordered.select("item_id", (F.col("place") - 1).alias("idx")), "items")
    return items, partner_lists(members, items, block_size, slice_entries, mirrored)


def cooccurrence(cells: DataFrame, group_cols: Sequence[str] = ("window_start", "visitor_id"),
                 block_size: int = BLOCK_SIZE, slice_entries: int = SLICE_ENTRIES) -> DataFrame:
    """Number of groups holding both items, per unordered item pair (``item_a < item_b``)."""
    items, lists = cooccurrence_lists(cells, group_cols, block_size, slice_entries)
    names = (items.groupBy(F.floor(F.col("idx") / block_size).cast("int").alias("hi"))
             .agg(F.array_sort(F.collect_list(F.struct("idx", "item_id"))).getField("item_id")
                  .alias("names")))
    pairs = F.zip_with("partners", "dots", lambda pos, dot: F.struct(
        F.col("names")[pos].alias("item_b"), dot.alias("windows")))
    return (lists.withColumn("idx", F.col("lo") * block_size + F.col("pos"))
            .join(items.withColumnRenamed("item_id", "item_a"), "idx").join(names, "hi")
            .select("item_a", F.inline(pairs)))
