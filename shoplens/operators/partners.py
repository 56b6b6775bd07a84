"""Items that go with what a visitor already clicked: co-occurrence counts summed per visitor."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.pairs import BLOCK_SIZE, cooccurrence_lists
from shoplens.operators.similarity import greatest, matches
from shoplens.session import write_scratch

# Ship this module's code with its Arrow function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Known items per slice of visitors, on average.
SLICE_KNOWN = 2_000_000
# Visitors scored at a time within a block of items.
SCORED_AT_ONCE = 4096
BEST = pa.schema({"visitor_id": pa.string(), "scores": pa.list_(pa.int64()),
                  "places": pa.list_(pa.int32()), "block": pa.int32()})


def _best_sums(block_size: int, n: int):
    def best_sums(visitors: pa.Table, lists: pa.Table) -> pa.Table:
        idx = lists["idx"].to_numpy()
        order = np.argsort(idx)
        sizes = pc.list_value_length(lists["partners"]).to_numpy().astype(np.int64)
        starts = (np.cumsum(sizes) - sizes)[order]
        idx, sizes = idx[order], sizes[order]
        partners, dots = (pc.list_flatten(lists[name]).to_numpy() for name in ("partners", "dots"))
        found = []
        for start in range(0, visitors.num_rows if len(idx) else 0, SCORED_AT_ONCE):
            part = visitors.slice(start, SCORED_AT_ONCE)
            known = pc.list_flatten(part["known"]).to_numpy()
            visitor = np.repeat(np.arange(part.num_rows),
                                pc.list_value_length(part["known"]).to_numpy())
            at = np.minimum(np.searchsorted(idx, known), len(idx) - 1)
            scores = np.zeros((part.num_rows, block_size), dtype=np.int64)
            for a, b in matches(starts[at], np.where(idx[at] == known, sizes[at], 0)):
                np.add.at(scores.reshape(-1), visitor[a] * block_size + partners[b], dots[b])
            here = known // block_size == part["block"][0].as_py()
            scores[visitor[here], known[here] % block_size] = 0
            rows, cols = greatest(scores, n)
            scored, first = np.unique(rows, return_index=True)
            ends = pa.array(np.append(first, len(rows)), pa.int32())
            found.append(pa.table({
                "visitor_id": part["visitor_id"].take(pa.array(scored)),
                "scores": pa.ListArray.from_arrays(ends, pa.array(scores[rows, cols])),
                "places": pa.ListArray.from_arrays(ends, pa.array(cols, pa.int32())),
                "block": part["block"].take(pa.array(scored))}))
        return pa.concat_tables(found) if found else BEST.empty_table()
    return best_sums


def best_partners(known: DataFrame, cells: DataFrame, n: int,
                  block_size: int = BLOCK_SIZE, slice_known: int = SLICE_KNOWN) -> DataFrame:
    """Each visitor's ``n`` best unknown items by their co-occurrences with the known ones.

    ``known`` has one row per ``visitor_id`` and ``item_id``.  An item's ``score``
    is its co-occurrence count in ``cells`` summed over the visitor's known items;
    ties go to the smaller item id.  The sums are a blocked product too: a block
    of items holds its partner lists, adds them up visitor by visitor and keeps
    each visitor's ``n`` best, so no row is made per known item and partner.
    """
    items, lists = cooccurrence_lists(cells, block_size=block_size, mirrored=True)
    visitors, _ = write_scratch(known.join(items, "item_id").groupBy("visitor_id")
                                .agg(F.collect_list("idx").alias("known")), "known")
    blocks = items.count() // block_size + 1
    entries = visitors.agg(F.sum(F.size("known"))).first()[0] or 0
    slices = entries // slice_known + 1
    asked = visitors.select("visitor_id", "known",
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            F.pmod(F.hash("visitor_id"), F.lit(slices)).alias("slice"))
    offered = lists.select((F.col("lo") * block_size + F.col("pos")).alias("idx"),
                           F.col("hi").alias("block"), "partners", "dots",
                           F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    best = (asked.groupBy("block", "slice").cogroup(offered.groupBy("block", "slice"))
            .applyInArrow(_best_sums(block_size, n), "visitor_id string, scores array<long>, "
                          "places array<int>, block int"))
    ranked = F.zip_with("scores", "places", lambda score, place: F.struct(
        (-score).alias("minus"), (F.col("block") * block_size + place).alias("idx")))
    first = F.slice(F.array_sort(F.flatten(F.collect_list(ranked))), 1, n)
    return (best.groupBy("visitor_id").agg(first.alias("best"))
            .select("visitor_id", F.inline("best")).join(items, "idx")
            .select("visitor_id", "item_id", (-F.col("minus")).alias("score")))
