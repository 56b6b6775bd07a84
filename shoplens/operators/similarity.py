"""Item-by-item products of a click matrix: shared visitors and cosine neighbours.

The dot product of two items' visitor vectors sums ``c(v, a) * c(v, b)``
over visitors.  Forming that term as a row for every pair of items a
visitor clicked is quadratic in the visitor's items: a crawler that sweeps
the catalogue would produce N^2 / 2 rows.  Instead, items get dense
indices and are cut into blocks of ``block_size``, and visitors into as many
slices as their entries need.  For every (block, block, slice) the entries of
its visitors touching both blocks meet; numpy adds up their products in
integers, and the slices' sums are added up block by block, so that no pair
is ever a row of a shuffle.  What is in memory at a time is bounded by the
slice, whatever the catalogue, and a catalogue-wide crawler costs
N^2 / block_size copies of its entries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.indexing import ordered_index
from shoplens.session import materialize, write_scratch

# Ship this module's code with its pandas function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 2048
# Entries per slice of visitors, on average.
SLICE_ENTRIES = 500_000
# Entries of a block pair that one task takes, slice by slice, before others share them.
TASK_ENTRIES = 1 << 24
# Products formed at a time within a group.
PIECE = 1 << 22
# Item pairs of a block pair that one row carries.
CELLS_PER_ROW = 1 << 16


def matches(first: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every ``a`` with each of ``first[a]``, ``first[a] + 1``, ...: ``counts[a]`` numbers.

    They come as two arrays at a time, of about ``PIECE`` entries.
    """
    piece = np.cumsum(counts) // PIECE
    for start, end in zip(*(np.searchsorted(piece, np.unique(piece), side)
                            for side in ("left", "right"))):
        n = counts[start:end]
        a = np.repeat(np.arange(start, end), n)
        yield a, first[a] + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)


def _block_dots(side_a: pd.DataFrame, side_b: pd.DataFrame, block_size: int) -> np.ndarray:
    """Dot products between the items of two blocks, summed over shared visitors."""
    dots = np.zeros(block_size * block_size, dtype=np.int64)
    side_b = side_b.sort_values("v")
    v_b, pos_b, c_b = (side_b[name].to_numpy() for name in ("v", "pos", "c"))
    v_a, pos_a, c_a = (side_a[name].to_numpy() for name in ("v", "pos", "c"))
    first = np.searchsorted(v_b, v_a, "left")
    partners = np.searchsorted(v_b, v_a, "right") - first
    for a, b in matches(first, partners):
        np.add.at(dots, pos_a[a] * block_size + pos_b[b], c_a[a] * c_b[b])
    return dots.reshape(block_size, block_size)


def _group_dots(group: pd.DataFrame, block_size: int) -> np.ndarray:
    """Dot products of one (block, block, slice) group; each pair once within a block."""
    lo, hi = group["lo"].iloc[0], group["hi"].iloc[0]
    group = group.assign(v=pd.factorize(group["v"])[0], pos=group["idx"] % block_size)
    block = group["idx"] // block_size
    dots = _block_dots(group[block == lo], group[block == hi], block_size)
    return np.triu(dots, 1) if lo == hi else dots


def _side(group: pd.DataFrame, side: str) -> pd.DataFrame:
    """The entries of one side of each row, numbered by row."""
    positions = group[f"{side}_pos"]
    return pd.DataFrame({"v": np.repeat(np.arange(len(group)), positions.map(len)),
                         "pos": np.concatenate(positions.to_numpy()).astype(np.int64),
                         "c": np.concatenate(group[f"{side}_c"].to_numpy())})


def _partner_rows(lo: int, hi: int, dots: np.ndarray) -> pd.DataFrame:
    """One row per item of block ``lo`` with its partners in block ``hi``."""
    rows, cols = np.nonzero(dots)
    items, starts = np.unique(rows, return_index=True)
    lists = {name: pd.Series(np.split(found, starts[1:])[:len(items)], dtype=object)
             for name, found in (("partners", cols), ("dots", dots[rows, cols]))}
    return pd.DataFrame({"lo": lo, "hi": hi, "pos": items, **lists})


def _slice_partners(block_size: int):
    def slice_partners(group: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(group["lo"].iloc[0]), int(group["hi"].iloc[0])
        dots = _block_dots(_side(group, "a"), _side(group, "b"), block_size)
        return _partner_rows(lo, hi, np.triu(dots, 1) if lo == hi else dots)
    return slice_partners


def _added_partners(block_size: int, mirrored: bool):
    def added_partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dots = np.zeros((block_size, block_size), dtype=np.int64)
        for batch in batches:
            lo, hi = int(batch["lo"].iloc[0]), int(batch["hi"].iloc[0])
            for pos, partners, found in zip(batch["pos"], batch["partners"], batch["dots"]):
                dots[pos, partners] += found
        if mirrored and lo == hi:
            dots += dots.T.copy()
        yield _partner_rows(lo, hi, dots)
        if mirrored and lo != hi:
            yield _partner_rows(hi, lo, dots.T)
    return added_partners


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The entries of one slice at a time, from batches in the order of slices."""
    parts = []
    for batch in batches:
        for slice_, part in batch.groupby("slice"):
            if parts and slice_ != parts[0]["slice"].iloc[0]:
                yield pd.concat(parts, ignore_index=True)
                parts = []
            parts.append(part)
    yield pd.concat(parts, ignore_index=True)


def _summed(batches: Iterator[pd.DataFrame],
            block_size: int) -> tuple[int, int, np.ndarray, pd.DataFrame]:
    """A block pair with its dots over all slices and its items' squared lengths."""
    dots, norms = np.zeros((block_size, block_size), dtype=np.int64), None
    for group in _slices(batches):
        lo, hi = int(group["lo"].iloc[0]), int(group["hi"].iloc[0])
        dots += _group_dots(group, block_size)
        norms = pd.concat([norms, group[["idx", "ss"]]]).drop_duplicates()
    return lo, hi, dots, norms


def _packed_sums(block_size: int):
    """The dots of a group as arrays: cell numbers within the block pair and their dots."""
    def packed_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lo, hi, dots, norms = _summed(batches, block_size)
        dots = dots.ravel()
        cells = np.flatnonzero(dots)
        parts = [cells[i:i + CELLS_PER_ROW] for i in range(0, len(cells), CELLS_PER_ROW)]
        # The squared lengths of the items travel once, with the first part.
        sent = [norms if i == 0 else norms[:0] for i in range(len(parts))]
        lists = {"cells": parts, "dots": [dots[part] for part in parts],
                 "items": [part["idx"].to_numpy() for part in sent],
                 "squares": [part["ss"].to_numpy() for part in sent]}
        packed = pd.DataFrame({name: pd.Series(found, dtype=object)
                               for name, found in lists.items()})
        packed.insert(0, "lo", lo)
        packed.insert(1, "hi", hi)
        yield packed
    return packed_sums


def greatest(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` greatest scores above 0, ties by column."""
    nth = max(scores.shape[1] - n, 0)
    least = np.partition(scores, nth, axis=1)[:, nth]
    rows, cols = np.nonzero((scores > 0) & (scores >= least[:, None]))
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[first], cols[first]


def _nearest(lo: int, hi: int, dots: np.ndarray, norms: pd.DataFrame,
             n: int) -> Iterator[pd.DataFrame]:
    """The ``n`` nearest of the other block for every item of a block pair."""
    block_size = len(dots)
    squares = {block: np.ones(block_size, dtype=np.int64) for block in (lo, hi)}
    for block, lengths in squares.items():
        here = norms[norms["idx"] // block_size == block]
        lengths[here["idx"].to_numpy() % block_size] = here["ss"].to_numpy()
    if lo == hi:
        dots += dots.T
    for block, other, side in [(lo, hi, dots), (hi, lo, dots.T)][:1 if lo == hi else 2]:
        rows, cols = greatest(side.astype(np.float64) ** 2 / squares[other], n)
        yield pd.DataFrame({"idx": block * block_size + rows,
                            "other": other * block_size + cols, "dot": side[rows, cols]})


def _nearest_of_slices(block_size: int, n: int):
    """From all entries of a block pair."""
    def nearest_of_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _nearest(*_summed(batches, block_size), n)
    return nearest_of_slices


def _nearest_of_blocks(block_size: int, n: int):
    """From the packed sums of a block pair."""
    def nearest_of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dots = np.zeros(block_size * block_size, dtype=np.int64)
        norms = None
        for batch in batches:
            lo, hi = int(batch["lo"].iloc[0]), int(batch["hi"].iloc[0])
            for cells, found, items, lengths in zip(batch["cells"], batch["dots"],
                                                    batch["items"], batch["squares"]):
                dots[cells] += found
                norms = pd.concat([norms, pd.DataFrame({"idx": items, "ss": lengths})])
        yield from _nearest(lo, hi, dots.reshape(block_size, block_size), norms, n)
    return nearest_of_blocks


def _by_block_pair(members: DataFrame, index: DataFrame, block_size: int,
                   slice_entries: int) -> DataFrame:
    """Each entry once for every block its ``v`` touches, with the block pair and the slice."""
    slices = members.count() // slice_entries + 1
    carried = [c for c in index.columns if c != "item_id"]
    entries = (members.join(index, "item_id")
               .select("v", "c", *carried, F.floor(F.col("idx") / block_size).alias("block")))
    touched = entries.groupBy("v").agg(F.collect_set("block").alias("blocks"))
    return (entries.join(touched, "v")
            .select("v", "c", *carried, "block", F.explode("blocks").alias("other"),
                    F.pmod(F.xxhash64("v"), F.lit(slices)).alias("slice"))
            .select("v", "c", *carried, "slice", F.least("block", "other").alias("lo"),
                    F.greatest("block", "other").alias("hi")))


def partner_lists(members: DataFrame, index: DataFrame, block_size: int = BLOCK_SIZE,
                  slice_entries: int = SLICE_ENTRIES, mirrored: bool = False) -> DataFrame:
    """Each item's partners, the items it shares a ``v`` with, as one row per block of partners.

    ``members`` has one row per (``v``, ``item_id``) with a positive weight
    ``c``, and should be a written table; ``index`` numbers the items as
    ``idx``.  The item at ``pos`` of block ``lo`` has the ``partners`` (positions
    in block ``hi``) with their ``dots``, the sums over ``v`` of ``c(v, a) * c(v, b)``.
    Each pair comes once, with the smaller ``idx`` as the item, or, ``mirrored``, both ways.

    A ``v`` sends one row to each pair of its blocks, whatever it holds in them.
    """
    # Two of the blocks meet in a group.
    blocks = index.count() // block_size + 1
    slices = 2 * members.count() // (blocks * slice_entries) + 1
    entry = F.struct((F.col("idx") % block_size).alias("pos"), "c")
    held = (members.join(index.select("item_id", "idx"), "item_id").repartition("v")
            .groupBy("v", F.floor(F.col("idx") / block_size).cast("int").alias("block"))
            .agg(F.collect_list(entry).alias("entries"))
            .groupBy("v").agg(F.array_sort(F.collect_list(F.struct("block", "entries")))
                              .alias("held")))
    routed = (held.select("v", "held", F.posexplode("held").alias("i", "a"))
              .select("v", "a", F.explode(F.slice("held", F.col("i") + 1, F.size("held")))
                      .alias("b"))
              .where((F.col("a.block") < F.col("b.block")) | (F.size("a.entries") > 1))
              .select(F.col("a.block").alias("lo"), F.col("b.block").alias("hi"),
                      F.pmod(F.xxhash64("v"), F.lit(slices)).alias("slice"),
                      *[F.col(f"{side}.entries.{name}").alias(f"{side}_{name}")
                        for side in "ab" for name in ("pos", "c")]))
    schema = "lo int, hi int, pos int, partners array<int>, dots array<long>"
    return (routed.groupBy("lo", "hi", "slice").applyInPandas(_slice_partners(block_size), schema)
            .groupBy("lo", "hi").applyInPandas(_added_partners(block_size, mirrored), schema))


def pair_products(members: DataFrame, index: DataFrame, block_size: int = BLOCK_SIZE,
                  slice_entries: int = SLICE_ENTRIES) -> DataFrame:
    """``partner_lists`` as one row per pair: ``a < b`` by ``idx``, with ``dot``."""
    return (partner_lists(members, index, block_size, slice_entries)
            .select((F.col("lo") * block_size + F.col("pos")).alias("a"), "hi",
                    F.inline(F.arrays_zip("partners", "dots")))
            .select("a", (F.col("hi") * block_size + F.col("partners")).alias("b"),
                    F.col("dots").alias("dot")))


def cosine_top_neighbors(totals: DataFrame, n: int = 10, group_col: str = "visitor_id",
                         block_size: int = BLOCK_SIZE,
                         slice_entries: int = SLICE_ENTRIES,
                         task_entries: int = TASK_ENTRIES) -> DataFrame:
    """Each item's ``n`` most similar items by cosine of their per-visitor click vectors.

    ``totals`` has one row per (visitor, item) with ``click_count``.  Items
    sharing no visitor have similarity 0 and are never listed.  Neighbours
    are ordered by similarity, compared as dot^2 / |b|^2 in double precision
    (|a| is fixed per item, so this orders like the cosine), then by item id.

    A task adds up a pair of blocks slice by slice and ranks it at once.  Only where
    a pair has more than about ``task_entries`` do several tasks share it and send their sums.
    Each pair of blocks gives every item its ``n`` best of the other block, so the rows
    ranked at the end grow with items times blocks.  Items are numbered in the order
    of their ids, which settles ties by number.
    """
    members = totals.select(F.col(group_col).alias("v"), "item_id",
                            F.col("click_count").cast("bigint").alias("c"))
    members = materialize(members)  # read by the squares and the entries
    squares = members.groupBy("item_id").agg(F.sum(F.col("c") * F.col("c")).alias("ss"))
    items, _ = write_scratch(ordered_index(squares, [F.col("item_id")], "place")
                             .select("item_id", (F.col("place") - 1).alias("idx"), "ss"), "items")
    # Two of the blocks meet in a group.
    shares = 2 * members.count() // ((items.count() // block_size + 1) * task_entries) + 1
    key = ["lo", "hi", "share"]
    shared = (_by_block_pair(members, items, block_size, slice_entries)
              .withColumn("share", F.col("slice") % shares))
    groups = shared.repartition(*key).sortWithinPartitions(*key, "slice").groupBy(*key)
    found = "idx int, other int, dot long"
    if shares == 1:
        nearest = groups.applyInPandas(_nearest_of_slices(block_size, n), found)
    else:
        nearest = (groups.applyInPandas(
            _packed_sums(block_size), "lo long, hi long, cells array<int>, dots array<long>, "
            "items array<int>, squares array<long>")
            .groupBy("lo", "hi").applyInPandas(_nearest_of_blocks(block_size, n), found))
    neighbors = items.select(F.col("idx").alias("other"), F.col("item_id").alias("neighbor_id"),
                             F.col("ss").alias("ss_b"))
    dot = F.col("dot").cast("double")
    order = Window.partitionBy("idx").orderBy((dot * dot / F.col("ss_b").cast("double")).desc(),
                                              "other")
    return (nearest.join(neighbors, "other")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .join(items, "idx")
            .select("item_id", "neighbor_id", F.col("rank").cast("int").alias("rank"),
                    (F.col("dot") / (F.sqrt("ss") * F.sqrt("ss_b"))).alias("similarity")))
