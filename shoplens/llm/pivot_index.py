"""Approximate nearest neighbours by a permutation index.

Vectors get one more component that makes all of them equally long; queries
have 0 there.  Inner products stay as they are, and the largest then belongs to
the nearest vector, so long vectors do not seem near to everything.

A vector is represented by the order of its nearest pivots: vectors that are
close see the pivots in a similar order.  Each block of vectors posts its
vectors under their nearest pivots, with the place of the pivot in their order.
A query reads only the postings of its own nearest pivots, ranks the vectors it
finds there by Spearman's footrule between the two orders, and scores the best
tenth by their true inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vector_blocks import (best_of_blocks, finite, matrix_of, top,
                                        without_spare_copies)
from shoplens.session import write_scratch

PIVOTS = 4096
NEAREST_PIVOTS = 64
RERANKED = 0.1
LEAST_RERANKED = 256


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    far = -(vectors @ pivots.T)
    near = np.argpartition(far, length - 1, axis=1)[:, :length] if length < len(pivots) else \
        np.broadcast_to(np.arange(len(pivots)), far.shape)
    order = np.lexsort((near, np.take_along_axis(far, near, 1)), axis=1)
    return np.take_along_axis(near, order, 1)


class PivotPostings:
    """Inverted files of one block: for each pivot the vectors near it and its place there."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.vectors, self.length = orders.shape
        entries = np.argsort(orders, axis=None, kind="stable")
        self.starts = np.searchsorted(orders.ravel()[entries], np.arange(pivots + 1))
        self.vector, self.place = np.divmod(entries, self.length)

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """How far each vector's footrule distance to the query's order is below the largest.

        Pivots missing from an order count as standing right after its end, so
        two orders without common pivots are farthest apart, and a common
        pivot brings them closer by twice what its later place leaves.
        """
        begins, ends = self.starts[order], self.starts[order + 1]
        sizes = ends - begins
        entries = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        place = np.maximum(self.place[entries], np.repeat(np.arange(len(order)), sizes))
        return np.bincount(self.vector[entries], 2.0 * (self.length - place), self.vectors)


def nearest_by_pivots(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS,
                      length: int = NEAREST_PIVOTS, reranked: float = RERANKED) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product, as far as the index finds them.

    Both inputs have ``vec_id`` and ``embedding``; a query's own id is no
    answer to it.  Vectors that are null, empty, all zero or hold a null or
    non-finite component take no part.  The pivots are at most ``pivots``
    vectors of the table, chosen by hash; every vector is indexed.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller vec_id.
    Of a vec_id with several vectors the best one counts, for queries too.
    """
    def usable(rows: DataFrame) -> DataFrame:
        some = F.exists("embedding", lambda x: x != 0)
        return rows.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & some) \
            .select("vec_id", "embedding").distinct()

    kept = without_spare_copies(usable(vectors), k + 1)
    squares = F.aggregate("embedding", F.lit(0.0), lambda sum, x: sum + x.cast("double") ** 2)
    longest, width = kept.agg(F.max(squares), F.max(F.size("embedding"))).first()
    width = width or 0
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").toPandas()

    def lifted(matrix):
        rest = np.maximum((longest or 0.0) - (matrix ** 2).sum(axis=1), 0)
        return np.column_stack([matrix, np.sqrt(rest)])

    centers = lifted(matrix_of(sample["embedding"], width))
    length = min(length, len(centers))

    def build(block):
        matrix = matrix_of(block["embedding"], width)
        orders = np.concatenate([pivot_orders(part, centers, length)
                                 for part in np.array_split(lifted(matrix), -(-len(matrix) // 1024))])
        return block["vec_id"].to_numpy(), matrix, PivotPostings(orders, len(centers))

    def with_orders(batches):
        for batch in batches:
            if len(batch):
                matrix = matrix_of(batch["embedding"], width)[:, :width]
                orders = pivot_orders(np.column_stack([matrix, np.zeros(len(matrix))]), centers, length)
                yield batch.assign(near_pivots=[o.astype(np.int32).tobytes() for o in orders])

    asked = usable(queries)
    asked = asked.mapInPandas(with_orders, f"vec_id {asked.schema['vec_id'].dataType.simpleString()}, "
                              f"embedding {asked.schema['embedding'].dataType.simpleString()}, "
                              "near_pivots binary")
    asked, _ = write_scratch(asked, "pivot-queries")

    def search(index, batch):
        ids, matrix, postings = index
        take = min(len(ids), max(LEAST_RERANKED, int(reranked * len(ids))))
        vectors = matrix_of(batch["embedding"], width)[:, :width]
        for query, vector, order in zip(batch["vec_id"], vectors, batch["near_pivots"], strict=True):
            closeness = postings.closeness(np.frombuffer(order, np.int32))
            least = np.partition(closeness, len(ids) - take)[len(ids) - take]
            near = np.flatnonzero((closeness >= least) & (ids != query))
            scores = (matrix[near] * vector).sum(axis=1)
            best = top(ids[near], scores, k)
            yield query, ids[near][best], scores[best]

    return best_of_blocks(kept, asked, k, build, search, "double")
