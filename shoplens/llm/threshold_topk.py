"""Exact top-k by inner product with Fagin's threshold algorithm.

Each block of vectors keeps, per dimension, its vectors sorted by that
component.  A query reads the lists from the end where its own component
makes products largest, scores every vector it meets in full, and stops when
even a vector made of the current entry of every list could not beat its kth
result.  Components are scaled to whole numbers first, so scores are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vector_blocks import best_of_blocks, finite, matrix_of, top

FIRST_DEPTH = 32


def threshold_top(ids: np.ndarray, matrix: np.ndarray, lists: np.ndarray, query_id: int,
                  query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """One query's best ``k`` of a block: ids and scores.

    ``lists`` has for every dimension the row numbers by ascending component.
    """
    used = np.flatnonzero(query)
    # Ascending products: lists of negative query components are read backwards.
    ends = np.where(query[used] > 0, -1, 1)
    seen, depth = np.zeros(len(ids), bool), FIRST_DEPTH
    while True:
        depth = min(depth, len(ids))
        for dimension, end in zip(used, ends, strict=True):
            seen[lists[dimension, -depth:] if end < 0 else lists[dimension, :depth]] = True
        if depth == len(ids):
            seen[:] = True  # a query of zeros reads no list, and all score alike
        rows = np.flatnonzero(seen & (ids != query_id))
        scores = matrix[rows] @ query
        best = top(ids[rows], scores, k)
        edge = np.where(ends < 0, lists[used, -depth], lists[used, depth - 1])
        bound = matrix[edge, used] @ query[used]
        if depth == len(ids) or len(best) == k and bound < scores[best[-1]]:
            return ids[rows][best], scores[best]
        depth *= 4


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all vectors but itself.

    Every component x counts as floor(scale * x).  Vectors that are null,
    empty or hold a null or non-finite component take no part.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller vec_id.
    Of a vec_id with several vectors the best one counts, for queries too.
    """
    def scaled(rows: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return (rows.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")))
                .select("vec_id", whole.alias("embedding")).distinct())

    def sorted_lists(block):
        matrix = matrix_of(block["embedding"]).astype(np.int64)
        return block["vec_id"].to_numpy(), matrix, np.argsort(matrix.T, axis=1, kind="stable")

    def search(index, batch):
        ids, matrix, lists = index
        asked = matrix_of(batch["embedding"], matrix.shape[1]).astype(np.int64)[:, :matrix.shape[1]]
        for query_id, query in zip(batch["vec_id"], asked, strict=True):
            found, scores = threshold_top(ids, matrix, lists, query_id, query, k)
            yield query_id, found, scores

    return best_of_blocks(scaled(vectors), scaled(queries), k, sorted_lists, search,
                          "long")
