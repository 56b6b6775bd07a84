"""A stated set of queries meets all vectors of a table, block by block.

Vectors are dealt out into blocks of a few thousand.  Each block goes to one
task, which builds its index from it once; the queries stream past behind it.
So a vector is moved once, a query once per block, and the number of blocks
grows much more slowly than the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import write_scratch

LEAST_BLOCK = 4096
MOST_BLOCK = 65536
FEW_BLOCKS = 32


def finite(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, usable),
                      F.lit(False))


def block_count(vectors: int) -> int:
    """Small blocks while they are few, then larger ones up to what a task can hold."""
    return max(1, -(-vectors // MOST_BLOCK), min(-(-vectors // LEAST_BLOCK), FEW_BLOCKS))


def matrix_of(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of 64-bit numbers, filled up with zeros to the longest or to ``width``."""
    sizes = np.array([len(v) for v in vectors])
    matrix = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    if len(sizes) and sizes.min() == matrix.shape[1]:
        return np.stack(vectors.to_numpy()).astype(np.float64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[:len(vector)] = vector
    return matrix


def visited_blocks(vectors: DataFrame, queries: DataFrame, build: Callable[[pd.DataFrame], object],
                   search: Callable[[object, pd.DataFrame], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """What ``search`` yields for every block of ``vectors`` and all ``queries``.

    ``build`` makes an index of a block's rows; ``search`` gets it with a batch of queries.
    Both tables have ``vec_id``; other columns of one name have one type.
    """
    parts = block_count(vectors.count())
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    rows = vectors.select(own.alias("block"), F.lit(False).alias("is_query"), "*")
    visits = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"),
                            F.lit(True).alias("is_query"), "*")
    dealt = (rows.unionByName(visits, allowMissingColumns=True).repartitionById(parts, "block")
             .sortWithinPartitions("is_query"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, index = [], None
        for batch in batches:
            asks = batch["is_query"].to_numpy()
            if not asks.all():
                block.append(batch[~asks])
            if asks.any() and block:
                index, block = build(pd.concat(block, ignore_index=True)), []
            if asks.any() and index is not None:
                yield from search(index, batch[asks].reset_index(drop=True))

    return dealt.mapInPandas(run, schema)


def best_of_blocks(vectors: DataFrame, queries: DataFrame, k: int, build: Callable,
                   search: Callable, score_type: str) -> DataFrame:
    """The ``k`` highest-scored vectors of each query: ``query_id, rank, vec_id, score``.

    ``search`` gets what ``build`` made of a block, and a batch of queries.  For each query it
    yields ``(query_id, ids, scores)`` with at least the block's own best ``k`` ids, the query
    left out.  Ties go to the smaller vec_id.

    A vec_id with several vectors stands for all of them: two ids score as high
    as their best pair of vectors, and an id is found once.  Both inputs have
    distinct rows.
    """
    def searched(index, batch):
        found = [(np.full(len(ids), query), ids, scores) for query, ids, scores in search(index, batch)]
        if found:
            query, ids, scores = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores})

    found = visited_blocks(vectors, queries, build, searched,
                           f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    # Dealt by query once, for both the best score of each id and the ranking.
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` ids with the highest scores, each at its best, ties to the smaller id."""
    take = k
    while True:
        if len(scores) > take:
            least = np.partition(scores, len(scores) - take)[len(scores) - take]
            near = np.flatnonzero(scores >= least)
        else:
            near = np.arange(len(scores))
        near = near[np.lexsort((ids[near], -scores[near]))]
        first = np.sort(np.unique(ids[near], return_index=True)[1])
        if len(first) >= k or len(near) == len(scores):
            return near[first[:k]]
        take *= 4


def without_spare_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """Of equal vectors, the ``keep`` with the smallest ids; no others can be among the nearest.

    ``vectors`` has distinct rows, so that each copy has another id.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    kept = (vectors.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= keep)
            .drop("_copy"))
    return write_scratch(kept, "vectors")[0]
