"""Hard negatives by a tree of hyperplanes in the manner of GNAT.

For an anchor, its positives are the nearest rows of its own label.  A hard
negative of a positive is a row of another label that scores almost as high as
the positive, but not higher: its score lies in a window below the positive's.

Scores are inner products.  With one more component that makes all rows of a
block equally long (0 for anchors), a score window becomes an annulus around
the anchor: the rows between two distances from it.

A node of the tree has several split points.  Each row belongs to the nearest
one, so hyperplanes part the rows, and for every pair of split points the node
keeps the range of distances between the first and the rows of the second.  An
anchor's distance to a split point then tells in what range the distances from the
anchor to each sibling's rows must lie; a sibling whose range misses the
annulus is left out.  Leaves are scored exactly in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vector_blocks import finite, matrix_of, visited_blocks
from shoplens.session import remove_scratch, write_scratch

SPLITS = 12
LEAF = 128
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Rows of a leaf, or split points with the distance ranges to each other's rows."""

    rows: np.ndarray
    points: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


class HyperplaneTree:
    """An index of one block of labelled whole-number vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, labels: np.ndarray):
        self.ids, self.matrix, self.labels = ids, matrix, labels
        squares = (matrix.astype(np.float64) ** 2).sum(axis=1)
        self.longest = float(squares.max(initial=0))
        self.lifted = np.column_stack([matrix, np.sqrt(self.longest - squares)])
        # Far above the rounding of distances between such vectors.
        self.slack = 1e-6 * (1 + np.sqrt(self.longest))
        self.root = self.node(np.arange(len(ids)))

    def distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        inner = self.lifted[rows] @ self.lifted[points].T
        return np.sqrt(np.maximum(2 * self.longest - 2 * inner, 0))

    def node(self, rows: np.ndarray) -> Node:
        if len(rows) <= LEAF:
            return Node(rows)
        # Split points far from each other: each next one is the farthest from those before.
        points, apart = [int(rows[0])], np.full(len(rows), np.inf)
        while len(points) < SPLITS:
            apart = np.minimum(apart, self.distances(rows, np.array(points[-1:]))[:, 0])
            points.append(int(rows[apart.argmax()]))
        points = np.unique(points)
        away = self.distances(rows, points)
        owner = away.argmin(axis=1)
        if np.bincount(owner).max() == len(rows):
            return Node(rows)  # equal vectors cannot be parted
        parts = [np.flatnonzero(owner == i) for i in range(len(points))]
        full = [i for i, part in enumerate(parts) if len(part)]
        return Node(rows, points, np.array([away[parts[i]].min(axis=0) for i in full]).T,
                    np.array([away[parts[i]].max(axis=0) for i in full]).T,
                    [self.node(rows[parts[i]]) for i in full])

    def search(self, anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray,
               lowest: np.ndarray, highest: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
        """Best ``k`` rows of each window: ids and scores, ``NONE`` where there are fewer.

        Window i asks for scores from ``lowest[i]`` to ``highest[i]`` with ``anchors[i]``, among
        rows of its label, itself left out, or (not ``same``) of all others.  Ties go to the smaller id.
        """
        lengths = (anchors.astype(np.float64) ** 2).sum(axis=1)
        slack = self.slack + 1e-6 * np.sqrt(lengths)
        ids, scores = (np.full((len(anchors), k), NONE) for _ in range(2))

        def distance(score):
            return np.sqrt(np.maximum(lengths + self.longest - 2 * score.astype(np.float64), 0))

        inner, outer = distance(highest) - slack, distance(lowest) + slack
        inner[highest == np.iinfo(np.int64).max] = 0
        outer[lowest == NONE] = np.inf

        def leaf(rows, asked):
            found = anchors[asked] @ self.matrix[rows].T
            alike = anchor_labels[asked, None] == self.labels[rows]
            fits = (alike & (anchor_ids[asked, None] != self.ids[rows]) if same else ~alike)
            fits &= (found >= lowest[asked, None]) & (found <= highest[asked, None])
            fits &= found >= scores[asked, -1:]
            some = fits.any(axis=1)
            asked = asked[some]
            if not len(asked):
                return
            found = np.concatenate([scores[asked], np.where(fits, found, NONE)[some]], axis=1)
            names = np.concatenate([ids[asked], np.broadcast_to(self.ids[rows], (len(asked), len(rows)))],
                                   axis=1)
            best = np.lexsort((names, np.where(found == NONE, np.inf, -found.astype(np.float64))))[:, :k]
            scores[asked] = np.take_along_axis(found, best, 1)
            ids[asked] = np.take_along_axis(names, best, 1)
            full = asked[scores[asked, -1] != NONE]
            outer[full] = np.minimum(outer[full], (distance(scores[:, -1]) + slack)[full])

        def visit(node, asked):
            if not node.children:
                return leaf(node.rows, asked)
            to_points = np.sqrt(np.maximum(lengths[asked, None] + self.longest - 2.0 * (
                anchors[asked] @ self.matrix[node.points].T), 0))
            for i in np.argsort(to_points[:, :len(node.children)].sum(axis=0)):
                # By the triangle inequality, from the distance to every split point.
                least = np.maximum(to_points - node.farthest[:, i], node.nearest[:, i] - to_points).max(axis=1)
                most = (to_points + node.farthest[:, i]).min(axis=1)
                meets = (least <= outer[asked]) & (most >= inner[asked])
                if meets.any():
                    visit(node.children[i], asked[meets])

        if len(anchors) and len(self.ids):
            visit(self.root, np.arange(len(anchors)))
        return ids, scores


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its own kind does.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` has ``vec_id``.
    Components x count as floor(scale * x), and scores are exact inner products of these.
    An anchor's positives are the ``positives`` best other rows of its label.  For each, the
    ``negatives`` best rows of other labels with a score from ``least_percent`` of the positive's
    up to the positive's own are returned: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to the smaller vec_id.

    Rows with a null vec_id or label, or a null, empty or non-finite vector take no part.  Of
    several rows with one vec_id only the one with the smallest label and vector counts.  Shorter
    vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & finite(F.col("embedding")))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("label", "embedding")).alias("of")).select(
        "vec_id", F.xxhash64("of.label").alias("label"), "of.embedding")
    rows, rows_path = write_scratch(rows, "labelled-vectors")
    asked = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id",
                      "left_semi")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    def whole(series):
        return np.floor(matrix_of(series, width) * scale).astype(np.int64)

    def build(block):
        return HyperplaneTree(block["vec_id"].to_numpy(), whole(block["embedding"]),
                              block["label"].to_numpy())

    def answers(ids, scores, **more):
        row, place = np.nonzero(scores != NONE)
        return pd.DataFrame({name: values[row] for name, values in more.items()}
                            | {"vec_id": ids[row, place], "score": scores[row, place]})

    def nearest(tree, batch) -> Iterator[pd.DataFrame]:
        anchor = batch["vec_id"].to_numpy()
        every = np.full(len(anchor), NONE), np.full(len(anchor), np.iinfo(np.int64).max)
        found = tree.search(whole(batch["embedding"]), anchor, batch["label"].to_numpy(), *every, True,
                            positives)
        yield answers(*found, anchor_id=anchor)

    def below(tree, batch) -> Iterator[pd.DataFrame]:
        times = batch["tops"].map(len).to_numpy()
        anchor, highest = np.repeat(batch["vec_id"].to_numpy(), times), np.concatenate(batch["tops"].to_numpy())
        found = tree.search(np.repeat(whole(batch["embedding"]), times, axis=0), anchor,
                            np.repeat(batch["label"].to_numpy(), times),
                            -(-least_percent * highest // 100), highest, False, negatives)
        yield answers(*found, anchor_id=anchor, top=highest)

    def best(found, key, count):
        order = Window.partitionBy(*key).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = best(visited_blocks(rows, asked, build, nearest, "anchor_id long, vec_id long, score long"),
                ["anchor_id"], positives)
    near, near_path = write_scratch(near, "positives")
    tops = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("score")).alias("tops"))
    windows = asked.join(tops, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = best(visited_blocks(rows, windows, build, below,
                                "anchor_id long, top long, vec_id long, score long"),
                 ["anchor_id", "top"], negatives)
    out = (near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("top"))
           .join(found, ["anchor_id", "top"])
           .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                   F.col("top").alias("positive_score"), F.col("score").alias("negative_score")))
    out, _ = write_scratch(out, "hard-negatives")
    for path in (rows_path, near_path):
        remove_scratch(spark, path)
    return out
