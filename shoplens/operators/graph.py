"""Iterative graph computations: connected components and damped page ranking.

Both repeat joins and aggregations until nothing changes.  Every step is
written as a table below ``spark.checkpoint.dir``, so a lost executor
recomputes at most one step, and is deleted once its successor is written.
Only single numbers come back to the driver to decide whether to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize, remove_scratch, write_scratch


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` are undirected; null ends and self-links are ignored, so a node
    without links does not appear.  Each step every node joins the neighbour
    whose hash is smallest, and each such group shrinks to one node.  As the
    hashes are random, a constant share of the nodes goes per step, whatever
    the graph looks like: a chain of n nodes needs about log(n) steps.
    """
    spark = links.sparkSession
    ends = links.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    edges, edges_path = write_scratch(ends.where(F.col("src") != F.col("dst")).distinct(), "links")
    merged = []
    while not edges.isEmpty():
        both = edges.union(edges.select("dst", "src"))
        nearest = F.min(F.struct(F.xxhash64("dst").alias("order"), F.col("dst").alias("head")))
        own = F.struct(F.xxhash64("src").alias("order"), F.col("src").alias("head"))
        heads = (both.groupBy("src").agg(nearest.alias("nearest"))
                 .select(F.col("src").alias("node"), F.least("nearest", own)["head"].alias("head")))
        heads, heads_path = write_scratch(heads, "heads")
        merged.append((heads, heads_path))
        shrunk = (edges.join(heads.toDF("src", "a"), "src").join(heads.toDF("dst", "b"), "dst")
                  .where(F.col("a") != F.col("b"))
                  .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
                  .distinct())
        shrunk, shrunk_path = write_scratch(shrunk, "links")
        remove_scratch(spark, edges_path)
        edges, edges_path = shrunk, shrunk_path
    if not merged:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("component"))
    labels = merged[-1][0]
    for heads, _ in reversed(merged[:-1]):
        later = labels.toDF("head", "final")
        labels = heads.join(later, "head", "left").select(
            "node", F.coalesce("final", "head").alias("head"))
    labels, _ = write_scratch(labels, "labels")
    for path in [edges_path, *(path for _, path in merged)]:
        remove_scratch(spark, path)
    smallest, _ = write_scratch(labels.groupBy("head").agg(F.min("node").alias("component")),
                                "smallest")
    return labels.join(smallest, "head").select("node", "component")


def group_components(members: DataFrame, group_cols: list[str],
                     item_col: str = "item_id") -> DataFrame:
    """Connected components of items linked by sharing a group.

    Items of one group are all connected, so each is linked to the group's
    smallest item and no item pairs are formed.  Each item ends with the
    smallest item id of its component and the component's size.
    """
    rows = materialize(members.select(F.struct(*group_cols).alias("g"), F.col(item_col).alias("item"))
                       .distinct())
    first = materialize(rows.groupBy("g").agg(F.min("item").alias("first")))
    links = rows.join(first, "g").select("item", "first").distinct()
    found = connected_components(links, "item", "first")
    labels = (rows.select("item").distinct().join(found, F.col("item") == F.col("node"), "left")
              .select("item", F.coalesce("component", "item").alias("component_id")))
    labels = materialize(labels)
    sizes = materialize(labels.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, "component_id").select(
        F.col("item").alias(item_col), "component_id", "component_size")


def damped_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Stationary scores of a damped random walk over weighted edges.

    ``edges`` has ``src``, ``dst`` and ``weight``.  A walker follows an
    out-edge with probability proportional to its weight, jumps to a
    uniformly chosen node with probability ``1 - damping``, and jumps
    uniformly from nodes without out-edges.  Iterates until the L1 change
    is below ``tolerance``, which shrinks by ``damping`` each step; returns
    ``node`` and ``score`` (summing to 1).
    """
    spark = edges.sparkSession
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = (edges.join(out_weight, "src")
                   .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    transitions = materialize(transitions)
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")),
                   "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    nodes = materialize(nodes)
    count = nodes.count()
    if count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores, path, change = nodes.withColumn("score", F.lit(1.0 / count)), None, 1.0
    mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    while change >= tolerance:
        base = (1.0 - damping) / count + damping * mass / count
        flow = (scores.join(transitions, scores["node"] == transitions["src"])
                .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("inflow")))
        new = (scores.join(flow, scores["node"] == flow["dst"], "left")
               .select("node", "dangling",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                       .alias("score"), F.col("score").alias("previous")))
        new, new_path = write_scratch(new, "rank")
        change, mass = new.agg(
            F.sum(F.abs(F.col("score") - F.col("previous"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0))).first()
        if path:
            remove_scratch(spark, path)
        scores, path = new.select("node", "dangling", "score"), new_path
    return scores.select("node", "score")
