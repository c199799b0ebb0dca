"""Graph algorithms on edge-list DataFrames, iterated to convergence.

Each round is a join plus an aggregation with map-side combine. The state of
every round is checkpointed to the shared checkpoint folder, which bounds the
lineage (and the recomputation after a lost executor) to one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import checkpointed


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation with pointer jumping: in each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Stops when no label changes, so the result does not depend on a
    fixed number of rounds.
    """
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct()
    both = checkpointed(both)
    labels = checkpointed(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        proposals = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        spread = proposals.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            spread.alias("s")
            .join(spread.select(F.col("node").alias("label"), F.col("label").alias("_ll")), "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
        )
        jumped = checkpointed(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6) -> DataFrame:
    """PageRank of a directed graph (``src -> dst``, duplicate edges counted once).

    Rank mass of nodes without out-edges is spread evenly over all nodes, so
    ranks sum to 1. Iterates until no rank changes by more than ``rel_tol`` of
    itself; the remaining error is then below ``rel_tol * damping / (1 - damping)``
    relative. A round is one join (edges, pre-partitioned by source, with the
    current ranks) and one aggregation over the contributions together with
    the previous ranks; its result is checkpointed, and one aggregate over it
    yields both the stop test and the next round's dangling mass.
    """
    e = edges.select("src", "dst").distinct()
    out_deg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    info = checkpointed(nodes.join(out_deg, "node", "left").join(in_deg, "node", "left").fillna(0, ["out_degree", "in_degree"]))
    n = info.count()
    if n == 0:
        return info.withColumn("rank", F.lit(0.0)).select("node", "rank", "in_degree", "out_degree")
    weighted = checkpointed(
        e.join(info.select(F.col("node").alias("src"), F.col("out_degree").alias("_out")), "src").repartition("src")
    )
    ranks = checkpointed(info.select("node", "out_degree", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out_degree") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        # Spark would send ranks that fit to every task through the driver, in every round anew.
        sends = weighted.join(ranks.select(F.col("node").alias("src"), F.col("rank").alias("_r")).hint("merge"), "src").select(
            F.col("dst").alias("node"),
            F.lit(None).cast("long").alias("out_degree"),
            F.lit(None).cast("double").alias("_prev"),
            (F.col("_r") / F.col("_out")).alias("_c"),
        )
        own = ranks.select("node", "out_degree", F.col("rank").alias("_prev"), F.lit(0.0).alias("_c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = checkpointed(
            sends.unionByName(own)
            .groupBy("node")
            .agg(F.max("out_degree").alias("out_degree"), F.max("_prev").alias("_prev"), F.sum("_c").alias("_in"))
            .select("node", "out_degree", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"), "_prev")
        )
        stats = new.agg(
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("change"),
        ).first()
        ranks = new.drop("_prev")
        dangling = stats["dangling"]
        if stats["change"] < rel_tol:
            break
    return ranks.join(info.select("node", "in_degree"), "node").select("node", "rank", "in_degree", "out_degree")
