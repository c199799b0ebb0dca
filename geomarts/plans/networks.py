"""Contact-graph communities and influence, and channels with similar audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import graph, sketches, social
from geomarts.plans import sql
from geomarts.plans.profiles import _inputs
from geomarts.plans.social import CONTACTS_CTE
from geomarts.session import checkpointed


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the contact graph: smallest member id and size per user."""
    events, _ = _inputs(spark, data_dir)
    edges = social.contact_edges(events).select(F.col("user_left").alias("src"), F.col("user_right").alias("dst"))
    labels = graph.connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )


def contact_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of users in the directed message graph, with in- and out-degree."""
    events, _ = _inputs(spark, data_dir)
    edges = social.direct_messages(events).select(F.col("user_id").alias("src"), F.col("recipient_id").alias("dst"))
    return graph.pagerank(edges, damping).select(F.col("node").alias("user_id"), "rank", "in_degree", "out_degree")


def similar_channels_approx(
    spark: SparkSession, data_dir: str, min_members: int = 5, num_hashes: int = 256, rows_per_band: int = 4
) -> DataFrame:
    """Channel pairs with at least half of their members in common, and their Jaccard similarity.

    MinHash signatures find the pairs, so hardly one is missed (1 in 10,000 at a similarity of
    0.6); the members of those pairs are then counted, so none is listed wrongly.
    """
    events, _ = _inputs(spark, data_dir)
    members = checkpointed(social.memberships(events).select("channel_id", "user_id"))
    sig = checkpointed(sketches.minhash_signatures(members, "channel_id", "user_id", num_hashes).where(F.col("size") >= min_members))
    pairs = sketches.similar_pairs(sig, "channel_id", rows_per_band, min_estimate=0.4)
    similar = sketches.exact_similarity(pairs, sig, members, "channel_id", "user_id").where("jaccard >= 0.5")
    return similar.select(
        F.col("channel_id_left").alias("channel_left"), F.col("channel_id_right").alias("channel_right"), F.col("jaccard").alias("est_jaccard")
    )


# ---------------------------------------------------------------- reference SQL

CONTACT_COMPONENTS_SQL = "WITH RECURSIVE " + ",\n".join([sql.normalized_events_cte(), CONTACTS_CTE]) + """,
und AS (SELECT user_left AS a, user_right AS b FROM con UNION ALL SELECT user_right, user_left FROM con),
reach(node, label) AS (
  SELECT a, a FROM und
  UNION
  SELECT u.b, r.label FROM reach r JOIN und u ON u.a = r.node
),
lab AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM lab"""
