"""MinHash signatures and locality-sensitive hashing for similar member sets.

Signatures are ``num_hashes`` minimum aggregations of seeded 64-bit hashes of
the members, computed per set with map-side combine, so a set as large as a
quarter of the log costs no more than any other. Bands of ``rows_per_band``
signature values give candidate pairs through an equi-join; the Jaccard
similarity of a candidate is estimated from the fraction of equal signature
values, and counted from the members of the few pairs that pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, num_hashes: int = 256) -> DataFrame:
    """One row per set: ``set_col``, ``size`` and ``signature`` (array of ``num_hashes`` minima)."""
    mins = [F.min(F.xxhash64(F.col(item_col), F.lit(i))).alias(f"_h{i}") for i in range(num_hashes)]
    sig = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("size"), *mins)
    return sig.select(set_col, "size", F.array(*[F.col(f"_h{i}") for i in range(num_hashes)]).alias("signature"))


def similar_pairs(
    signatures: DataFrame, set_col: str, rows_per_band: int = 4, min_estimate: float = 0.5
) -> DataFrame:
    """Pairs (left < right) sharing at least one band, with estimated Jaccard at least ``min_estimate``."""
    num_hashes = signatures.select(F.size("signature")).first()
    if num_hashes is None:
        return signatures.sparkSession.createDataFrame([], f"{set_col}_left bigint, {set_col}_right bigint, est_jaccard double")
    k = num_hashes[0]
    bands = k // rows_per_band
    keyed = signatures.select(
        set_col,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("signature", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("_band", "_key"),
    )
    left = keyed.select(F.col(set_col).alias("_l"), "_band", "_key")
    right = keyed.select(F.col(set_col).alias("_r"), "_band", "_key")
    candidates = left.join(right, ["_band", "_key"]).where(F.col("_l") < F.col("_r")).select("_l", "_r").distinct()
    sig_l = signatures.select(F.col(set_col).alias("_l"), F.col("signature").alias("_sl"))
    sig_r = signatures.select(F.col(set_col).alias("_r"), F.col("signature").alias("_sr"))
    equal = F.aggregate(
        F.zip_with("_sl", "_sr", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    )
    return (
        candidates.join(sig_l, "_l")
        .join(sig_r, "_r")
        .select(
            F.col("_l").alias(f"{set_col}_left"),
            F.col("_r").alias(f"{set_col}_right"),
            (equal / F.lit(float(k))).alias("est_jaccard"),
        )
        .where(F.col("est_jaccard") >= min_estimate)
    )


def exact_similarity(pairs: DataFrame, sets: DataFrame, members: DataFrame, set_col: str, item_col: str) -> DataFrame:
    """Replace the estimates of ``similar_pairs`` by ``jaccard``, from the ``size`` of both sets and their common members."""
    left, right = f"{set_col}_left", f"{set_col}_right"
    side = lambda table, name: table.withColumnRenamed(set_col, name)
    common = (
        pairs.select(left, right)
        .join(side(members.select(set_col, item_col), left), left)
        .join(side(members.select(set_col, item_col), right), [right, item_col])
        .groupBy(left, right)
        .agg(F.count(F.lit(1)).alias("_common"))
    )
    sizes = sets.select(set_col, "size")
    return (
        common.join(side(sizes, left).withColumnRenamed("size", "_left"), left)
        .join(side(sizes, right).withColumnRenamed("size", "_right"), right)
        .select(left, right, (F.col("_common") / (F.col("_left") + F.col("_right") - F.col("_common"))).alias("jaccard"))
    )
