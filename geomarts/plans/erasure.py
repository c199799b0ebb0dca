"""Erasure of users who ask for it, from the event store and every mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.plans.delivery import run_nightly
from geomarts.plans.storage import published, read_version, write_version
from geomarts.session import work_path

# Who acts in an event; rows of other users only mention an erased one as the recipient.
ACTORS = ("message_from", "reaction_from", "user")


def without_users(raw: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Raw event rows whose actor is not in ``user_ids`` (a column ``user_id``), with erased recipients set to null.

    Copies stay, and so do rows without an actor. Ids that never occur change nothing.
    """
    # Stored, the list has a known size, so Spark sends a short one to every task and shuffles only for a long one.
    listed = published(user_ids.select(F.col("user_id").cast("long").alias("_erased")).where("_erased IS NOT NULL").distinct(), work_path(raw.sparkSession, "erased"))
    kept = raw
    for actor in ACTORS:
        kept = kept.join(listed, F.col(f"event.{actor}") == F.col("_erased"), "left_anti")
    marked = kept.join(listed, F.col("event.message_to") == F.col("_erased"), "left")
    recipient = F.when(F.col("_erased").isNull(), F.col("event.message_to"))
    return marked.withColumn("event", F.when(F.col("event").isNotNull(), F.col("event").withField("message_to", recipient))).select(raw.columns)


def erase_users(spark: SparkSession, store_path: str, cities_path: str, marts_path: str, user_ids: DataFrame) -> DataFrame:
    """Erase users from the event store, rebuild the marts from what remains, and return the remaining events.

    ``store_path`` holds versions of the raw log as kept by ``write_version``, ``marts_path`` the marts
    of ``run_nightly``. Every step writes a complete new version before it empties all earlier
    ones, so an erasure that stopped anywhere is completed by running it again.
    """
    remaining = write_version(without_users(read_version(spark, store_path), user_ids), store_path)
    run_nightly(spark, remaining, cities_path, marts_path)
    return read_version(spark, store_path)
