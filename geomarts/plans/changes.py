"""What changed between two versions of the marts, so that systems fed by them update only those rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators.normalize import normalize_events
from geomarts.plans import activity, delivery, profiles, social, sql
from geomarts.plans.storage import overwrite_parquet
from geomarts.session import checkpointed, prepare_session, work_path
from geomarts.sources.dataset import GeoDataset

# The key columns of each mart, and columns that differ in every run.
MART_KEYS = {
    "user_geo_profile": ("user_id",),
    "zone_activity": ("zone_id", "month_start", "week_start"),
    "friend_recommendations": ("user_left", "user_right"),
}
RUN_COLUMNS = ("processed_dttm",)


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ignored: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Rows added, removed or changed between two tables with the same columns and a unique key without nulls.

    Returns the ``keys``, ``change`` (``insert``, ``delete`` or ``update``), ``changed_columns`` in the order
    of the table, and ``row``, the new row or, if deleted, the old one. Null equals null;
    differences in ``ignored`` alone are no change.
    """
    side = lambda table, name: table.select(*keys, F.struct(*new.columns).alias(name))
    both = side(old, "_old").join(side(new, "_new"), list(keys), "full_outer")
    compared = [c for c in new.columns if c not in (*keys, *ignored)]
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in compared)))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").when(F.size(differing) > 0, "update")
    return both.select(
        *keys,
        change.alias("change"),
        F.when(change == "update", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.coalesce("_new", "_old").alias("row"),
    ).where("change IS NOT NULL")


def write_changes(changes: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write inserted and updated rows in full to ``path/rows`` and the keys of deleted ones to ``path/deleted``."""
    overwrite_parquet(changes.where("change <> 'delete'").select("row.*"), f"{path}/rows")
    overwrite_parquet(changes.where("change = 'delete'").select(*keys), f"{path}/deleted")


def publish_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], path: str) -> DataFrame:
    """Changes of all marts in one list, each mart's rows written below ``path``: ``mart, row_key, change, changed_columns``.

    ``row_key`` joins the key values as text with bars.
    """
    listed = []
    for mart, keys in MART_KEYS.items():
        changes = checkpointed(table_changes(old[mart], new[mart], keys))
        write_changes(changes, keys, f"{path}/{mart}")
        row_key = F.concat_ws("|", *(F.col(k).cast("string") for k in keys))
        listed.append(changes.select(F.lit(mart).alias("mart"), row_key.alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, listed)


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the late delivery changes in the user, zone and friend marts built from the log before it."""
    prepare_session(spark)
    ds = GeoDataset.in_folder(data_dir)
    zones = ds.zones(spark)
    merged = delivery.merged_store(spark, ds)

    logs = ds.events(spark), normalize_events(delivery.read_store(spark, merged))
    # Pairs are far more than users, so those that both logs recommend alike are left out where they are formed.
    users = [social.recommendable_users(events, zones) for events in logs]

    def marts(events: DataFrame, own: DataFrame, other: DataFrame) -> dict[str, DataFrame]:
        return {
            "user_geo_profile": profiles.build_user_profiles(events, zones),
            "zone_activity": activity.build_zone_activity(events, zones),
            "friend_recommendations": social.recommend_friends(own, unlike=other),
        }

    before, after = marts(logs[0], *users), marts(logs[1], *reversed(users))
    return publish_changes(before, after, work_path(spark, "mart-changes"))


# ---------------------------------------------------------------- reference SQL


def _changes_sql(mart: str, old: str, new: str, columns: Sequence[str]) -> str:
    keys = MART_KEYS[mart]
    row_key = " || '|' || ".join(f"CAST(coalesce(o.{k}, n.{k}) AS VARCHAR)" for k in keys)
    differing = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in columns if c not in keys)
    return f"""SELECT '{mart}' AS mart, {row_key} AS row_key,
       CASE WHEN o.{keys[0]} IS NULL THEN 'insert' WHEN n.{keys[0]} IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN o.{keys[0]} IS NULL OR n.{keys[0]} IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{differing}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({old}) o FULL JOIN ({new}) n ON {' AND '.join(f'o.{k} = n.{k}' for k in keys)}"""


MART_CHANGE_FEED_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    _changes_sql(mart, old, new, columns)
    for mart, old, new, columns in (
        ("user_geo_profile", profiles.USER_GEO_PROFILE_MART_SQL, delivery.USER_PROFILE_LATE_REFRESH_SQL, delivery.USER_MART.names),
        (
            "zone_activity",
            activity.ZONE_ACTIVITY_MART_SQL,
            delivery.ZONE_ACTIVITY_LATE_REFRESH_SQL,
            ["month", "week", *(f"{p}_{n}" for p in ("week", "month") for n in ("message", "reaction", "subscription", "user"))],
        ),
        ("friend_recommendations", social.FRIEND_RECOMMENDATION_MART_SQL, social.friend_recommendation_sql(sql.with_ctes(sql.MERGED_RAW_CTE, sql.normalized_events_cte("merged_raw"))), ["zone_id", "local_time"]),
    )
) + ") WHERE change <> 'update' OR len(changed_columns) > 0"
