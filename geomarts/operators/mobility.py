"""Per-user geography: positions, current city, registrations, route and home.

Every "latest" or "earliest" message of a user is a ``max``/``min`` over the
struct ``(ts, message_id, lat, lon, ...)``, an aggregation with map-side
combine, so a user with a large share of the log costs one partial row per
input partition rather than one oversized task. Struct ordering puts nulls
first, which is the order the marts define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import local_time
from geomarts.operators.zones import assign_zone


def _position(messages: DataFrame, choose) -> DataFrame:
    chosen = messages.groupBy("user_id").agg(choose(F.struct("ts", "message_id", "lat", "lon")).alias("_m"))
    return chosen.select("user_id", "_m.lat", "_m.lon", "_m.ts", "_m.message_id")


def last_position(messages: DataFrame) -> DataFrame:
    """Each sender's latest located, timed message: ``user_id, lat, lon, ts, message_id``."""
    return _position(messages, F.max)


def first_position(messages: DataFrame) -> DataFrame:
    """Each sender's earliest located, timed message: ``user_id, lat, lon, ts, message_id``."""
    return _position(messages, F.min)


def current_city(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone of each sender's last message and the local time of that message."""
    return assign_zone(last_position(messages), zones).select(
        "user_id",
        "zone_id",
        F.col("city").alias("act_city"),
        "timezone",
        F.col("ts").alias("last_ts"),
        local_time(F.col("ts"), F.col("timezone")).alias("local_time"),
    )


def registrations(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Each sender's first located, timed message: when and where the user registered."""
    return assign_zone(first_position(messages), zones).select("user_id", F.col("ts").alias("registered_ts"), "zone_id", "message_id")


def _home_choice(home_days: int):
    qualifying = F.max(
        F.when(F.col("days") > home_days, F.struct("stay_seq", "zone_id", "city", "days"))
    )
    only = F.max(F.struct("stay_seq", "zone_id", "city", "days"))
    return F.coalesce(qualifying, F.when(F.count(F.lit(1)) == 1, only))


def home_city(stay_days: DataFrame, home_days: int = 27) -> DataFrame:
    """Home: the latest stay longer than ``home_days`` days, else the only stay, else null."""
    return (
        stay_days.groupBy("user_id")
        .agg(_home_choice(home_days).alias("_home"))
        .select(
            "user_id",
            F.col("_home.zone_id").alias("home_zone_id"),
            F.col("_home.city").alias("home_city"),
            F.col("_home.days").alias("home_days_stayed"),
        )
    )


def _route():
    return F.transform(F.array_sort(F.collect_list(F.struct("stay_seq", "city"))), lambda s: s["city"])


def travel_route(stay_rows: DataFrame) -> DataFrame:
    """Cities of each user's stays in order (returns listed again) and the number of stays."""
    return stay_rows.groupBy("user_id").agg(
        _route().alias("travel_array"),
        F.count(F.lit(1)).alias("travel_count"),
        F.count_distinct("zone_id").alias("distinct_cities"),
    )


def user_profiles(stay_days: DataFrame, home_days: int = 27) -> DataFrame:
    """The user mart from stays with durations, in one aggregation per user."""
    agg = stay_days.groupBy("user_id").agg(
        F.max(F.struct("stay_seq", "city", "timezone", "last_ts")).alias("_last"),
        _home_choice(home_days).alias("_home"),
        _route().alias("travel_array"),
        F.count(F.lit(1)).alias("travel_count"),
    )
    return agg.select(
        "user_id",
        F.col("_last.city").alias("act_city"),
        F.col("_home.city").alias("home_city"),
        F.col("_last.timezone").alias("timezone"),
        "travel_count",
        "travel_array",
        local_time(F.col("_last.last_ts"), F.col("_last.timezone")).alias("local_time"),
    )
