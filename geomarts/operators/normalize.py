"""Normalisation of the raw event log and of the city table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import parse_utc_text
from geomarts.schemas import EVENT_TYPES

# A coordinate text after trimming and comma repair: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

EVENT_COLUMNS = [
    "event_type",
    "user_id",
    "recipient_id",
    "channel_id",
    "message_id",
    "reaction_type",
    "message_text",
    "ts",
    "lat",
    "lon",
    "load_date",
]


def _typed(kind: str, value: Column) -> Column:
    return F.when(F.col("event_type") == kind, value)


def event_time() -> Column:
    """One UTC event time: a valid ``message_ts`` for messages, else a valid ``datetime``."""
    known = F.col("event_type").isin(*EVENT_TYPES)
    return F.when(
        known,
        F.coalesce(
            _typed("message", parse_utc_text(F.col("event.message_ts"))),
            parse_utc_text(F.col("event.datetime")),
        ),
    )


def valid_location() -> Column:
    """True when both coordinates are present and within the valid degree ranges."""
    return (
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lon").between(-180.0, 180.0)
    )


def event_actor() -> Column:
    """The acting user of a raw row: sender, reactor or subscriber by event type."""
    return F.coalesce(
        _typed("message", F.col("event.message_from")),
        _typed("reaction", F.col("event.reaction_from")),
        _typed("subscription", F.col("event.user")),
    )


def normalize_events(raw: DataFrame) -> DataFrame:
    """Flatten the nested log into one typed row per delivered row (copies kept).

    Type matching is exact; rows of a null or unknown type keep their type but
    get null payload columns. Coordinates are kept only as a valid pair.
    """
    located = valid_location()
    return raw.select(
        F.col("event_type"),
        event_actor().alias("user_id"),
        _typed("message", F.col("event.message_to")).alias("recipient_id"),
        _typed("subscription", F.col("event.subscription_channel")).alias("channel_id"),
        _typed("message", F.col("event.message_id")).alias("message_id"),
        _typed("reaction", F.col("event.reaction_type")).alias("reaction_type"),
        _typed("message", F.col("event.message")).alias("message_text"),
        event_time().alias("ts"),
        F.when(located, F.col("lat")).alias("lat"),
        F.when(located, F.col("lon")).alias("lon"),
        F.col("date").try_cast("date").alias("load_date"),
    )


def places_sender() -> Column:
    """True for messages that say where a user was and when."""
    return (F.col("event_type") == "message") & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("lat").isNotNull()


def messages_with_sender(events: DataFrame) -> DataFrame:
    """Messages usable for per-user geography: typed, with sender, time and location."""
    return events.where(places_sender()).select("user_id", "recipient_id", "message_id", "ts", "lat", "lon")


def counted_events(events: DataFrame) -> DataFrame:
    """Rows the activity counters count: a known type, a time and a location."""
    return events.where(
        F.col("event_type").isin(*EVENT_TYPES) & F.col("ts").isNotNull() & F.col("lat").isNotNull()
    )


def _coordinate(text: Column) -> Column:
    cleaned = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+\z", ""), ",", ".")
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def _zone_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").cast("int").alias("zone_id"),
        F.col("city"),
        _coordinate(F.col("lat")).alias("lat"),
        _coordinate(F.col("lng")).alias("lon"),
        F.col("timezone"),
    )


def _zone_ok() -> Column:
    return (
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lon").between(-180.0, 180.0)
    )


def normalize_zones(raw: DataFrame) -> DataFrame:
    """The zone dimension: cities whose coordinates read as valid decimal degrees."""
    return _zone_columns(raw).where(_zone_ok())


def rejected_zones(raw: DataFrame) -> DataFrame:
    """City rows left out of the zone dimension, with the reason, for the run report."""
    parsed = _zone_columns(raw)
    reason = (
        F.when(F.col("lat").isNull(), F.lit("unreadable latitude"))
        .when(F.col("lon").isNull(), F.lit("unreadable longitude"))
        .otherwise(F.lit("coordinates out of range"))
    )
    return parsed.where(~_zone_ok() | F.col("lat").isNull() | F.col("lon").isNull()).select(
        "zone_id", "city", reason.alias("reason")
    )
