"""Declared schemas of the raw inputs and of the normalised tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_PAYLOAD = StructType(
    [
        StructField("message_id", LongType()),
        StructField("message_from", LongType()),
        StructField("message_to", LongType()),
        StructField("message_ts", StringType()),
        StructField("message", StringType()),
        StructField("datetime", StringType()),
        StructField("reaction_type", StringType()),
        StructField("reaction_from", LongType()),
        StructField("subscription_channel", LongType()),
        StructField("user", LongType()),
    ]
)

RAW_EVENTS = StructType(
    [
        StructField("event", EVENT_PAYLOAD),
        StructField("event_type", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("date", StringType()),
    ]
)

# Coordinates arrive as text (decimal commas, stray spaces), so they are read as strings.
RAW_CITIES = StructType(
    [
        StructField("id", IntegerType()),
        StructField("city", StringType()),
        StructField("lat", StringType()),
        StructField("lng", StringType()),
        StructField("timezone", StringType()),
    ]
)

EVENTS = StructType(
    [
        StructField("event_type", StringType()),
        StructField("user_id", LongType()),
        StructField("recipient_id", LongType()),
        StructField("channel_id", LongType()),
        StructField("message_id", LongType()),
        StructField("reaction_type", StringType()),
        StructField("message_text", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("load_date", DateType()),
    ]
)

ZONES = StructType(
    [
        StructField("zone_id", IntegerType()),
        StructField("city", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("timezone", StringType()),
    ]
)

EVENT_TYPES = ("message", "reaction", "subscription")
