"""Column expressions used across the marts."""

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_as_written, unit_vector
from geomarts.functions.time import (
    parse_utc_text,
    local_time,
    week_start,
    month_start,
    hour_index,
    minute_index,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "haversine_as_written",
    "unit_vector",
    "parse_utc_text",
    "local_time",
    "week_start",
    "month_start",
    "hour_index",
    "minute_index",
]
