"""Time parsing and calendar buckets.

Event times are UTC wall-clock values kept as ``timestamp_ntz``; every
calendar bucket (day, ISO week, month) is taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form of a time text: date, a space, time, and an optional 1-6 digit fraction.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_utc_text(text) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` into ``timestamp_ntz``; anything else is null.

    The pattern check rejects other layouts that a cast would accept (``T``
    separators, bare dates, zone suffixes); ``try_cast`` then rejects texts
    that match the layout but name no real instant (30 February, hour 24).
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(UTC_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def local_time(ts, timezone) -> Column:
    """UTC wall-clock time converted to the wall-clock time of a per-row IANA zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    timezone = F.col(timezone) if isinstance(timezone, str) else timezone
    return F.convert_timezone(F.lit("UTC"), timezone, ts)


def week_start(ts) -> Column:
    """Monday of the ISO week of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", ts))


def month_start(ts) -> Column:
    """First day of the month of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of a wall-clock time (no time zone involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def minute_index(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock time (no time zone involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return hour_index(ts).cast("long") * 60 + F.minute(ts)
