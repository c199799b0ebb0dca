"""User geography: inputs, nearest zones, positions, stays, routes, homes and the user mart.

Each ``*_of`` / ``build_*`` function works on DataFrames (normalised events and
zones); the functions named like the marts take ``(spark, data_dir)`` and read
a data folder laid out as in ``GeoDataset.in_folder``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import mobility, sequences
from geomarts.operators.normalize import EVENT_COLUMNS, messages_with_sender as _messages, normalize_zones, rejected_zones
from geomarts.operators.zones import assign_zone, assign_zone_as_written, zone_distance_matrix as _matrix
from geomarts.plans import sql
from geomarts.plans.storage import published
from geomarts.session import prepare_session, work_path
from geomarts.sources.dataset import GeoDataset


# At most this many rejected city rows are listed in the run log.


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    ds = GeoDataset.in_folder(data_dir)
    return ds.events(spark), ds.zones(spark)


def zoned_messages_of(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Messages with sender, time and location, each with its nearest zone."""
    return assign_zone(_messages(events), zones)


def stays_of(events: DataFrame, zones: DataFrame, single_start: str = "previous") -> DataFrame:
    """Stays with durations (see ``operators.sequences``)."""
    return sequences.stay_durations(sequences.stays(zoned_messages_of(events, zones)), single_start=single_start)


def build_user_profiles(events: DataFrame, zones: DataFrame, home_days: int = 27) -> DataFrame:
    """The user mart: current city, home city, route, stays count, time zone and local time."""
    return mobility.user_profiles(stays_of(events, zones), home_days=home_days)


# ---------------------------------------------------------------- jobs over a data folder


def events_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per delivered event row with a single UTC time, actor and location."""
    events, _ = _inputs(spark, data_dir)
    return events.select(*EVENT_COLUMNS)


def report_rejected_zones(raw_cities: DataFrame, logger: logging.Logger | None = None) -> list:
    """Log every city row left out of the zone dimension and return them all."""
    rejected = rejected_zones(raw_cities).collect()
    log = logger or logging.getLogger("geomarts.zones")
    for row in rejected:
        log.warning("city row %s (%s) rejected: %s", row["zone_id"], row["city"], row["reason"])
    return rejected


def zones_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension built from the city table with text coordinates; rejected rows are reported."""
    prepare_session(spark)
    ds = GeoDataset.in_folder(data_dir)
    raw = ds.raw_cities(spark)
    report_rejected_zones(raw)
    return normalize_zones(raw)


def messages_with_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages usable for per-user geography."""
    events, _ = _inputs(spark, data_dir)
    return _messages(events)


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised event with its nearest zone, distance and time zone."""
    events, zones = _inputs(spark, data_dir)
    return assign_zone(events, zones).select(
        "event_type", "user_id", "message_id", "ts", "lat", "lon", "zone_id", "city", "timezone", "distance_km"
    )


def nearest_zone_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone assignment of the legacy job (degrees used as radians), for comparing old and new marts."""
    events, zones = _inputs(spark, data_dir)
    return assign_zone_as_written(events, zones).select(
        "event_type", "user_id", "message_id", "ts", "lat", "lon", "zone_id", "distance_km"
    )


def zone_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance between every two zone centres."""
    _, zones = _inputs(spark, data_dir)
    return _matrix(zones)


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's latest known position."""
    events, _ = _inputs(spark, data_dir)
    return mobility.last_position(_messages(events))


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current city and the local time of the last message."""
    events, zones = _inputs(spark, data_dir)
    return mobility.current_city(_messages(events), zones)


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message that registers each user: first located, timed message."""
    events, zones = _inputs(spark, data_dir)
    return mobility.registrations(_messages(events), zones)


STAY_COLUMNS = ["user_id", "stay_seq", "zone_id", "city", "first_ts", "last_ts", "n_messages", "days"]


def user_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with their length in days under the original start rule."""
    events, zones = _inputs(spark, data_dir)
    return stays_of(events, zones).select(*STAY_COLUMNS)


def user_stays_arrival(spark: SparkSession, data_dir: str, home_days: int = 27) -> DataFrame:
    """Stays measured from their own arrival, with the home city that rule implies."""
    events, zones = _inputs(spark, data_dir)
    stays = stays_of(events, zones, single_start="arrival")
    homes = mobility.home_city(stays, home_days).select("user_id", F.col("home_city").alias("home_city_arrival"))
    return stays.join(homes, "user_id").select(*STAY_COLUMNS, "home_city_arrival")


def travel_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ordered cities of stays."""
    events, zones = _inputs(spark, data_dir)
    return mobility.travel_route(stays_of(events, zones))


def home_city(spark: SparkSession, data_dir: str, home_days: int = 27) -> DataFrame:
    """Each user's home city under the 27-day rule."""
    events, zones = _inputs(spark, data_dir)
    return mobility.home_city(stays_of(events, zones), home_days)


def user_geo_profile_mart(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """The user mart: per sender, current city, home city, route, number of stays, time zone and local time.

    Written as the new version of the mart at ``mart_path`` (without one, in a fresh folder) and read back.
    """
    events, zones = _inputs(spark, data_dir)
    return published(build_user_profiles(*_inputs(spark, data_dir)), mart_path or work_path(spark, "user-geo-profile"))


# ---------------------------------------------------------------- reference SQL

EVENTS_NORMALIZED_SQL = sql.with_ctes(sql.normalized_events_cte()) + "SELECT * FROM ev"

ZONES_NORMALIZED_SQL = sql.with_ctes(sql.ZONES_CTE) + "SELECT * FROM zones"

MESSAGES_WITH_SENDER_SQL = sql.with_ctes(sql.normalized_events_cte(), sql.MESSAGES_CTE) + "SELECT * FROM msgs"

NEAREST_ZONE_SQL = sql.BASE + """
SELECT event_type, user_id, message_id, ts, lat, lon, zone_id, city, timezone, distance_km FROM zoned"""

NEAREST_ZONE_AS_WRITTEN_SQL = sql.with_ctes(sql.normalized_events_cte(), sql.ZONES_CTE) + """,
ev_rid AS (SELECT *, row_number() OVER () AS _rid FROM ev),
legacy AS (
  SELECT e.*, z.zone_id,
         2 * 6371.0 * asin(sqrt(pow(sin((z.lat - e.lat) / 2), 2) + cos(z.lat) * cos(e.lat) * pow(sin((z.lon - e.lon) / 2), 2))) AS distance_km
  FROM ev_rid e LEFT JOIN zones z ON e.lat IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _rid ORDER BY isnan(distance_km), distance_km, zone_id) AS _rn FROM legacy
)
SELECT event_type, user_id, message_id, ts, lat, lon, zone_id, distance_km FROM ranked WHERE _rn = 1"""

ZONE_DISTANCE_MATRIX_SQL = sql.with_ctes(sql.ZONES_CTE) + f"""
SELECT a.zone_id AS from_zone_id, b.zone_id AS to_zone_id, {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
FROM zones a CROSS JOIN zones b"""

LAST_POSITION_SQL = sql.with_ctes(sql.normalized_events_cte(), sql.MESSAGES_CTE) + """
SELECT user_id, lat, lon, ts, message_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) AS _rn FROM msgs)
WHERE _rn = 1"""

CURRENT_CITY_SQL = sql.BASE + f"""
SELECT user_id, zone_id, city AS act_city, timezone, ts AS last_ts, {sql.local_sql('ts', 'timezone')} AS local_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) AS _rn FROM zmsgs)
WHERE _rn = 1"""

REGISTRATIONS_SQL = sql.BASE + "SELECT * FROM regs"

def stays_base(base: str = sql.BASE) -> str:
    return base + ",\n" + sql.STAYS_CTE + "\n"


STAYS_BASE = stays_base()

USER_STAYS_SQL = STAYS_BASE + "SELECT user_id, stay_seq, zone_id, city, first_ts, last_ts, n_messages, days FROM stays"

USER_STAYS_ARRIVAL_SQL = STAYS_BASE + """,
home AS (
  SELECT user_id, coalesce(
    max(CASE WHEN arrival_days > 27 THEN stay_seq END),
    CASE WHEN count(*) = 1 THEN max(stay_seq) END) AS home_seq
  FROM stays GROUP BY user_id
)
SELECT s.user_id, s.stay_seq, s.zone_id, s.city, s.first_ts, s.last_ts, s.n_messages, s.arrival_days AS days,
       h.city AS home_city_arrival
FROM stays s JOIN home hs ON s.user_id = hs.user_id
LEFT JOIN stays h ON h.user_id = hs.user_id AND h.stay_seq = hs.home_seq"""

TRAVEL_ROUTE_SQL = STAYS_BASE + """
SELECT user_id, list(city ORDER BY stay_seq) AS travel_array, count(*) AS travel_count,
       count(DISTINCT zone_id) AS distinct_cities
FROM stays GROUP BY user_id"""

HOME_CHOICE_SQL = """home AS (
  SELECT user_id, coalesce(
    max(CASE WHEN days > 27 THEN stay_seq END),
    CASE WHEN count(*) = 1 THEN max(stay_seq) END) AS home_seq
  FROM stays GROUP BY user_id
)"""

HOME_CITY_SQL = STAYS_BASE + ",\n" + HOME_CHOICE_SQL + """
SELECT hs.user_id, h.zone_id AS home_zone_id, h.city AS home_city, h.days AS home_days_stayed
FROM home hs LEFT JOIN stays h ON h.user_id = hs.user_id AND h.stay_seq = hs.home_seq"""

def user_geo_profile_sql(base: str = sql.BASE) -> str:
    """The user mart over the events of ``base``."""
    return stays_base(base) + ",\n" + HOME_CHOICE_SQL + _PROFILE_TAIL


_PROFILE_TAIL = f""",
last_stay AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY stay_seq DESC) AS _rn FROM stays) WHERE _rn = 1
),
route AS (
  SELECT user_id, list(city ORDER BY stay_seq) AS travel_array, count(*) AS travel_count FROM stays GROUP BY user_id
)
SELECT l.user_id, l.city AS act_city, h.city AS home_city, l.timezone, r.travel_count, r.travel_array,
       {sql.local_sql('l.last_ts', 'l.timezone')} AS local_time
FROM last_stay l
JOIN route r ON r.user_id = l.user_id
JOIN home hs ON hs.user_id = l.user_id
LEFT JOIN stays h ON h.user_id = hs.user_id AND h.stay_seq = hs.home_seq"""


USER_GEO_PROFILE_MART_SQL = user_geo_profile_sql()
