"""Reference SQL building blocks (DuckDB dialect) over the raw tables.

The marts are checked against plain SQL formulations: cross join plus
``row_number`` for nearest zones, whole-partition windows for stays. They
state what each mart returns, independently of the Spark plans.
"""

# A valid time text: the exact layout, an hour below 24, and a real calendar instant.
def ts_expr(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"AND CAST(substr({text}, 12, 2) AS INTEGER) < 24 THEN TRY_CAST({text} AS TIMESTAMP) END"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END)))"


def normalized_events_cte(table: str = "geo_events", name: str = "ev", where: str | None = None) -> str:
    if where:
        return normalized_events_cte(table, f"{name}_all") + f""",
{name} AS (SELECT * FROM {name}_all WHERE {where})"""
    return f"""{name} AS (
  SELECT
    event_type,
    CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from
                    WHEN 'subscription' THEN event."user" END AS user_id,
    CASE WHEN event_type = 'message' THEN event.message_to END AS recipient_id,
    CASE WHEN event_type = 'subscription' THEN event.subscription_channel END AS channel_id,
    CASE WHEN event_type = 'message' THEN event.message_id END AS message_id,
    CASE WHEN event_type = 'reaction' THEN event.reaction_type END AS reaction_type,
    CASE WHEN event_type = 'message' THEN event.message END AS message_text,
    CASE WHEN event_type IN ('message', 'reaction', 'subscription') THEN coalesce(
      CASE WHEN event_type = 'message' THEN {ts_expr('event.message_ts')} END, {ts_expr('event.datetime')}) END AS ts,
    CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lat END AS lat,
    CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lon END AS lon,
    TRY_CAST(date AS DATE) AS load_date
  FROM {table}
)"""


def _coord(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(replace(trim({col}), ',', '.'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
        f"THEN TRY_CAST(replace(trim({col}), ',', '.') AS DOUBLE) END"
    )


ZONES_CTE = f"""zones AS (
  SELECT zone_id, city, lat, lon, timezone FROM (
    SELECT CAST(id AS INTEGER) AS zone_id, city, {_coord('lat')} AS lat, {_coord('lng')} AS lon, timezone
    FROM geo_cities)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)"""


def zoned_cte(source: str = "ev", name: str = "zoned") -> str:
    """Nearest zone per row of ``source`` (plain form: every zone, keep the first by distance, id)."""
    return f"""{source}_rid AS (SELECT *, row_number() OVER () AS _rid FROM {source}),
{name} AS (
  SELECT * EXCLUDE (_rn, _rid) FROM (
    SELECT e.*, z.zone_id, z.city, z.timezone,
           {haversine_sql('e.lat', 'e.lon', 'z.lat', 'z.lon')} AS distance_km,
           row_number() OVER (PARTITION BY e._rid ORDER BY {haversine_sql('e.lat', 'e.lon', 'z.lat', 'z.lon')}, z.zone_id) AS _rn
    FROM {source}_rid e LEFT JOIN zones z ON e.lat IS NOT NULL)
  WHERE _rn = 1
)"""


MESSAGES_CTE = """msgs AS (
  SELECT user_id, recipient_id, message_id, ts, lat, lon FROM ev
  WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL
)"""

# Counted events for the activity marts, with nearest zone.
COUNTED_CTE = """counted AS (
  SELECT * FROM zoned WHERE event_type IN ('message', 'reaction', 'subscription') AND ts IS NOT NULL AND lat IS NOT NULL
)"""

ZONED_MESSAGES_CTE = """zmsgs AS (
  SELECT * FROM zoned WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL
)"""

REGISTRATIONS_CTE = """regs AS (
  SELECT user_id, ts AS registered_ts, zone_id, message_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, message_id NULLS FIRST, lat, lon) AS _rn FROM zmsgs)
  WHERE _rn = 1
)"""

# Stays: runs of one zone in (ts, message_id, lat, lon) order, with the start rule of the original job.
STAYS_CTE = """ordered AS (
  SELECT *, lag(zone_id) OVER w AS prev_zone,
         row_number() OVER w AS _pos
  FROM zmsgs WINDOW w AS (PARTITION BY user_id ORDER BY ts, message_id NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST)
),
runs AS (
  SELECT *, sum(CASE WHEN prev_zone IS NULL OR prev_zone <> zone_id THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY _pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_seq
  FROM ordered
),
stay_rows AS (
  SELECT user_id, CAST(stay_seq AS INTEGER) AS stay_seq, any_value(zone_id) AS zone_id, any_value(city) AS city,
         any_value(timezone) AS timezone, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_messages,
         count(DISTINCT (ts, message_id, lat, lon)) = 1 AS single
  FROM runs GROUP BY user_id, stay_seq
),
linked AS (
  SELECT *, lag(last_ts) OVER (PARTITION BY user_id ORDER BY stay_seq) AS prev_last_ts,
            lead(first_ts) OVER (PARTITION BY user_id ORDER BY stay_seq) AS next_first_ts
  FROM stay_rows
),
stays AS (
  SELECT *, CAST(date_diff('day', CAST(CASE WHEN single AND prev_last_ts IS NOT NULL THEN prev_last_ts ELSE first_ts END AS DATE),
                 CAST(coalesce(next_first_ts, last_ts + INTERVAL 24 HOUR) AS DATE)) AS INTEGER) AS days,
            CAST(date_diff('day', CAST(first_ts AS DATE),
                 CAST(coalesce(next_first_ts, last_ts + INTERVAL 24 HOUR) AS DATE)) AS INTEGER) AS arrival_days
  FROM linked
)"""


def local_sql(ts: str, tz: str) -> str:
    return f"timezone({tz}, timezone('UTC', {ts}))"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def base_ctes(table: str = "geo_events", where: str | None = None, extra: tuple[str, ...] = ()) -> str:
    """Normalised events, zones, nearest zones, messages, counted events and registrations."""
    return with_ctes(
        *extra, normalized_events_cte(table, where=where), ZONES_CTE, zoned_cte(), MESSAGES_CTE, ZONED_MESSAGES_CTE,
        COUNTED_CTE, REGISTRATIONS_CTE,
    )


BASE = base_ctes()

# The raw log after merging the late delivery: distinct rows of both deliveries.
MERGED_RAW_CTE = """merged_raw AS (SELECT DISTINCT * FROM (SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_late))"""
MERGED_BASE = base_ctes("merged_raw", extra=(MERGED_RAW_CTE,))
