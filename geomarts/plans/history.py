"""The cities of the user mart with dates of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators.history import city_history
from geomarts.operators.normalize import places_sender
from geomarts.operators.zones import assign_zone
from geomarts.plans import sql
from geomarts.plans.profiles import HOME_CHOICE_SQL, _inputs


def build_profile_history(events: DataFrame, zones: DataFrame, home_days: int = 27) -> DataFrame:
    """Each user's current and home city with the dates on which the user mart said so.

    A message counts from the date on which it had been both sent and delivered. So a late one
    never changes what the history says about earlier dates, and a further delivery only ends
    open rows and adds new ones. Dates after the latest delivery are left out.
    """
    latest = events.agg(F.max("load_date")).first()[0]
    known = F.greatest("load_date", F.to_date("ts"))
    messages = events.where(places_sender() & F.col("load_date").isNotNull()).select("user_id", "message_id", "ts", "lat", "lon", known.alias("known"))
    return city_history(assign_zone(messages.where(F.col("known") <= F.lit(latest)), zones), home_days)


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of current and home cities, to join past facts with what the user mart said then."""
    return build_profile_history(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

# The stays of every date by themselves: each pair of a user and a date is taken for a user.
USER_PROFILE_HISTORY_SQL = sql.BASE + """,
dates AS (SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS day FROM ev),
known AS (
  SELECT z.* REPLACE ({'id': z.user_id, 'day': day} AS user_id)
  FROM zmsgs z JOIN dates ON z.load_date <= day AND CAST(z.ts AS DATE) <= day
),
""" + sql.STAYS_CTE.replace("FROM zmsgs", "FROM known") + ",\n" + HOME_CHOICE_SQL + """,
said AS (
  SELECT hs.user_id.id AS user_id, hs.user_id.day AS day, l.city AS act_city, h.city AS home_city
  FROM home hs
  JOIN (SELECT user_id, arg_max(city, stay_seq) AS city FROM stays GROUP BY user_id) l ON l.user_id = hs.user_id
  LEFT JOIN stays h ON h.user_id = hs.user_id AND h.stay_seq = hs.home_seq
),
changes AS (
  SELECT *, lag(day) OVER w IS NULL OR act_city IS DISTINCT FROM lag(act_city) OVER w OR home_city IS DISTINCT FROM lag(home_city) OVER w AS changed
  FROM said WINDOW w AS (PARTITION BY user_id ORDER BY day)
)
SELECT user_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS DATE) AS valid_to, act_city, home_city
FROM changes WHERE changed"""
