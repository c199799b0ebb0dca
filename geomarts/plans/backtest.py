"""Did past friend recommendations come true?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators.normalize import places_sender
from geomarts.operators.presence import circumstances, near_spans
from geomarts.operators.social import contact_marks, direct_messages, may_have_met, shares_a_channel
from geomarts.operators.zones import assign_zone
from geomarts.plans import sql
from geomarts.plans.profiles import _inputs
from geomarts.session import checkpointed

PAIR = ["user_left", "user_right"]


def month_starts(first: dt.datetime | None, last: dt.datetime | None) -> list[dt.date]:
    """Firsts of a month after ``first`` and up to ``last``."""
    found, month = [], first and dt.date(first.year, first.month, 1)
    while month and dt.datetime(month.year, month.month, 1) <= last:
        if dt.datetime(month.year, month.month, 1) > first:
            found.append(month)
        month = (month + dt.timedelta(days=31)).replace(day=1)
    return found


def backtest_recommendations(events: DataFrame, zones: DataFrame, radius_km: float = 1.0, days: int = 30) -> DataFrame:
    """For each first of a month and zone: pairs ``recommended`` then, ``new_pairs`` who began to message within ``days``, and those that are both.

    A recommendation uses only what was known: rows that had happened and had been delivered by
    then. All months are worked out together, from the spans in which positions held, instead of
    one mart for each. A pair belongs to the zone of the user with the smaller id; new pairs of
    whom that position isn't known are left out. Months whose ``days`` aren't over yet are too.
    """
    span = events.agg(F.min("ts"), F.max("ts")).first()
    months = month_starts(span[0], span[1] and span[1] - dt.timedelta(days=days))
    if not months:
        nothing = "as_of timestamp_ntz, zone_id int, recommended long, new_pairs long, came_true long"
        return events.sparkSession.createDataFrame([], nothing)
    asked = F.array(*(F.lit(m) for m in months))
    # The first month in which a row is known, and the months in which something holds.
    known_at = F.array_min(F.filter(asked, lambda m: (F.col("ts") <= m.cast("timestamp_ntz")) & (F.col("load_date") <= m)))
    each = lambda holds: F.explode(F.filter(asked, holds)).alias("as_of")
    within = lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until")))

    known = events.withColumn("since", known_at).where("since IS NOT NULL")
    spots = known.where(places_sender()).groupBy("user_id", "since").agg(F.max(F.struct("ts", "message_id", "lat", "lon")).alias("spot"))
    members = known.where("event_type = 'subscription' AND channel_id IS NOT NULL AND user_id IS NOT NULL")
    members = members.groupBy("channel_id", "user_id").agg(F.min("since").alias("since"))
    ends = [F.least("user_id", "recipient_id").alias("user_left"), F.greatest("user_id", "recipient_id").alias("user_right")]
    # Contacts know both when the first message was known and when it was sent.
    contacts = direct_messages(events).withColumn("since", known_at).groupBy(*ends).agg(F.min("since").alias("_met"), F.min("ts").alias("_began"))
    contacts = checkpointed(contacts)

    spans = assign_zone(circumstances(spots, members).drop("was", "next").withColumn("touched", F.lit(True)), zones).drop("city", "timezone", "distance_km")
    spans = checkpointed(spans.join(contact_marks(contacts), "user_id", "left"))

    # Most pairs never meet and are only counted. The few that may have met are kept one by one.
    near = near_spans(spans, radius_km, period_days=28).where(shares_a_channel("_a", "_z"))
    zone = F.when(F.col("_a.user_id") < F.col("_z.user_id"), F.col("_a.zone_id")).otherwise(F.col("_z.zone_id")).alias("zone_id")
    kept = [F.when(may_have_met("_a", "_z"), F.col(user)).alias(user) for user in PAIR]
    found = checkpointed(near.select(*kept, zone, each(within)).groupBy("as_of", "zone_id", *PAIR).agg(F.count(F.lit(1)).alias("pairs")))
    recommended = (
        found.where("user_left IS NOT NULL")
        .join(contacts, PAIR, "left")
        .where("_met IS NULL OR as_of < _met")
        .select(*PAIR, "as_of", F.lit(1).alias("recommended"), F.lit(0).alias("new"))
    )
    soon = lambda m: (F.col("_began") > m.cast("timestamp_ntz")) & (F.col("_began") <= F.date_add(m, days).cast("timestamp_ntz"))
    new = contacts.select(*PAIR, each(soon), F.lit(0).alias("recommended"), F.lit(1).alias("new"))
    pairs = recommended.unionByName(new).groupBy("as_of", *PAIR).agg(F.max("recommended").alias("recommended"), F.max("new").alias("new"))
    zoned = spans.select(F.col("user_id").alias("user_left"), "zone_id", each(within))
    pairs = pairs.join(zoned, ["as_of", "user_left"]).select("as_of", "zone_id", "recommended", "new", (F.col("recommended") * F.col("new")).alias("both"))
    strangers = found.where("user_left IS NULL").select("as_of", "zone_id", F.col("pairs").alias("recommended"), F.lit(0).alias("new"), F.lit(0).alias("both"))
    total = lambda value, name: F.sum(value).cast("long").alias(name)
    counted = pairs.unionByName(strangers).groupBy("as_of", "zone_id").agg(total("recommended", "recommended"), total("new", "new_pairs"), total("both", "came_true"))
    return counted.withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))


def friend_recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many recommended pairs began to message within 30 days, per month and zone."""
    return backtest_recommendations(*_inputs(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

FRIEND_RECOMMENDATION_BACKTEST_SQL = sql.with_ctes(sql.normalized_events_cte(), sql.ZONES_CTE) + f""",
months AS (
  SELECT as_of FROM (SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS as_of FROM ev)
  WHERE as_of > (SELECT min(ts) FROM ev) AND as_of + INTERVAL 30 DAY <= (SELECT max(ts) FROM ev)
),
known AS (SELECT as_of, ev.* FROM ev JOIN months ON ts <= as_of AND load_date <= CAST(as_of AS DATE)),
latest AS (
  SELECT as_of, user_id, lat, lon FROM known WHERE event_type = 'message' AND user_id IS NOT NULL AND lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, user_id ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) = 1
),
{sql.zoned_cte('latest', 'spots')},
members AS (SELECT DISTINCT as_of, channel_id, user_id FROM known WHERE event_type = 'subscription' AND channel_id IS NOT NULL AND user_id IS NOT NULL),
sharing AS (
  SELECT DISTINCT a.as_of, a.user_id AS user_left, b.user_id AS user_right
  FROM members a JOIN members b ON a.as_of = b.as_of AND a.channel_id = b.channel_id AND a.user_id < b.user_id
),
met AS (
  SELECT DISTINCT as_of, least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right
  FROM known WHERE event_type = 'message' AND user_id <> recipient_id
),
recommended AS (
  SELECT s.as_of, user_left, user_right FROM sharing s
  JOIN spots a ON a.as_of = s.as_of AND a.user_id = user_left JOIN spots b ON b.as_of = s.as_of AND b.user_id = user_right
  WHERE {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 1
  EXCEPT SELECT as_of, user_left, user_right FROM met
),
began AS (
  SELECT least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right, min(ts) AS first_ts
  FROM ev WHERE event_type = 'message' AND user_id <> recipient_id AND ts IS NOT NULL GROUP BY ALL
),
new_pairs AS (SELECT as_of, user_left, user_right FROM began JOIN months ON first_ts > as_of AND first_ts <= as_of + INTERVAL 30 DAY),
marked AS (
  SELECT as_of, user_left, user_right, coalesce(r.yes, false) AS was_recommended, coalesce(n.yes, false) AS is_new
  FROM (SELECT *, true AS yes FROM recommended) r FULL JOIN (SELECT *, true AS yes FROM new_pairs) n USING (as_of, user_left, user_right)
)
SELECT m.as_of, s.zone_id, count(*) FILTER (WHERE was_recommended) AS recommended, count(*) FILTER (WHERE is_new) AS new_pairs,
       count(*) FILTER (WHERE was_recommended AND is_new) AS came_true
FROM marked m JOIN spots s ON s.as_of = m.as_of AND s.user_id = m.user_left GROUP BY ALL"""
