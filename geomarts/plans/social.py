"""Channels, contacts and the friend recommendation mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import local_time, month_start
from geomarts.operators import encounters, mobility, neighbours, social
from geomarts.operators.normalize import messages_with_sender as _messages
from geomarts.operators.zones import assign_zone
from geomarts.plans import profiles, sql
from geomarts.plans.storage import published
from geomarts.session import checkpointed, work_path
from geomarts.plans.profiles import _inputs

FRIEND_COLUMNS = ["user_left", "user_right", "processed_dttm", "zone_id", "local_time"]


def _members(events: DataFrame) -> DataFrame:
    """Who belongs to which channel, checkpointed: pairing reads it several times and it is far smaller than the log."""
    return checkpointed(social.memberships(events).select("channel_id", "user_id"))


def _positions(events: DataFrame) -> DataFrame:
    """Each sender's latest position, checkpointed for the same reason."""
    return checkpointed(mobility.last_position(_messages(events)))


def recommendable_users(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Users with their last position, its zone and local time, and the channels and contacts that recommendations depend on."""
    located = assign_zone(mobility.last_position(_messages(events)), zones)
    located = located.select("user_id", "lat", "lon", "zone_id", local_time("ts", "timezone").alias("local_time"))
    return social.recommendable(located, _members(events), social.contact_edges(events))


def recommend_friends(
    users: DataFrame, radius_km: float = 1.0, processed_at: Column | None = None, unlike: DataFrame | None = None
) -> DataFrame:
    """The friend mart from ``recommendable_users``; with ``unlike``, those of another time, without most rows that are the same at both."""
    pairs = social.pairs_among(users, radius_km, unlike)
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return pairs.select("user_left", "user_right", stamp.cast("timestamp").alias("processed_dttm"), "zone_id", "local_time")


def build_friend_recommendations(
    events: DataFrame, zones: DataFrame, radius_km: float = 1.0, processed_at: Column | None = None
) -> DataFrame:
    """Nearby users (last positions under ``radius_km`` apart) sharing a channel and never in contact.

    Only nearby users are compared (grid join), so the co-subscriber list, which is
    quadratic in channel size, is never built. Zone and local time come from the left
    user's position, located once per user.
    """
    return recommend_friends(recommendable_users(events, zones), radius_km, processed_at)


def friend_recommendation_mart(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """The friend mart: users under 1 km apart who share a channel and never messaged, with zone and local time.

    Written as the new version of the mart at ``mart_path`` (without one, in a fresh folder) and read back.
    """
    return published(build_friend_recommendations(*_inputs(spark, data_dir)), mart_path or work_path(spark, "friend-recommendations"))


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who were within 1 km and 60 minutes of each other, on how many days, and when first and last.

    Messages at exactly (0, 0) are left out: a failed location is no meeting place.
    """
    events, _ = _inputs(spark, data_dir)
    located = _messages(events).where("NOT (lat = 0 AND lon = 0)").select("user_id", "ts", "lat", "lon")
    return encounters.user_encounters(checkpointed(located.distinct()))


def friend_suggestion_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten people nearby for each user to get to know, best first."""
    events, _ = _inputs(spark, data_dir)
    positions = mobility.last_position(_messages(events)).select("user_id", "lat", "lon")
    contacts = checkpointed(social.contact_edges(events).select("user_left", "user_right"))
    return social.best_suggestions(social.compared_pairs(positions, _members(events), contacts))


def friend_suggestion_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest people further away, for users to whom the feed suggests fewer than ten."""
    return neighbours.fill_suggestions(*_suggestion_inputs(spark, data_dir))


def _suggestion_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Recommended pairs, last positions, channel members and contacts."""
    events, _ = _inputs(spark, data_dir)
    positions, members = _positions(events), _members(events)
    contacts = checkpointed(social.contact_edges(events).select("user_left", "user_right"))
    pairs = checkpointed(social.recommended_pairs(positions.select("user_id", "lat", "lon"), members, contacts).select("user_left", "user_right"))
    return pairs, positions, members, contacts


def channel_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channel memberships with first and last subscription time."""
    events, _ = _inputs(spark, data_dir)
    return social.memberships(events)


def channel_sizes(spark: SparkSession, data_dir: str, first_month: str = "2025-09-01") -> DataFrame:
    """Members per channel, their growth by month end from ``first_month`` on, and the pairs the channel implies."""
    events, _ = _inputs(spark, data_dir)
    members = social.memberships(events).withColumn("_m", month_start("first_ts"))
    subs = events.where(
        (F.col("event_type") == "subscription") & F.col("channel_id").isNotNull() & F.col("user_id").isNotNull()
    )
    first = F.lit(first_month).cast("date")
    span = subs.agg(F.greatest(F.max(month_start("ts")), first).alias("hi"), F.max("ts").alias("latest")).first()
    totals = members.groupBy("channel_id").agg(F.count(F.lit(1)).alias("members"))
    if span["latest"] is None:
        growth = totals.select("channel_id", F.array().cast("array<bigint>").alias("members_by_month_end"))
    else:
        n_months = F.months_between(F.lit(span["hi"]), first).cast("int") + 1
        monthly = (
            members.where(F.col("_m").isNotNull())
            .groupBy("channel_id", F.months_between("_m", first).cast("int").alias("_k"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .groupBy("channel_id")
            .agg(F.collect_list(F.struct("_k", "_c")).alias("_by_month"))
        )
        growth = totals.join(monthly, "channel_id", "left").select(
            "channel_id",
            F.transform(
                F.sequence(F.lit(0), n_months - 1),
                lambda i: F.aggregate(
                    F.filter(F.coalesce("_by_month", F.array().cast("array<struct<_k:int,_c:bigint>>")), lambda s: s["_k"] <= i),
                    F.lit(0).cast("long"),
                    lambda acc, s: acc + s["_c"],
                ),
            ).alias("members_by_month_end"),
        )
    return totals.join(growth, "channel_id").select(
        "channel_id",
        "members",
        "members_by_month_end",
        (F.col("members") * (F.col("members") - 1) / 2).cast("long").alias("pair_count"),
    )


def co_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All user pairs with a channel in common, giant channels included."""
    events, _ = _inputs(spark, data_dir)
    return social.co_subscribers(_members(events))


def shared_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared channels and Jaccard similarity per co-subscribing pair."""
    events, _ = _inputs(spark, data_dir)
    return social.shared_channel_counts(_members(events))


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected contact edges with per-direction message counts."""
    events, _ = _inputs(spark, data_dir)
    return social.contact_edges(events)


def uncontacted_co_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-subscribing pairs that never exchanged a message."""
    events, _ = _inputs(spark, data_dir)
    return social.uncontacted_co_subscribers(_members(events), social.contact_edges(events))


def nearby_pairs(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Pairs of users whose last positions are within ``radius_km``."""
    events, _ = _inputs(spark, data_dir)
    return social.nearby_pairs(_positions(events), radius_km)


def contact_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct contacts, messages sent and received, and channels."""
    events, _ = _inputs(spark, data_dir)
    edges = social.contact_edges(events)
    members = social.memberships(events)
    zero = F.lit(0).cast("long")
    parts = (
        edges.select(F.col("user_left").alias("user_id"), F.lit(1).cast("long").alias("contacts"),
                     F.col("messages_left_to_right").alias("sent"), F.col("messages_right_to_left").alias("received"), zero.alias("channels"))
        .unionByName(edges.select(F.col("user_right").alias("user_id"), F.lit(1).cast("long").alias("contacts"),
                                  F.col("messages_right_to_left").alias("sent"), F.col("messages_left_to_right").alias("received"), zero.alias("channels")))
        .unionByName(members.select("user_id", zero.alias("contacts"), zero.alias("sent"), zero.alias("received"), F.lit(1).cast("long").alias("channels")))
    )
    return parts.groupBy("user_id").agg(*[F.sum(c).cast("long").alias(c) for c in ("contacts", "sent", "received", "channels")])


def friend_recommendations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend recommendations per zone: pairs, users involved, and the most recommended user."""
    mart = build_friend_recommendations(*_inputs(spark, data_dir))
    # Every pair counts for both of its users, so one pass gives the pairs as well.
    sides = mart.select("zone_id", F.explode(F.array("user_left", "user_right")).alias("user_id"))
    per_user = sides.groupBy("zone_id", "user_id").agg(F.count(F.lit(1)).alias("_pairs"))
    zones = per_user.groupBy("zone_id").agg(
        (F.sum("_pairs") / 2).cast("long").alias("pairs"),
        F.count(F.lit(1)).alias("users"),
        F.max(F.struct(F.col("_pairs"), (-F.col("user_id")).alias("_neg"))).alias("_top"),
    )
    return zones.select("zone_id", "pairs", "users", (-F.col("_top._neg")).alias("top_user"), F.col("_top._pairs").alias("top_user_pairs"))


def channel_zone_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each channel per current city, with share and the channel's top zone."""
    events, zones = _inputs(spark, data_dir)
    members = social.memberships(events).select("channel_id", "user_id")
    current = mobility.current_city(_messages(events), zones).select("user_id", "zone_id")
    per_zone = members.join(current, "user_id").groupBy("channel_id", "zone_id").agg(F.count(F.lit(1)).alias("members"))
    by_channel = Window.partitionBy("channel_id")
    return per_zone.select(
        "channel_id",
        "zone_id",
        "members",
        (F.col("members") / F.sum("members").over(by_channel)).alias("share"),
        (F.row_number().over(by_channel.orderBy(F.desc("members"), "zone_id")) == 1).alias("is_top"),
    )


def dangling_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients that never act in the log."""
    events, _ = _inputs(spark, data_dir)
    known = events.where(F.col("event_type").isin("message", "reaction", "subscription") & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("recipient_id")
    ).distinct()
    received = events.where((F.col("event_type") == "message") & F.col("recipient_id").isNotNull())
    return (
        received.join(known, "recipient_id", "left_anti")
        .groupBy("recipient_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("user_id").alias("senders"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


# Distance bands of a direct message, lower bounds in km with their labels.
DISTANCE_BANDS = [(0.0, "<1 km"), (1.0, "1-10 km"), (10.0, "10-100 km"), (100.0, "100-1000 km"), (1000.0, ">=1000 km")]


def _band(km: Column) -> Column:
    expr = None
    for lower, label in reversed(DISTANCE_BANDS):
        expr = F.when(km >= lower, F.lit(label)) if expr is None else expr.when(km >= lower, F.lit(label))
    return expr


def message_recipient_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct messages per sender zone and distance band to the recipient's last position."""
    events, zones = _inputs(spark, data_dir)
    msgs = _messages(events).where(F.col("recipient_id").isNotNull() & (F.col("recipient_id") != F.col("user_id")))
    positions = mobility.last_position(_messages(events)).select(
        F.col("user_id").alias("recipient_id"), F.col("lat").alias("_rlat"), F.col("lon").alias("_rlon")
    )
    located = assign_zone(msgs.join(positions, "recipient_id"), zones)
    km = haversine_km("lat", "lon", "_rlat", "_rlon")
    return located.groupBy("zone_id", _band(km).alias("band")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id", "recipient_id").alias("pairs")
    )


# ---------------------------------------------------------------- reference SQL

_EV = sql.with_ctes(sql.normalized_events_cte())

MEMBERS_CTE = """mem AS (
  SELECT channel_id, user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS subscriptions
  FROM ev WHERE event_type = 'subscription' AND channel_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)"""

CONTACTS_CTE = """con AS (
  SELECT least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right,
         count(*) FILTER (WHERE user_id < recipient_id) AS messages_left_to_right,
         count(*) FILTER (WHERE user_id > recipient_id) AS messages_right_to_left
  FROM ev WHERE event_type = 'message' AND user_id IS NOT NULL AND recipient_id IS NOT NULL AND user_id <> recipient_id
  GROUP BY ALL
)"""

COSUB_CTE = """cosub AS (
  SELECT DISTINCT a.user_id AS user_left, b.user_id AS user_right
  FROM mem a JOIN mem b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
)"""

POSITIONS_CTE = """pos AS (
  SELECT user_id, lat, lon, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) AS _rn FROM msgs)
  WHERE _rn = 1
)"""

NEAR_CTE = f"""near AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM pos a JOIN pos b ON a.user_id < b.user_id
  WHERE {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 1.0
)"""

CHANNEL_MEMBERSHIPS_SQL = sql.with_ctes(sql.normalized_events_cte(), MEMBERS_CTE) + "SELECT * FROM mem"

CO_SUBSCRIBERS_SQL = sql.with_ctes(sql.normalized_events_cte(), MEMBERS_CTE, COSUB_CTE) + "SELECT * FROM cosub"

SHARED_CHANNEL_COUNTS_SQL = sql.with_ctes(sql.normalized_events_cte(), MEMBERS_CTE) + """,
per_user AS (SELECT user_id, count(*) AS c FROM mem GROUP BY ALL),
sh AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared
  FROM mem a JOIN mem b ON a.channel_id = b.channel_id AND a.user_id < b.user_id GROUP BY ALL
)
SELECT sh.user_left, sh.user_right, sh.shared, sh.shared / (l.c + r.c - sh.shared) AS jaccard
FROM sh JOIN per_user l ON l.user_id = sh.user_left JOIN per_user r ON r.user_id = sh.user_right"""

CONTACT_EDGES_SQL = sql.with_ctes(sql.normalized_events_cte(), CONTACTS_CTE) + "SELECT * FROM con"

UNCONTACTED_CO_SUBSCRIBERS_SQL = sql.with_ctes(sql.normalized_events_cte(), MEMBERS_CTE, COSUB_CTE, CONTACTS_CTE) + """
SELECT user_left, user_right FROM cosub ANTI JOIN con USING (user_left, user_right)"""

NEARBY_PAIRS_SQL = sql.with_ctes(sql.normalized_events_cte(), sql.MESSAGES_CTE, POSITIONS_CTE, NEAR_CTE) + "SELECT * FROM near"

FRIEND_CTE = f"""friends AS (
  SELECT n.user_left, n.user_right FROM near n
  WHERE EXISTS (SELECT 1 FROM mem a JOIN mem b ON a.channel_id = b.channel_id
                WHERE a.user_id = n.user_left AND b.user_id = n.user_right)
    AND NOT EXISTS (SELECT 1 FROM con c WHERE c.user_left = n.user_left AND c.user_right = n.user_right)
),
posz AS (
  SELECT * FROM (
    SELECT p.*, z.zone_id, z.timezone,
           row_number() OVER (PARTITION BY p.user_id ORDER BY {sql.haversine_sql('p.lat', 'p.lon', 'z.lat', 'z.lon')}, z.zone_id) AS _rn
    FROM pos p CROSS JOIN zones z)
  WHERE _rn = 1
),
mart AS (
  SELECT f.user_left, f.user_right, TIMESTAMPTZ '2000-01-01 00:00:00+00' AS processed_dttm, p.zone_id,
         {sql.local_sql('p.ts', 'p.timezone')} AS local_time
  FROM friends f JOIN posz p ON p.user_id = f.user_left
)"""

def _friend_base(events: str = sql.with_ctes(sql.normalized_events_cte())) -> str:
    return events.rstrip() + ",\n" + ",\n".join((sql.ZONES_CTE, sql.MESSAGES_CTE, MEMBERS_CTE, CONTACTS_CTE, POSITIONS_CTE, NEAR_CTE, FRIEND_CTE))


def friend_recommendation_sql(events: str) -> str:
    """The friend mart, without the run time, over the events that the common table expression ``ev`` of ``events`` gives."""
    return _friend_base(events) + "\nSELECT user_left, user_right, zone_id, local_time FROM mart"


_FRIEND_BASE = _friend_base()

FRIEND_RECOMMENDATION_MART_SQL = _FRIEND_BASE + "SELECT user_left, user_right, zone_id, local_time FROM mart"

FRIEND_RECOMMENDATIONS_PER_ZONE_SQL = _FRIEND_BASE + """,
sides AS (SELECT zone_id, user_left AS user_id FROM mart UNION ALL SELECT zone_id, user_right FROM mart),
pu AS (SELECT zone_id, user_id, count(*) AS n FROM sides GROUP BY ALL),
top AS (
  SELECT zone_id, count(*) AS users, arg_max(user_id, (n, -user_id)) AS top_user, max(n) AS top_user_pairs FROM pu GROUP BY ALL
)
SELECT zone_id, (SELECT count(*) FROM mart m WHERE m.zone_id = top.zone_id) AS pairs, users, top_user, top_user_pairs FROM top"""

CONTACT_DEGREES_SQL = sql.with_ctes(sql.normalized_events_cte(), MEMBERS_CTE, CONTACTS_CTE) + """,
parts AS (
  SELECT user_left AS user_id, 1 AS contacts, messages_left_to_right AS sent, messages_right_to_left AS received, 0 AS channels FROM con
  UNION ALL SELECT user_right, 1, messages_right_to_left, messages_left_to_right, 0 FROM con
  UNION ALL SELECT user_id, 0, 0, 0, 1 FROM mem
)
SELECT user_id, CAST(sum(contacts) AS BIGINT) AS contacts, CAST(sum(sent) AS BIGINT) AS sent,
       CAST(sum(received) AS BIGINT) AS received, CAST(sum(channels) AS BIGINT) AS channels
FROM parts GROUP BY ALL"""

CHANNEL_ZONE_SPREAD_SQL = sql.BASE + ",\n" + MEMBERS_CTE + """,
cur AS (
  SELECT user_id, zone_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) AS _rn FROM zmsgs)
  WHERE _rn = 1
),
pz AS (SELECT channel_id, zone_id, count(*) AS members FROM mem JOIN cur USING (user_id) GROUP BY ALL)
SELECT channel_id, zone_id, members, members / sum(members) OVER (PARTITION BY channel_id) AS share,
       row_number() OVER (PARTITION BY channel_id ORDER BY members DESC, zone_id) = 1 AS is_top
FROM pz"""

DANGLING_RECIPIENTS_SQL = _EV + """
SELECT recipient_id, count(*) AS messages, count(DISTINCT user_id) AS senders, min(ts) AS first_ts, max(ts) AS last_ts
FROM ev WHERE event_type = 'message' AND recipient_id IS NOT NULL
  AND recipient_id NOT IN (SELECT user_id FROM ev WHERE event_type IN ('message', 'reaction', 'subscription') AND user_id IS NOT NULL)
GROUP BY ALL"""

MESSAGE_RECIPIENT_DISTANCE_SQL = sql.BASE + ",\n" + POSITIONS_CTE + f""",
dm AS (
  SELECT z.zone_id, z.user_id, z.recipient_id, {sql.haversine_sql('z.lat', 'z.lon', 'p.lat', 'p.lon')} AS km
  FROM zmsgs z JOIN pos p ON p.user_id = z.recipient_id
  WHERE z.recipient_id IS NOT NULL AND z.recipient_id <> z.user_id
)
SELECT zone_id, CASE WHEN km >= 1000 THEN '>=1000 km' WHEN km >= 100 THEN '100-1000 km' WHEN km >= 10 THEN '10-100 km'
                     WHEN km >= 1 THEN '1-10 km' ELSE '<1 km' END AS band,
       count(*) AS messages, count(DISTINCT (user_id, recipient_id)) AS pairs
FROM dm GROUP BY ALL"""

CHANNEL_SIZES_SQL = sql.with_ctes(sql.normalized_events_cte(), MEMBERS_CTE) + """,
span AS (
  SELECT TIMESTAMP '2025-09-01' AS lo, max(date_trunc('month', ts)) AS hi
  FROM ev WHERE event_type = 'subscription' AND channel_id IS NOT NULL AND user_id IS NOT NULL
),
months AS (SELECT CAST(generate_series AS DATE) AS m FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH)),
grid AS (
  SELECT c.channel_id, mo.m, count(x.user_id) AS cnt
  FROM (SELECT DISTINCT channel_id FROM mem) c CROSS JOIN months mo
  LEFT JOIN mem x ON x.channel_id = c.channel_id AND x.first_ts < mo.m + INTERVAL 1 MONTH
  GROUP BY ALL
),
arr AS (SELECT channel_id, list(cnt ORDER BY m) AS members_by_month_end FROM grid GROUP BY ALL),
tot AS (SELECT channel_id, count(*) AS members FROM mem GROUP BY ALL)
SELECT channel_id, members, members_by_month_end, CAST(members * (members - 1) / 2 AS BIGINT) AS pair_count
FROM tot JOIN arr USING (channel_id)"""

USER_ENCOUNTERS_SQL = sql.with_ctes(sql.normalized_events_cte(), sql.MESSAGES_CTE) + f""",
spots AS (SELECT DISTINCT user_id, ts, lat, lon FROM msgs WHERE NOT (lat = 0 AND lon = 0)),
met AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, greatest(a.ts, b.ts) AS ts
  FROM spots a JOIN spots b ON a.user_id < b.user_id AND b.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts + INTERVAL 60 MINUTE
  WHERE {sql.haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} < 1.0)
SELECT user_left, user_right, count(DISTINCT CAST(ts AS DATE)) AS meeting_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM met GROUP BY ALL"""

FRIEND_SUGGESTION_FEED_SQL = f"""WITH mart AS ({FRIEND_RECOMMENDATION_MART_SQL}),
pos AS ({profiles.LAST_POSITION_SQL}), edges AS ({CONTACT_EDGES_SQL}), members AS ({CHANNEL_MEMBERSHIPS_SQL}),
contacts AS (SELECT user_left AS u, user_right AS v FROM edges UNION ALL SELECT user_right, user_left FROM edges),
ways AS (SELECT user_left AS u, user_right AS v FROM mart UNION ALL SELECT user_right, user_left FROM mart),
described AS (
  SELECT w.u, w.v,
         (SELECT count(*) FROM contacts a JOIN contacts b ON a.v = b.v WHERE a.u = w.u AND b.u = w.v) AS common_contacts,
         (SELECT count(*) FROM members a JOIN members b USING (channel_id) WHERE a.user_id = w.u AND b.user_id = w.v) AS shared_channels,
         {sql.haversine_sql('p.lat', 'p.lon', 'q.lat', 'q.lon')} AS distance_km
  FROM ways w JOIN pos p ON p.user_id = w.u JOIN pos q ON q.user_id = w.v),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY u ORDER BY common_contacts DESC, shared_channels DESC, distance_km, v) AS INTEGER) AS rank FROM described)
SELECT u AS user_id, rank, v AS suggested_id, common_contacts, shared_channels, distance_km FROM ranked WHERE rank <= 10"""

FRIEND_SUGGESTION_FILL_SQL = f"""WITH feed AS ({FRIEND_SUGGESTION_FEED_SQL}),
pos AS ({profiles.LAST_POSITION_SQL}), edges AS ({CONTACT_EDGES_SQL}), members AS ({CHANNEL_MEMBERSHIPS_SQL}),
contacts AS (SELECT user_left AS u, user_right AS v FROM edges UNION ALL SELECT user_right, user_left FROM edges),
short AS (SELECT p.user_id, p.lat, p.lon, count(f.rank) AS listed FROM pos p LEFT JOIN feed f USING (user_id) GROUP BY ALL HAVING count(f.rank) < 10),
shared AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM members a JOIN members b USING (channel_id) WHERE a.user_id <> b.user_id),
far AS (
  SELECT s.user_id, s.listed, q.user_id AS suggested_id, {sql.haversine_sql('s.lat', 's.lon', 'q.lat', 'q.lon')} AS distance_km
  FROM short s JOIN shared ON shared.u = s.user_id JOIN pos q ON q.user_id = shared.v
  WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.u = s.user_id AND c.v = q.user_id)),
ranked AS (
  SELECT *, CAST(listed + row_number() OVER (PARTITION BY user_id ORDER BY distance_km, suggested_id) AS INTEGER) AS rank
  FROM far WHERE distance_km >= 1)
SELECT user_id, rank, suggested_id, distance_km FROM ranked WHERE rank <= 10"""
