"""Zone activity: the zone mart, its running form, weekly/monthly views and zone reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.time import local_time, month_start, week_start
from geomarts.operators import activity, mobility
from geomarts.operators.normalize import counted_events, messages_with_sender as _messages
from geomarts.operators.zones import assign_zone
from geomarts.plans import sql
from geomarts.plans.profiles import _inputs, stays_of, zoned_messages_of
from geomarts.plans.storage import published
from geomarts.session import work_path

# Relative standard deviation of the distinct-user sketch, and the size below which counts are recounted exactly.
APPROX_RSD = 0.01
EXACT_BELOW = 200


def counted_zoned(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Counted events (known type, time, location) with their nearest zone."""
    return assign_zone(counted_events(events), zones)


def build_zone_activity(events: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone mart: weekly and monthly totals per (zone, month_start, week_start)."""
    regs = mobility.registrations(_messages(events), zones)
    return activity.zone_period_totals(counted_zoned(events, zones), regs)


def build_zone_activity_running(events: DataFrame, zones: DataFrame) -> DataFrame:
    """The running zone mart: one row per counted event with running counters."""
    regs = mobility.registrations(_messages(events), zones)
    return activity.running_zone_counters(counted_zoned(events, zones), regs)


def zone_activity_mart(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """Per zone, week and month: messages, reactions, subscriptions and new users.

    Written as the new version of the mart at ``mart_path`` (without one, in a fresh folder) and read back.
    """
    return published(build_zone_activity(*_inputs(spark, data_dir)), mart_path or work_path(spark, "zone-activity"))


def zone_activity_running_mart(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """Per counted event: running weekly and monthly counters of its zone.

    Written as the new version of the mart at ``mart_path`` (without one, in a fresh folder) and read back.
    """
    return published(build_zone_activity_running(*_inputs(spark, data_dir)), mart_path or work_path(spark, "zone-activity-running"))


def zone_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity per zone keyed by the Monday of the ISO week."""
    events, zones = _inputs(spark, data_dir)
    regs = mobility.registrations(_messages(events), zones)
    counts = activity.period_counts(counted_zoned(events, zones), regs, {"week_start": week_start("ts")})
    return counts.select(
        "zone_id",
        "week_start",
        activity.iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("week"),
        "messages",
        "reactions",
        "subscriptions",
        "registrations",
    )


def zone_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity per zone."""
    events, zones = _inputs(spark, data_dir)
    regs = mobility.registrations(_messages(events), zones)
    counts = activity.period_counts(counted_zoned(events, zones), regs, {"month_start": month_start("ts")})
    return counts.select("zone_id", "month_start", "messages", "reactions", "subscriptions", "registrations")


def _weekly_users(events: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    counted = counted_zoned(events, zones).withColumn("week_start", week_start("ts"))
    regs = mobility.registrations(_messages(events), zones)
    new_users = regs.groupBy("zone_id", week_start("registered_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_users")
    )
    return counted, new_users


def zone_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active users, senders and new users per zone and week."""
    counted, new_users = _weekly_users(*_inputs(spark, data_dir))
    # Distinct (zone, week, user, sent) first: a plain aggregation that combines map-side.
    per_user = counted.groupBy("zone_id", "week_start", "user_id").agg(
        F.max((F.col("event_type") == "message").cast("int")).alias("sent")
    )
    active = per_user.groupBy("zone_id", "week_start").agg(
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("sent") == 1, F.col("user_id"))).alias("senders"),
    )
    return active.join(new_users, ["zone_id", "week_start"], "left").select(
        "zone_id", "week_start", "active_users", "senders", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )


def zone_weekly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per zone and week (HyperLogLog++), exact for small counts.

    Groups whose estimate is below ``EXACT_BELOW`` are recounted exactly; that
    recount touches only small groups, so it stays cheap however large the log.
    """
    counted, _ = _weekly_users(*_inputs(spark, data_dir))
    approx = counted.groupBy("zone_id", "week_start").agg(
        F.approx_count_distinct("user_id", APPROX_RSD).alias("approx_active_users")
    )
    small = approx.where(F.col("approx_active_users") < EXACT_BELOW).select("zone_id", "week_start")
    exact = (
        counted.join(small, ["zone_id", "week_start"], "left_semi")
        .groupBy("zone_id", "week_start")
        .agg(F.count_distinct("user_id").alias("_exact"))
    )
    return approx.join(exact, ["zone_id", "week_start"], "left").select(
        "zone_id", "week_start", F.coalesce("_exact", "approx_active_users").cast("long").alias("approx_active_users")
    )


def zone_reaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactions per type in each zone and month, with distinct reactors and share."""
    events, zones = _inputs(spark, data_dir)
    reactions = counted_zoned(events.where(F.col("event_type") == "reaction"), zones)
    mix = reactions.groupBy("zone_id", month_start("ts").alias("month_start"), "reaction_type").agg(
        F.count(F.lit(1)).alias("reactions"), F.count_distinct("user_id").alias("reactors")
    )
    total = F.sum("reactions").over(Window.partitionBy("zone_id", "month_start"))
    return mix.withColumn("share", F.col("reactions") / total)


def zone_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per zone by hour of day in the zone's own time zone."""
    events, zones = _inputs(spark, data_dir)
    msgs = counted_zoned(events.where(F.col("event_type") == "message"), zones)
    local = local_time("ts", "timezone")
    return msgs.groupBy("zone_id", F.hour(local).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.dayofweek(local).isin(1, 7)).alias("weekend_messages"),
    )


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each (zone, registration month) cohort still writing k months later."""
    events, zones = _inputs(spark, data_dir)
    regs = mobility.registrations(_messages(events), zones).select(
        "user_id", "zone_id", month_start("registered_ts").alias("cohort_month")
    )
    active = _messages(events).select("user_id", month_start("ts").alias("active_month")).distinct()
    last_month = active.agg(F.max("active_month")).first()[0]
    sizes = regs.groupBy("zone_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    if last_month is None:
        return sizes.select(
            "zone_id", "cohort_month", F.lit(0).alias("month_offset"), "cohort_users",
            F.lit(0).cast("long").alias("retained_users"), F.lit(0.0).alias("rate"),
        ).limit(0)
    offsets = sizes.withColumn(
        "month_offset",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last_month), F.col("cohort_month")).cast("int"))),
    )
    retained = (
        regs.join(active, "user_id")
        .withColumn("month_offset", F.months_between("active_month", "cohort_month").cast("int"))
        .where(F.col("month_offset") >= 0)
        .groupBy("zone_id", "cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    return offsets.join(retained, ["zone_id", "cohort_month", "month_offset"], "left").select(
        "zone_id",
        "cohort_month",
        "month_offset",
        "cohort_users",
        F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"),
        (F.coalesce("retained_users", F.lit(0)) / F.col("cohort_users")).alias("rate"),
    )


def top_senders_per_zone_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` senders of each zone and month by messages, ties to the smaller user id."""
    events, zones = _inputs(spark, data_dir)
    per_user = (
        zoned_messages_of(events, zones)
        .groupBy("zone_id", month_start("ts").alias("month_start"), "user_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    totals = per_user.groupBy("zone_id", "month_start").agg(F.sum("messages").alias("_total"))
    ranked = per_user.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("zone_id", "month_start").orderBy(F.desc("messages"), "user_id")),
    ).where(F.col("rank") <= top)
    return ranked.join(totals, ["zone_id", "month_start"]).select(
        "zone_id", "month_start", "rank", "user_id", "messages", (F.col("messages") / F.col("_total")).alias("share")
    )


def busiest_zone_weeks(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` zone-weeks by messages, with distinct senders; a distributed top-k."""
    events, zones = _inputs(spark, data_dir)
    message = F.col("event_type") == "message"
    weekly = (
        counted_zoned(events, zones)
        .groupBy("zone_id", "city", week_start("ts").alias("week_start"))
        .agg(F.count_if(message).alias("messages"), F.count_distinct(F.when(message, F.col("user_id"))).alias("senders"))
    )
    best = weekly.orderBy(F.desc("messages"), "week_start", "zone_id").limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("messages"), "week_start", "zone_id")).alias("rank"),
        "zone_id",
        "city",
        "week_start",
        "messages",
        "senders",
    )


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts on a 0.01 degree grid per ISO week."""
    events, _ = _inputs(spark, data_dir)
    counted = counted_events(events)
    return counted.groupBy(
        F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"),
        week_start("ts").alias("week_start"),
    ).agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
        F.count_distinct("user_id").alias("users"),
    )


def zone_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance quantiles of located events from their zone centre (Greenwald-Khanna)."""
    events, zones = _inputs(spark, data_dir)
    located = assign_zone(events.where(F.col("lat").isNotNull()), zones)
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], 10000)
    return located.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q"), F.max("distance_km").alias("max_km")
    ).select(
        "zone_id",
        "events",
        F.col("_q")[0].alias("p50_km"),
        F.col("_q")[1].alias("p90_km"),
        F.col("_q")[2].alias("p99_km"),
        "max_km",
    )


def stay_length_quantiles_approx(spark: SparkSession, data_dir: str, home_days: int = 27) -> DataFrame:
    """Approximate quantiles of stay length per zone, with exact counts."""
    events, zones = _inputs(spark, data_dir)
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    return stays_of(events, zones).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("days") > home_days).alias("stays_over_27"),
        q.alias("_q"),
    ).select("zone_id", "stays", "stays_over_27", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))


# ---------------------------------------------------------------- reference SQL

_WEEK = "CAST(date_trunc('week', {0}) AS DATE)"
_MONTH = "CAST(date_trunc('month', {0}) AS DATE)"

def zone_activity_sql(base: str = sql.BASE) -> str:
    """The zone mart over the events of ``base``."""
    return base + _ZONE_TAIL


_ZONE_TAIL = f""",
base AS (
  SELECT zone_id, {_MONTH.format('ts')} AS month_start, {_WEEK.format('ts')} AS week_start,
         count(*) FILTER (WHERE event_type = 'message') AS m, count(*) FILTER (WHERE event_type = 'reaction') AS r,
         count(*) FILTER (WHERE event_type = 'subscription') AS s
  FROM counted GROUP BY ALL
),
reg AS (
  SELECT zone_id, {_MONTH.format('registered_ts')} AS month_start, {_WEEK.format('registered_ts')} AS week_start, count(*) AS u
  FROM regs GROUP BY ALL
),
j AS (SELECT b.*, coalesce(reg.u, 0) AS u FROM base b LEFT JOIN reg USING (zone_id, month_start, week_start))
SELECT zone_id, month_start, week_start, CAST(month(month_start) AS INTEGER) AS month, CAST(weekofyear(week_start) AS INTEGER) AS week,
  CAST(sum(m) OVER wk AS BIGINT) AS week_message, CAST(sum(r) OVER wk AS BIGINT) AS week_reaction,
  CAST(sum(s) OVER wk AS BIGINT) AS week_subscription, CAST(sum(u) OVER wk AS BIGINT) AS week_user,
  CAST(sum(m) OVER mo AS BIGINT) AS month_message, CAST(sum(r) OVER mo AS BIGINT) AS month_reaction,
  CAST(sum(s) OVER mo AS BIGINT) AS month_subscription, CAST(sum(u) OVER mo AS BIGINT) AS month_user
FROM j WINDOW wk AS (PARTITION BY zone_id, week_start), mo AS (PARTITION BY zone_id, month_start)"""

ZONE_ACTIVITY_MART_SQL = zone_activity_sql()

ZONE_ACTIVITY_RUNNING_MART_SQL = sql.BASE + f""",
flags AS (
  SELECT zone_id, ts, event_type, {_WEEK.format('ts')} AS week_start, {_MONTH.format('ts')} AS month_start,
         CAST(event_type = 'message' AS INTEGER) AS m, CAST(event_type = 'reaction' AS INTEGER) AS r,
         CAST(event_type = 'subscription' AS INTEGER) AS s, 0 AS u, 1 AS is_event
  FROM counted
  UNION ALL
  SELECT zone_id, registered_ts, NULL, {_WEEK.format('registered_ts')}, {_MONTH.format('registered_ts')}, 0, 0, 0, 1, 0 FROM regs
),
run AS (
  SELECT *,
    sum(m) OVER wk AS week_message, sum(r) OVER wk AS week_reaction, sum(s) OVER wk AS week_subscription, sum(u) OVER wk AS week_user,
    sum(m) OVER mo AS month_message, sum(r) OVER mo AS month_reaction, sum(s) OVER mo AS month_subscription, sum(u) OVER mo AS month_user
  FROM flags
  WINDOW wk AS (PARTITION BY zone_id, week_start ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         mo AS (PARTITION BY zone_id, month_start ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT zone_id, ts, event_type, week_start, month_start, CAST(weekofyear(week_start) AS INTEGER) AS week,
       CAST(month(month_start) AS INTEGER) AS month,
       CAST(week_message AS BIGINT) AS week_message, CAST(week_reaction AS BIGINT) AS week_reaction,
       CAST(week_subscription AS BIGINT) AS week_subscription, CAST(week_user AS BIGINT) AS week_user,
       CAST(month_message AS BIGINT) AS month_message, CAST(month_reaction AS BIGINT) AS month_reaction,
       CAST(month_subscription AS BIGINT) AS month_subscription, CAST(month_user AS BIGINT) AS month_user
FROM run WHERE is_event = 1"""

ZONE_WEEKLY_ACTIVITY_SQL = sql.BASE + f""",
base AS (
  SELECT zone_id, {_WEEK.format('ts')} AS week_start,
         count(*) FILTER (WHERE event_type = 'message') AS messages, count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
         count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions
  FROM counted GROUP BY ALL
),
reg AS (SELECT zone_id, {_WEEK.format('registered_ts')} AS week_start, count(*) AS registrations FROM regs GROUP BY ALL)
SELECT zone_id, week_start, CAST(isoyear(week_start) AS INTEGER) AS iso_year, CAST(weekofyear(week_start) AS INTEGER) AS week,
       messages, reactions, subscriptions, CAST(coalesce(registrations, 0) AS BIGINT) AS registrations
FROM base LEFT JOIN reg USING (zone_id, week_start)"""

ZONE_MONTHLY_ACTIVITY_SQL = sql.BASE + f""",
base AS (
  SELECT zone_id, {_MONTH.format('ts')} AS month_start,
         count(*) FILTER (WHERE event_type = 'message') AS messages, count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
         count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions
  FROM counted GROUP BY ALL
),
reg AS (SELECT zone_id, {_MONTH.format('registered_ts')} AS month_start, count(*) AS registrations FROM regs GROUP BY ALL)
SELECT zone_id, month_start, messages, reactions, subscriptions, CAST(coalesce(registrations, 0) AS BIGINT) AS registrations
FROM base LEFT JOIN reg USING (zone_id, month_start)"""

ZONE_WEEKLY_ACTIVE_USERS_SQL = sql.BASE + f""",
base AS (
  SELECT zone_id, {_WEEK.format('ts')} AS week_start, count(DISTINCT user_id) AS active_users,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'message') AS senders
  FROM counted GROUP BY ALL
),
reg AS (SELECT zone_id, {_WEEK.format('registered_ts')} AS week_start, count(*) AS new_users FROM regs GROUP BY ALL)
SELECT zone_id, week_start, active_users, senders, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users
FROM base LEFT JOIN reg USING (zone_id, week_start)"""

ZONE_REACTION_MIX_SQL = sql.BASE + f""",
mix AS (
  SELECT zone_id, {_MONTH.format('ts')} AS month_start, reaction_type, count(*) AS reactions, count(DISTINCT user_id) AS reactors
  FROM counted WHERE event_type = 'reaction' GROUP BY ALL
)
SELECT *, reactions / sum(reactions) OVER (PARTITION BY zone_id, month_start) AS share FROM mix"""

ZONE_LOCAL_HOUR_PROFILE_SQL = sql.BASE + f""",
loc AS (SELECT zone_id, {sql.local_sql('ts', 'timezone')} AS lt FROM counted WHERE event_type = 'message')
SELECT zone_id, CAST(hour(lt) AS INTEGER) AS local_hour, count(*) AS messages,
       count(*) FILTER (WHERE dayofweek(lt) IN (0, 6)) AS weekend_messages
FROM loc GROUP BY ALL"""

REGISTRATION_COHORT_RETENTION_SQL = sql.BASE + f""",
coh AS (SELECT user_id, zone_id, {_MONTH.format('registered_ts')} AS cohort_month FROM regs),
act AS (SELECT DISTINCT user_id, {_MONTH.format('ts')} AS active_month FROM msgs),
last AS (SELECT max(active_month) AS lm FROM act),
sizes AS (SELECT zone_id, cohort_month, count(*) AS cohort_users FROM coh GROUP BY ALL),
offs AS (
  SELECT s.*, CAST(o.generate_series AS INTEGER) AS month_offset
  FROM sizes s, last, generate_series(0, date_diff('month', s.cohort_month, last.lm)) o
),
ret AS (
  SELECT zone_id, cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INTEGER) AS month_offset, count(*) AS retained_users
  FROM coh JOIN act USING (user_id) WHERE active_month >= cohort_month GROUP BY ALL
)
SELECT o.zone_id, o.cohort_month, o.month_offset, o.cohort_users, CAST(coalesce(r.retained_users, 0) AS BIGINT) AS retained_users,
       coalesce(r.retained_users, 0) / o.cohort_users AS rate
FROM offs o LEFT JOIN ret r USING (zone_id, cohort_month, month_offset)"""

TOP_SENDERS_PER_ZONE_MONTH_SQL = sql.BASE + f""",
pu AS (SELECT zone_id, {_MONTH.format('ts')} AS month_start, user_id, count(*) AS messages FROM zmsgs GROUP BY ALL),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone_id, month_start ORDER BY messages DESC, user_id) AS INTEGER) AS rank,
         messages / sum(messages) OVER (PARTITION BY zone_id, month_start) AS share
  FROM pu
)
SELECT zone_id, month_start, rank, user_id, messages, share FROM rk WHERE rank <= 10"""

BUSIEST_ZONE_WEEKS_SQL = sql.BASE + f""",
wk AS (
  SELECT zone_id, city, {_WEEK.format('ts')} AS week_start, count(*) FILTER (WHERE event_type = 'message') AS messages,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'message') AS senders
  FROM counted GROUP BY ALL
),
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY messages DESC, week_start, zone_id) AS INTEGER) AS rank FROM wk)
SELECT rank, zone_id, city, week_start, messages, senders FROM rk WHERE rank <= 20"""

GEO_GRID_HEATMAP_SQL = sql.with_ctes(sql.normalized_events_cte()) + f"""
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
       {_WEEK.format('ts')} AS week_start,
       count(*) FILTER (WHERE event_type = 'message') AS messages, count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions, count(DISTINCT user_id) AS users
FROM ev WHERE event_type IN ('message', 'reaction', 'subscription') AND ts IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL"""
