"""How many people are where: rolling active users per zone, and a map that is safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, StructField, StructType

from geomarts.operators.normalize import normalize_events
from geomarts.operators.quality import deduplicate
from geomarts.plans import sql
from geomarts.plans.activity import counted_zoned
from geomarts.plans.storage import next_batch, read_batches, write_batch
from geomarts.session import checkpointed, prepare_session, work_path
from geomarts.sources.dataset import GeoDataset

# A sketch keeps 2^12 hashed users: exact up to 4,096 of them, then within 3.2% in 95 of 100 cases. It takes at most 32 KB.
SKETCH_SIZE = 12
PERIODS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
SUMMARIES = StructType([StructField("zone_id", IntegerType()), StructField("day", DateType()), StructField("users", BinaryType())])


def summarise_active_users(events: DataFrame, zones: DataFrame, store: str) -> None:
    """Add a delivery to the summaries in ``store``: one sketch of the active users for each of its zones and days.

    Only the zones and days of ``events`` are written. Sketches are sets, so a delivery that is
    taken in again, or in part before a stop, changes no number.
    """
    daily = counted_zoned(events, zones).groupBy("zone_id", F.to_date("ts").alias("day"))
    write_batch(daily.agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users")), store, next_batch(events.sparkSession, store))


def rolling_active_users(spark: SparkSession, store: str) -> DataFrame:
    """Distinct users of the last 1, 7 and 28 days for every zone and date, from the summaries in ``store`` alone.

    Dates run from a zone's first to its last event without gaps.
    """
    daily = read_batches(spark, store, SUMMARIES).groupBy("zone_id", "day").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    daily = checkpointed(daily)
    dates = daily.groupBy("zone_id").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    by_day = Window.partitionBy("zone_id").orderBy(F.unix_date("day"))
    within = lambda days: F.theta_union_agg("users", F.lit(SKETCH_SIZE)).over(by_day.rangeBetween(1 - days, 0))
    return dates.join(daily, ["zone_id", "day"], "left").select(
        "zone_id", "day", *(F.coalesce(F.theta_sketch_estimate(within(days)), F.lit(0)).cast("long").alias(name) for name, days in PERIODS.items())
    )


def zone_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of each zone and date, after the log and then its late delivery were summarised."""
    prepare_session(spark)
    ds, store = GeoDataset.in_folder(data_dir), work_path(spark, "active-users")
    for raw in (ds.raw_events(spark), ds.raw_late_events(spark)):
        summarise_active_users(normalize_events(raw), ds.zones(spark), store)
    return rolling_active_users(spark, store)


def safe_cells(located: DataFrame, min_users: int = 10, max_level: int = 7) -> DataFrame:
    """Map cells that each hold at least ``min_users`` people: ``level, cell_lat, cell_lon, users, events``.

    ``located`` has ``user_id, lat, lon``, none null. A cell of level 0 is one degree wide, and each level halves the
    width. A cell is replaced by its quarters while every quarter with events has enough
    people; a cell of level 0 with too few is withheld. So cells never overlap, and no
    difference between them gives away a smaller group.
    """
    finest = lambda c: F.floor(F.col(c) * 2**max_level).cast("int")
    per_user = located.groupBy(finest("lat").alias("_y"), finest("lon").alias("_x"), "user_id").agg(F.count(F.lit(1)).alias("_events"))
    level = F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level")
    up = lambda c: F.expr(f"shiftright({c}, {max_level} - level)")
    cells = (
        per_user.select("*", level)
        .groupBy("level", up("_y").alias("cell_lat"), up("_x").alias("cell_lon"), "user_id")
        .agg(F.sum("_events").alias("_events"))
        .groupBy("level", "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("_events").alias("events"))
    )
    cells = checkpointed(cells)
    key = ["level", "cell_lat", "cell_lon"]
    parent = [(F.col("level") - 1).alias("level"), F.shiftright("cell_lat", 1).alias("cell_lat"), F.shiftright("cell_lon", 1).alias("cell_lon")]
    fewest = cells.groupBy(*parent).agg(F.min("users").alias("_fewest"))
    cells = checkpointed(cells.join(fewest, key, "left").withColumn("_split", F.coalesce(F.col("_fewest") >= min_users, F.lit(False))))

    reached = cells.where((F.col("level") == 0) & (F.col("users") >= min_users))
    published = reached.where("NOT _split")
    for below in range(1, max_level + 1):
        split = reached.where("_split").select(F.col("cell_lat").alias("_y"), F.col("cell_lon").alias("_x"))
        inside = (F.shiftright("cell_lat", 1) == F.col("_y")) & (F.shiftright("cell_lon", 1) == F.col("_x"))
        reached = cells.where(F.col("level") == below).join(split, inside, "left_semi")
        published = published.unionByName(reached.where("NOT _split"))
    return published.select(*key, "users", "events")


def anonymous_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the network is used, finer where more people are, with at least ten people in every cell.

    Copies of events count once; rows at exactly (0, 0) are failed locations and left out.
    """
    prepare_session(spark)
    events = normalize_events(deduplicate(GeoDataset.in_folder(data_dir).raw_events(spark)))
    return safe_cells(events.where("user_id IS NOT NULL AND lat IS NOT NULL AND NOT (lat = 0 AND lon = 0)").select("user_id", "lat", "lon"))


# ---------------------------------------------------------------- reference SQL

# Exact counts; the sketches give the same up to 4,096 users.
ZONE_ROLLING_ACTIVE_USERS_SQL = sql.MERGED_BASE + """,
seen AS (SELECT DISTINCT zone_id, CAST(ts AS DATE) AS seen_on, user_id FROM counted),
dates AS (
  SELECT zone_id, CAST(unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY)) AS DATE) AS day FROM seen GROUP BY zone_id
)
SELECT d.zone_id, d.day,
       count(DISTINCT user_id) FILTER (WHERE seen_on = d.day) AS active_1d,
       count(DISTINCT user_id) FILTER (WHERE seen_on > d.day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d
FROM dates d LEFT JOIN seen s ON s.zone_id = d.zone_id AND s.seen_on <= d.day AND s.seen_on > d.day - 28
GROUP BY d.zone_id, d.day"""

ANONYMOUS_HEATMAP_SQL = "WITH RECURSIVE raw AS (SELECT DISTINCT * FROM geo_events),\n" + sql.normalized_events_cte("raw") + """,
located AS (SELECT user_id, lat, lon FROM ev WHERE user_id IS NOT NULL AND lat IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
cells AS (
  SELECT CAST(level AS INTEGER) AS level, CAST(floor(lat * pow(2, level)) AS INTEGER) AS cell_lat,
         CAST(floor(lon * pow(2, level)) AS INTEGER) AS cell_lon, count(DISTINCT user_id) AS users, count(*) AS events
  FROM located, range(8) AS levels(level) GROUP BY ALL
),
judged AS (
  SELECT c.*, coalesce((SELECT min(q.users) FROM cells q WHERE q.level = c.level + 1
      AND floor(q.cell_lat / 2) = c.cell_lat AND floor(q.cell_lon / 2) = c.cell_lon), 0) >= 10 AS split
  FROM cells c
),
reached AS (
  SELECT * FROM judged WHERE level = 0 AND users >= 10
  UNION ALL
  SELECT j.* FROM judged j JOIN reached r ON r.split AND j.level = r.level + 1
    AND floor(j.cell_lat / 2) = r.cell_lat AND floor(j.cell_lon / 2) = r.cell_lon
)
SELECT level, cell_lat, cell_lon, users, events FROM reached WHERE NOT split"""
