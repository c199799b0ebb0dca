"""Run reports and cleaning steps over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import quality
from geomarts.operators.normalize import normalize_events
from geomarts.plans import sql
from geomarts.plans.storage import overwrite_parquet
from pyspark.sql.types import StringType, StructField, StructType

from geomarts.schemas import RAW_EVENTS
from geomarts.session import checkpointed, prepare_session, work_path
from geomarts.sources.dataset import GeoDataset

RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return GeoDataset.in_folder(data_dir).raw_events(spark)


QUARANTINED = StructType([*RAW_EVENTS.fields, StructField("reason", StringType())])


def split_quarantine(raw: DataFrame, quarantine_path: str, usable_path: str) -> None:
    """Write rows no mart can use to ``quarantine_path``, with the reason, and all others to ``usable_path``.

    The marts read the whole of ``usable_path``; what comes straight from the log lies in its
    part ``source=log``, repaired rows are added beside it by ``replay_quarantine``.
    """
    tagged = quality.with_quarantine_reason(raw)
    overwrite_parquet(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    overwrite_parquet(tagged.where(F.col("reason").isNull()).drop("reason"), f"{usable_path}/source=log")


def replay_quarantine(spark: SparkSession, quarantine_path: str, usable_path: str, broken_path: str) -> DataFrame:
    """Repair what ``split_quarantine`` set aside and give repaired rows to the marts.

    They go to the part ``source=replay`` of ``usable_path``, rows that stay broken to
    ``broken_path``. Both are written anew from the same quarantine, so a rerun adds no row twice.
    Returns every quarantined row after repair.
    """
    usable = spark.read.schema(RAW_EVENTS).parquet(f"{usable_path}/source=log")
    repaired = checkpointed(quality.repair_quarantined(spark.read.schema(QUARANTINED).parquet(quarantine_path), usable))
    overwrite_parquet(repaired.where("still_broken IS NULL").select(*RAW_COLUMNS), f"{usable_path}/source=replay")
    overwrite_parquet(repaired.where("still_broken IS NOT NULL"), broken_path)
    return repaired


def events_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule, as a run report."""
    return quality.validation_report(_raw(spark, data_dir))


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw rows with their reason, written to their own folder and read back."""
    folder = work_path(spark, "quarantine")
    split_quarantine(_raw(spark, data_dir), f"{folder}/quarantine", f"{folder}/usable")
    return spark.read.schema(QUARANTINED).parquet(f"{folder}/quarantine")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows after repair from the log itself, with the rule they still break, if any."""
    folder = work_path(spark, "replay")
    split_quarantine(_raw(spark, data_dir), f"{folder}/quarantine", f"{folder}/usable")
    return replay_quarantine(spark, f"{folder}/quarantine", f"{folder}/usable", f"{folder}/broken")


def events_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log without re-delivered copies."""
    return quality.deduplicate(_raw(spark, data_dir))


def surrogate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with a unique 64-bit event id per row."""
    return quality.with_surrogate_ids(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: rows, timed rows, late and early rows, and the largest lag in days."""
    prepare_session(spark)
    ds = GeoDataset.in_folder(data_dir)
    events = normalize_events(ds.raw_events(spark).unionByName(ds.raw_late_events(spark)))
    lag = F.datediff("load_date", F.to_date("ts"))
    return events.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ts").alias("timed_rows"),
        F.count_if(lag >= 1).alias("late_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.max(lag).alias("max_lag_days"),
    )


# ---------------------------------------------------------------- reference SQL

_TS = sql.ts_expr
_KNOWN = "event_type IN ('message', 'reaction', 'subscription')"
_ACTOR = "CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event.\"user\" END"
_TIME = f"CASE WHEN {_KNOWN} THEN coalesce(CASE WHEN event_type = 'message' THEN {_TS('event.message_ts')} END, {_TS('event.datetime')}) END"

_CHECKS = {
    "unknown_type": f"NOT coalesce({_KNOWN}, false)",
    "missing_actor": f"coalesce({_KNOWN}, false) AND {_ACTOR} IS NULL",
    "missing_time": f"{_TIME} IS NULL",
    "bad_time_text": f"event.message_ts IS NOT NULL AND {_TS('event.message_ts')} IS NULL",
    "missing_location": "lat IS NULL OR lon IS NULL",
    "out_of_range_location": "lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)",
    "null_island": "coalesce(lat = 0 AND lon = 0, false)",
    "subscription_without_channel": "coalesce(event_type = 'subscription', false) AND event.subscription_channel IS NULL",
    "self_message": "coalesce(event_type = 'message' AND event.message_to = event.message_from, false)",
}

EVENTS_VALIDATION_REPORT_SQL = (
    "WITH c AS (SELECT count(*) AS n_all, "
    + ", ".join(f"count(*) FILTER (WHERE {v}) AS {k}" for k, v in _CHECKS.items())
    + ", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_events)) AS repeated_row FROM geo_events)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{r}' AS rule, CAST({r} AS BIGINT) AS failing_rows, CASE WHEN n_all > 0 THEN {r} / n_all ELSE 0.0 END AS share FROM c"
        for r in quality.RULES
    )
)

EVENTS_QUARANTINE_SQL = (
    "SELECT *, CASE "
    + " ".join(f"WHEN {_CHECKS[r]} THEN '{r}'" for r in quality.QUARANTINE_RULES)
    + " END AS reason FROM geo_events WHERE "
    + " OR ".join(f"({_CHECKS[r]})" for r in quality.QUARANTINE_RULES)
)

_REASON = "CASE " + " ".join(f"WHEN {_CHECKS[r]} THEN '{r}'" for r in quality.QUARANTINE_RULES) + " END"

QUARANTINE_REPLAY_SQL = f"""WITH good AS (
  SELECT {_ACTOR} AS user_id, {_TIME} AS ts, lat, lon FROM geo_events WHERE {_REASON} IS NULL AND NOT (lat = 0 AND lon = 0)),
typed AS (
  SELECT * REPLACE (CASE WHEN {_KNOWN} THEN event_type
    WHEN event.message_from IS NOT NULL AND event.reaction_from IS NULL AND event."user" IS NULL THEN 'message'
    WHEN event.message_from IS NULL AND event.reaction_from IS NOT NULL AND event."user" IS NULL THEN 'reaction'
    WHEN event.message_from IS NULL AND event.reaction_from IS NULL AND event."user" IS NOT NULL THEN 'subscription'
    ELSE event_type END AS event_type)
  FROM ({EVENTS_QUARANTINE_SQL})),
turned AS (
  SELECT *, {_ACTOR} AS _user, {_TIME} AS _ts,
         coalesce({_CHECKS['out_of_range_location']} AND lon BETWEEN -90 AND 90 AND lat BETWEEN -180 AND 180, false) AS _swap
  FROM typed),
placed AS (SELECT * REPLACE (CASE WHEN _swap THEN lon ELSE lat END AS lat, CASE WHEN _swap THEN lat ELSE lon END AS lon), row_number() OVER () AS _id FROM turned),
found AS (
  SELECT _id, max(struct_pack(t := g.ts, a := g.lat, o := g.lon)) AS f
  FROM placed p JOIN good g ON g.user_id = p._user AND g.ts <= p._ts
  WHERE NOT coalesce(p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180, false) GROUP BY _id),
moved AS (
  SELECT p.* REPLACE (CASE WHEN f IS NULL THEN lat ELSE f.a END AS lat, CASE WHEN f IS NULL THEN lon ELSE f.o END AS lon)
  FROM placed p LEFT JOIN found USING (_id))
SELECT event, event_type, lat, lon, date, reason, {_REASON} AS still_broken FROM moved"""

EVENTS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM geo_events"

LATE_ARRIVAL_REPORT_SQL = sql.with_ctes(
    "raw_all AS (SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_late)",
    sql.normalized_events_cte("raw_all"),
) + """
SELECT load_date, count(*) AS rows, count(ts) AS timed_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(ts AS DATE), load_date) >= 1) AS late_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(ts AS DATE), load_date) < 0) AS early_rows,
       CAST(max(date_diff('day', CAST(ts AS DATE), load_date)) AS INTEGER) AS max_lag_days
FROM ev GROUP BY ALL"""
