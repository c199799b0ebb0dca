"""Streaming jobs over the event log as it lands.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes without losing or double-counting rows. None uses a watermark: late
rows always count, and state is bounded by the number of keys (users, pairs,
zone-weeks), not by time. Keyed results are written in update mode, every
micro-batch to its own folder; a replayed micro-batch replaces only itself, and readers
take the latest value of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.time import local_time, week_start
from geomarts.operators import activity, mobility, quality, social
from geomarts.operators.normalize import counted_events, messages_with_sender, normalize_events
from geomarts.operators.zones import assign_zone
from geomarts.plans.storage import has_version, published, read_batches, read_latest, read_version, write_batch, write_version
from geomarts.session import prepare_session, work_path
from geomarts.sources.dataset import GeoDataset
from geomarts.sources.events import read_event_stream


def _prepare(spark: SparkSession) -> None:
    prepare_session(spark)
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def quarantine_stream(raw_stream: DataFrame, good_path: str, quarantine_path: str, checkpoint: str, trigger: dict) -> None:
    """Route each arriving row to the quarantine folder (with its reason) or to the good-row folder.

    Two file-sink queries with their own checkpoints; the file sink's commit log
    makes each exactly-once.
    """
    tagged = raw_stream.withColumn("reason", quality.quarantine_reason())
    bad = (
        tagged.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    good = (
        tagged.where(F.col("reason").isNull())
        .drop("reason")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/good")
        .trigger(**trigger)
        .start(good_path)
    )
    _run(bad)
    _run(good)


def upsert_stream(aggregated: DataFrame, sink: str, checkpoint: str, trigger: dict) -> None:
    """Write the changed keys of a streaming aggregation, with their full current values, batch by batch.

    ``storage.read_latest`` reads the current value of every key. The sink belongs to the checkpoint:
    a new checkpoint needs a new sink.
    """
    _run(
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id))
        .start()
    )


def contact_edge_stream(events: DataFrame) -> DataFrame:
    msgs = events.where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("recipient_id").isNotNull()
        & (F.col("user_id") != F.col("recipient_id"))
    )
    lo, hi = F.least("user_id", "recipient_id"), F.greatest("user_id", "recipient_id")
    return msgs.groupBy(lo.alias("user_left"), hi.alias("user_right")).agg(
        F.count_if(F.col("user_id") < F.col("recipient_id")).alias("messages_left_to_right"),
        F.count_if(F.col("user_id") > F.col("recipient_id")).alias("messages_right_to_left"),
    )


def _order(*extra: str):
    return F.struct(*[F.col(c) for c in ("ts", "message_id", "lat", "lon", *extra)])


def current_city_stream(events: DataFrame, zones: DataFrame) -> DataFrame:
    zoned = assign_zone(messages_with_sender(events), zones)
    return zoned.groupBy("user_id").agg(F.max(_order("zone_id", "city", "timezone")).alias("last"))


def registration_stream(events: DataFrame, zones: DataFrame) -> DataFrame:
    zoned = assign_zone(messages_with_sender(events), zones)
    return zoned.groupBy("user_id").agg(F.min(_order("zone_id")).alias("first"))


def zone_week_count_stream(events: DataFrame, zones: DataFrame) -> DataFrame:
    counted = assign_zone(counted_events(events), zones)
    return counted.groupBy("zone_id", week_start("ts").alias("week_start")).agg(
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
    )


# ---------------------------------------------------------------- jobs over a data folder


# Bytes of files in one micro-batch. Every batch commits the state of all keys and runs hundreds of
# tasks however few rows it has, so a log in many files must not become as many batches.
BATCH_SIZE = 1 << 30


def _source(spark: SparkSession, data_dir: str) -> tuple[GeoDataset, DataFrame]:
    _prepare(spark)
    ds = GeoDataset.in_folder(data_dir)
    ds.raw_events(spark)  # checks the declared schema before the stream starts
    return ds, read_event_stream(spark, ds.events_path, max_bytes_per_trigger=BATCH_SIZE)


TRIGGER = {"availableNow": True}


def stream_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows of the streamed log, read back from their sink."""
    _, raw = _source(spark, data_dir)
    out = work_path(spark, "stream-quarantine")
    quarantine_stream(raw, f"{out}/good", f"{out}/quarantine", f"{out}/_checkpoints", TRIGGER)
    from geomarts.schemas import RAW_EVENTS
    from pyspark.sql.types import StringType, StructField, StructType

    return spark.read.schema(StructType([*RAW_EVENTS.fields, StructField("reason", StringType())])).parquet(f"{out}/quarantine")


def stream_contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact edges maintained from the streamed log."""
    _, raw = _source(spark, data_dir)
    out = work_path(spark, "stream-contacts")
    edges = contact_edge_stream(normalize_events(raw))
    upsert_stream(edges, f"{out}/edges", f"{out}/_checkpoint", TRIGGER)
    return read_latest(spark, f"{out}/edges", edges.schema, ["user_left", "user_right"])


def stream_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current city per user maintained from the streamed log; a late earlier message changes nothing."""
    ds, raw = _source(spark, data_dir)
    out = work_path(spark, "stream-current-city")
    cities = current_city_stream(normalize_events(raw), ds.zones(spark))
    upsert_stream(cities, f"{out}/users", f"{out}/_checkpoint", TRIGGER)
    users = read_latest(spark, f"{out}/users", cities.schema, ["user_id"])
    return users.select(
        "user_id",
        F.col("last.zone_id").alias("zone_id"),
        F.col("last.city").alias("act_city"),
        F.col("last.timezone").alias("timezone"),
        F.col("last.ts").alias("last_ts"),
        local_time(F.col("last.ts"), F.col("last.timezone")).alias("local_time"),
    )


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations detected from the streamed log; an earlier late message replaces a registration."""
    ds, raw = _source(spark, data_dir)
    out = work_path(spark, "stream-registrations")
    firsts = registration_stream(normalize_events(raw), ds.zones(spark))
    upsert_stream(firsts, f"{out}/users", f"{out}/_checkpoint", TRIGGER)
    return read_latest(spark, f"{out}/users", firsts.schema, ["user_id"]).select(
        "user_id",
        F.col("first.ts").alias("registered_ts"),
        F.col("first.zone_id").alias("zone_id"),
        F.col("first.message_id").alias("message_id"),
    )


def stream_zone_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly zone activity maintained from the streamed log.

    Event counts per zone-week and each user's earliest message are two
    streaming aggregations with their own upsert sinks; registrations are
    counted from the per-user sink, so a late earlier message moves a
    registration to its true zone-week. The finished rows are written as a new version of the mart.
    """
    ds, raw = _source(spark, data_dir)
    zones = ds.zones(spark)
    out = work_path(spark, "stream-zone-weeks")
    weeks = zone_week_count_stream(normalize_events(raw), zones)
    upsert_stream(weeks, f"{out}/counts", f"{out}/_checkpoint_counts", TRIGGER)
    _, raw2 = _source(spark, data_dir)
    firsts = registration_stream(normalize_events(raw2), zones)
    upsert_stream(firsts, f"{out}/users", f"{out}/_checkpoint_users", TRIGGER)
    counts = read_latest(spark, f"{out}/counts", weeks.schema, ["zone_id", "week_start"])
    regs = read_latest(spark, f"{out}/users", firsts.schema, ["user_id"]).groupBy(
        F.col("first.zone_id").alias("zone_id"), week_start(F.col("first.ts")).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("registrations"))
    finished = counts.join(regs, ["zone_id", "week_start"], "left").select(
        "zone_id",
        "week_start",
        activity.iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("week"),
        "messages",
        "reactions",
        "subscriptions",
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
    )
    return published(finished, f"{out}/zone_weeks")


def friend_recommendation_stream(
    raw_stream: DataFrame, zones: DataFrame, out: str, checkpoint: str, trigger: dict, radius_km: float = 1.0
) -> None:
    """Keep the friend mart at ``out/mart`` current as events arrive.

    Each micro-batch adds its latest positions, memberships and contact pairs to the state
    folders and rebuilds the mart from them; their size follows the number of users and
    channels, not the log. The mart is written as a new version, so pairs that gained a contact
    or moved apart disappear. ``processed_dttm`` is kept for pairs whose row did not change.
    """
    events = normalize_events(raw_stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def kept_with(rows: DataFrame, name: str) -> DataFrame:
            """Rows of this and all earlier batches; a repeat of an earlier one is left to the caller."""
            write_batch(rows, f"{out}/{name}", batch_id)
            return read_batches(spark, f"{out}/{name}", rows.schema).drop("batch")

        pos = mobility.last_position(kept_with(mobility.last_position(messages_with_sender(batch)), "positions"))
        mem = kept_with(social.memberships(batch).select("channel_id", "user_id"), "memberships").distinct()
        con = kept_with(social.contact_edges(batch).select("user_left", "user_right"), "contacts").distinct()
        located = assign_zone(pos, zones).select("user_id", "lat", "lon", "zone_id", local_time("ts", "timezone").alias("local_time"))
        fresh = social.recommended_pairs(located, mem, con, radius_km)
        stamp = F.current_timestamp()
        if has_version(spark, f"{out}/mart"):
            row = ["user_left", "user_right", "zone_id", "local_time"]
            before = read_version(spark, f"{out}/mart").select(*row, F.col("processed_dttm").alias("_old"))
            fresh, stamp = fresh.join(before, row, "left"), F.coalesce("_old", stamp)
        write_version(fresh.select("user_left", "user_right", stamp.alias("processed_dttm"), "zone_id", "local_time"), f"{out}/mart")

    _run(events.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(process).start())


def stream_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend recommendations kept current from the streamed log."""
    ds, raw = _source(spark, data_dir)
    out = work_path(spark, "stream-friends")
    friend_recommendation_stream(raw, ds.zones(spark), out, f"{out}/_checkpoint", TRIGGER)
    return read_version(spark, f"{out}/mart")
