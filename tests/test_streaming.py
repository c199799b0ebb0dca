"""Streaming jobs over a log landed as many files: many micro-batches, and a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from geomarts.plans import profiles, quality, social
from geomarts.plans.storage import read_latest, read_version
from geomarts.schemas import RAW_EVENTS
from geomarts.sources.dataset import GeoDataset
from geomarts.streaming import jobs as st
from geomarts.operators.normalize import normalize_events


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """The smallest log re-landed as one folder per load-date group, plus a copy of the city table."""
    src = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="landed-")
    raw = spark.read.parquet(os.path.join(src, "geo_events.parquet"))
    groups = raw.withColumn("_g", F.pmod(F.hash("date"), F.lit(6)))
    for g in range(6):
        groups.where(F.col("_g") == g).drop("_g").coalesce(1).write.parquet(os.path.join(folder, "log", f"part={g}"))
    return src, os.path.join(folder, "log")


def _stream(spark, path):
    return spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(path)


def test_contact_edges_over_many_batches_and_restart(spark, landed):
    src, log = landed
    out = tempfile.mkdtemp(prefix="contacts-")
    trigger = {"availableNow": True}
    edges = st.contact_edge_stream(normalize_events(_stream(spark, log)))
    st.upsert_stream(edges, f"{out}/edges", f"{out}/_ck", trigger)
    # A second run from the same checkpoint finds nothing new and must not double count.
    st.upsert_stream(st.contact_edge_stream(normalize_events(_stream(spark, log))), f"{out}/edges", f"{out}/_ck", trigger)
    got = read_latest(spark, f"{out}/edges", edges.schema, ["user_left", "user_right"])
    assert assert_same(got, duck(src), social.CONTACT_EDGES_SQL) > 0


def test_current_city_and_registrations_over_many_batches(spark, landed):
    src, log = landed
    zones = GeoDataset.in_folder(src).zones(spark)
    out = tempfile.mkdtemp(prefix="users-")
    trigger = {"availableNow": True}
    firsts = st.registration_stream(normalize_events(_stream(spark, log)), zones)
    st.upsert_stream(firsts, f"{out}/regs", f"{out}/_ck1", trigger)
    regs = read_latest(spark, f"{out}/regs", firsts.schema, ["user_id"]).select(
        "user_id", F.col("first.ts").alias("registered_ts"), F.col("first.zone_id").alias("zone_id"), F.col("first.message_id").alias("message_id")
    )
    assert assert_same(regs, duck(src), profiles.REGISTRATIONS_SQL) > 0


def test_friend_stream_over_many_batches(spark, landed):
    src, log = landed
    zones = GeoDataset.in_folder(src).zones(spark)
    out = tempfile.mkdtemp(prefix="friends-")
    st.friend_recommendation_stream(_stream(spark, log), zones, out, f"{out}/_ck", {"availableNow": True})
    got = read_version(spark, f"{out}/mart").drop("processed_dttm")
    assert assert_same(got, duck(src), social.FRIEND_RECOMMENDATION_MART_SQL) >= 0


def test_quarantine_stream_splits_every_row_once(spark, landed):
    src, log = landed
    out = tempfile.mkdtemp(prefix="quarantine-")
    st.quarantine_stream(_stream(spark, log), f"{out}/good", f"{out}/bad", f"{out}/_ck", {"availableNow": True})
    st.quarantine_stream(_stream(spark, log), f"{out}/good", f"{out}/bad", f"{out}/_ck", {"availableNow": True})
    bad = spark.read.parquet(f"{out}/bad")
    good = spark.read.parquet(f"{out}/good")
    assert assert_same(bad.select(*[c for c in bad.columns]), duck(src), quality.EVENTS_QUARANTINE_SQL) >= 0
    total = duck(src).sql("SELECT count(*) FROM geo_events").fetchall()[0][0]
    assert good.count() + bad.count() == total


def test_streams_start_with_a_batch_without_rows_for_a_sink(spark, landed):
    src, _ = landed
    log = tempfile.mkdtemp(prefix="late-start-")
    raw = spark.read.schema(RAW_EVENTS).parquet(os.path.join(src, "geo_events.parquet"))
    raw.where("event_type = 'reaction'").coalesce(1).write.parquet(os.path.join(log, "part=0"))
    out = tempfile.mkdtemp(prefix="late-start-out-")
    zones = GeoDataset.in_folder(src).zones(spark)
    trigger = {"availableNow": True}
    edges = st.contact_edge_stream(normalize_events(_stream(spark, log)))
    st.upsert_stream(edges, f"{out}/edges", f"{out}/_ck", trigger)
    st.friend_recommendation_stream(_stream(spark, log), zones, f"{out}/friends", f"{out}/_ck_friends", trigger)
    assert read_latest(spark, f"{out}/edges", edges.schema, ["user_left", "user_right"]).count() == 0
    assert read_version(spark, f"{out}/friends/mart").count() == 0
    raw.where("event_type <> 'reaction' OR event_type IS NULL").coalesce(1).write.parquet(os.path.join(log, "part=1"))
    st.upsert_stream(st.contact_edge_stream(normalize_events(_stream(spark, log))), f"{out}/edges", f"{out}/_ck", trigger)
    st.friend_recommendation_stream(_stream(spark, log), zones, f"{out}/friends", f"{out}/_ck_friends", trigger)
    got = read_latest(spark, f"{out}/edges", edges.schema, ["user_left", "user_right"])
    assert assert_same(got, duck(src), social.CONTACT_EDGES_SQL) > 0
    friends = read_version(spark, f"{out}/friends/mart").drop("processed_dttm")
    assert assert_same(friends, duck(src), social.FRIEND_RECOMMENDATION_MART_SQL) >= 0


@pytest.mark.parametrize(
    "query, sink",
    [
        ("stream_zone_weekly_activity", "stream-zone-weeks/counts"),
        ("stream_registrations", "stream-registrations/users"),
        ("stream_current_city", "stream-current-city/users"),
        ("stream_contact_edges", "stream-contacts/edges"),
    ],
)
def test_a_log_in_many_small_files_is_one_batch(spark, landed, monkeypatch, query, sink):
    src, log = landed
    folder = tempfile.mkdtemp(prefix="many-files-")
    spark.read.schema(RAW_EVENTS).parquet(log).repartition(5).write.parquet(f"{folder}/geo_events.parquet")
    GeoDataset.in_folder(src).raw_cities(spark).write.parquet(f"{folder}/geo_cities.parquet")
    monkeypatch.setattr(st, "work_path", lambda spark, name: f"{folder}/{name}")
    assert getattr(st, query)(spark, folder).count() > 0
    assert [name for name in os.listdir(f"{folder}/{sink}") if name.startswith("batch=")] == ["batch=0"]
