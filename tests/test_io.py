"""Readers, writers and folder swaps."""

import os
import re
import tempfile

import pytest

from geomarts.operators.normalize import normalize_zones, rejected_zones
from geomarts.operators.quality import with_surrogate_ids
from geomarts.plans.storage import published, read_version, write_batch, read_latest, write_version
from geomarts.schemas import RAW_EVENTS
from geomarts.sources.cities import read_cities
from geomarts.sources.events import SchemaMismatch, read_events


def test_semicolon_city_file_with_both_decimal_styles(spark):
    folder = tempfile.mkdtemp(prefix="cities-")
    path = os.path.join(folder, "cities.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id;city;lat;lng;timezone\n")
        fh.write("1;Sydney;-33.865;151.2094;Australia/Sydney\n")
        fh.write("2;Kóorin Vale; -23,641 ; 133,912 ;Australia/Darwin\n")
        fh.write("3;Nowhere;-25,201;;Australia/Brisbane\n")
    raw = read_cities(spark, path)
    zones = {r.zone_id: (r.city, r.lat, r.lon) for r in normalize_zones(raw).collect()}
    assert zones == {1: ("Sydney", -33.865, 151.2094), 2: ("Kóorin Vale", -23.641, 133.912)}
    assert [r.zone_id for r in rejected_zones(raw).collect()] == [3]


def test_event_reader_rejects_a_retyped_column(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    spark.createDataFrame([("x", "1")], "event_type string, lat string").write.parquet(os.path.join(folder, "bad"))
    with pytest.raises(SchemaMismatch):
        read_events(spark, os.path.join(folder, "bad"))


def test_surrogate_ids_are_unique_and_keep_the_rows(spark, data_root):
    raw = spark.read.schema(RAW_EVENTS).parquet(os.path.join(data_root, "sf0.01", "geo_events.parquet")).repartition(7)
    with_ids = with_surrogate_ids(raw)
    assert with_ids.select("event_id").distinct().count() == raw.count()
    assert with_ids.drop("event_id").exceptAll(raw).count() == 0 and raw.exceptAll(with_ids.drop("event_id")).count() == 0


def test_readers_always_find_a_complete_version(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="versions-"), "mart")
    with pytest.raises(FileNotFoundError):
        read_version(spark, target)
    write_version(spark.range(5), target)
    write_version(spark.range(3), target)
    assert read_version(spark, target).count() == 3
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2]
    # A run that stopped has files but no mark of completion.
    stopped = os.path.join(target, "version=000000000003")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-0.parquet"), "w") as fh:
        fh.write("half a file")
    assert read_version(spark, target).count() == 3
    write_version(spark.range(7), target)
    assert read_version(spark, target).count() == 7
    assert spark.read.parquet(target).count() == 7


def test_an_overwritten_mart_may_read_itself_and_is_plain_parquet(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="plain-"), "mart")
    published(spark.range(5), target)
    published(spark.read.parquet(target).where("id > 1"), target)
    plain = spark.read.parquet(target)
    assert plain.columns == ["id"] and sorted(r.id for r in plain.collect()) == [2, 3, 4]


def test_replayed_batch_replaces_only_itself(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="batches-"), "sink")
    rows = lambda *r: spark.createDataFrame(r, "k int, v int")
    write_batch(rows((1, 1), (2, 1)), sink, 0)
    write_batch(rows((2, 2), (None, 5)), sink, 1)
    write_batch(rows((2, 3), (None, 6)), sink, 1)
    got = read_latest(spark, sink, rows((1, 1)).schema, ["k"]).collect()
    assert {(r.k, r.v) for r in got} == {(1, 1), (2, 3), (None, 6)} and len(got) == 3


def test_city_coordinates_with_tabs_and_times_with_line_breaks(spark):
    from geomarts.functions.time import parse_utc_text

    raw = spark.createDataFrame([("1", "A", "\t-33,5 ", "151.2\n", "Australia/Sydney")], "id string, city string, lat string, lng string, timezone string")
    assert normalize_zones(raw).select("lat").first()[0] == -33.5
    times = spark.createDataFrame([("2025-01-01 10:00:00",), ("2025-01-01 10:00:00\n",)], "t string").select(parse_utc_text("t").isNull()).collect()
    assert [r[0] for r in times] == [False, True]
