"""Summaries and recommendations that grow with each delivery."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from geomarts.plans import audience, history
from geomarts.sources.dataset import GeoDataset

DAY = dt.date(2026, 1, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_summaries_take_users_once_in_any_order(spark):
    zones = spark.createDataFrame([(1, "Made-up", 0.0, 0.0, "UTC")], "zone_id int, city string, lat double, lon double, timezone string")

    def active(first, last, day):
        """One event of each user from ``first`` to ``last``."""
        time = F.lit(dt.datetime(2026, 1, day, 12)).cast("timestamp_ntz")
        return spark.range(first, last).select(F.lit("message").alias("event_type"), F.col("id").alias("user_id"), time.alias("ts"), F.lit(0.1).alias("lat"), F.lit(0.1).alias("lon"))

    deliveries = [active(0, 20_000, 1), active(10_000, 30_000, 1), active(0, 99, 3), active(25_000, 50_000, 4).unionByName(active(0, 50, 3))]
    answers = []
    for order in ((0, 1, 2, 3), (3, 2, 1, 0, 0, 2)):
        store = tempfile.mkdtemp(prefix="active-")
        for i in order:
            audience.summarise_active_users(deliveries[i], zones, store)
        answers.append([tuple(r)[1:] for r in audience.rolling_active_users(spark, store).orderBy("day").collect()])
    assert answers[0] == answers[1]
    exact = [(30_000, 30_000, 30_000), (0, 30_000, 30_000), (99, 30_000, 30_000), (25_000, 50_000, 50_000)]
    assert [row[0] for row in answers[0]] == [days(n) for n in range(4)]
    for row, real in zip(answers[0], exact):
        assert all(n == m if m < 100 else abs(n - m) <= 0.05 * m for n, m in zip(row[1:], real))


def test_map_withholds_and_never_splits_off_small_groups(spark):
    rows = [(u, -0.2, -0.2) for u in range(12)] + [(u, -0.8, -0.8) for u in range(20, 31)]  # two quarters with enough people
    rows += [(u, 5.2, 5.2) for u in range(40)] + [(99, 5.8, 5.8)]  # a quarter with one person keeps the cell whole
    rows += [(u, 9.5, 9.5) for u in range(9)] * 3  # too few people, however many events
    found = audience.safe_cells(spark.createDataFrame(rows, "user_id long, lat double, lon double"), max_level=1).collect()
    assert sorted(map(tuple, found)) == [(0, 5, 5, 41, 41), (1, -2, -2, 11, 11), (1, -1, -1, 12, 12)]


def test_later_deliveries_leave_the_history_of_cities_alone(spark, data_root):
    dataset = GeoDataset.in_folder(os.path.join(data_root, "sf0.001"))
    events, zones = dataset.events(spark).cache(), dataset.zones(spark)
    until = events.where("load_date < '2026-02-01'").agg(F.max("load_date")).first()[0]
    whole = history.build_profile_history(events, zones).where(F.col("valid_from") <= F.lit(until))
    as_then = whole.withColumn("valid_to", F.when(F.col("valid_to") < F.lit(until), F.col("valid_to")))
    early = history.build_profile_history(events.where(F.col("load_date") <= F.lit(until)), zones)
    assert spark_rows(early) == spark_rows(as_then)
    assert early.where("valid_to IS NOT NULL").count() > 10


def test_late_message_splits_a_stay_only_from_its_delivery_on(spark):
    """Made-up user: 40 days in one city, with one day elsewhere that is delivered two weeks late."""
    zones = spark.createDataFrame([(1, "East", 0.0, 0.0, "UTC"), (2, "West", 0.0, 50.0, "UTC")], "zone_id int, city string, lat double, lon double, timezone string")
    sent = [(0, 0, 0.0), (40, 40, 0.0), (20, 34, 50.0), (20, 34, 50.0), (41, 41, 50.0)]
    rows = [("message", 5, n, dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=n), 0.0, lon, days(known)) for n, known, lon in sent]
    events = spark.createDataFrame(rows, "event_type string, user_id long, message_id long, ts timestamp_ntz, lat double, lon double, load_date date")
    found = [tuple(r)[1:] for r in history.build_profile_history(events, zones).orderBy("valid_from").collect()]
    assert found == [
        (days(0), days(33), "East", "East"),
        (days(34), days(39), "West", None),  # 20 days in the east, then one message in the west
        (days(40), days(40), "East", "West"),  # a single message counts from the one before to the one after: 40 days
        (days(41), None, "West", "West"),
    ]
    assert history.build_profile_history(events.limit(0), zones).count() == 0
