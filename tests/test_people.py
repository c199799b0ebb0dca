"""Encounters, suggestions, quarantine replay, erasure and change feeds on small hand-made rows."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from geomarts.operators.encounters import user_encounters
from geomarts.operators.neighbours import fill_suggestions
from geomarts.operators.social import suggestions
from geomarts.plans.changes import publish_changes, table_changes
from geomarts.plans.erasure import erase_users
from geomarts.plans.quality import replay_quarantine, split_quarantine
from geomarts.plans.storage import write_version
from geomarts.schemas import RAW_EVENTS

START = dt.datetime(2026, 1, 1, 23, 30)


def km(a, b):
    p, q, lon = math.radians(a[2]), math.radians(b[2]), math.radians(b[3] - a[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(lon / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1)))


def test_encounters_across_every_border_equal_brute_force(spark):
    # Groups of people around a pole, the date line, the equator and a crowded square, over two midnights.
    places = [(89.999, 0.0), (89.999, 180.0), (-17.0, 179.998), (-17.0, -179.998), (0.0, 0.001), (-33.86, 151.2)]
    rows = [
        (user, START + dt.timedelta(minutes=17 * step + user % 7), lat + 0.002 * (user % 3), lon + 0.003 * (step % 4))
        for user, (lat, lon) in zip(range(40), itertools.cycle(places))
        for step in range(6)
    ]
    rows += [(100 + i, START + dt.timedelta(minutes=60 * (i % 2)), -33.86, 151.2) for i in range(10)]
    wanted = {}
    for a, b in itertools.permutations(rows, 2):
        if a[0] < b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=60) and km(a, b) < 1.0:
            wanted.setdefault((a[0], b[0]), []).append(max(a[1], b[1]))
    table = spark.createDataFrame(rows * 2, "user_id long, ts timestamp_ntz, lat double, lon double")
    for block_size in (2000, 3):
        found = {(r[0], r[1]): tuple(r)[2:] for r in user_encounters(table, block_size=block_size).collect()}
        assert found == {pair: (len({t.date() for t in times}), min(times), max(times)) for pair, times in wanted.items()}
    assert len(wanted) > 100


def test_suggestions_rank_by_contacts_channels_distance_and_id(spark):
    pairs = spark.createDataFrame([(1, u) for u in range(2, 15)], "user_left long, user_right long")
    positions = spark.createDataFrame([(u, 0.0, 0.001 * (u if u < 12 else 12)) for u in range(1, 15)], "user_id long, lat double, lon double")
    members = spark.createDataFrame([(10, u) for u in range(1, 15)] + [(11, 1), (11, 9)], "channel_id long, user_id long")
    contacts = spark.createDataFrame([(1, 50), (14, 50), (1, 51), (14, 51), (8, 50)], "user_left long, user_right long")
    found = suggestions(pairs, positions, members, contacts).collect()
    own = [(r["rank"], r["suggested_id"], r["common_contacts"], r["shared_channels"]) for r in sorted(found, key=lambda r: r["rank"]) if r["user_id"] == 1]
    order = [(14, 2, 1), (8, 1, 1), (9, 0, 2), (2, 0, 1), (3, 0, 1), (4, 0, 1), (5, 0, 1), (6, 0, 1), (7, 0, 1), (10, 0, 1)]
    assert own == [(i + 1, *row) for i, row in enumerate(order)]
    assert {(r["user_id"], r["suggested_id"]) for r in found if r["user_id"] != 1} == {(u, 1) for u in range(2, 15)}


def test_lists_are_filled_with_the_nearest_on_the_whole_globe(spark):
    """Made-up people at both poles, on the date line, in villages and on one crowded spot."""
    rng = random.Random(3)
    spots = [(90.0, 0.0), (89.99, 180.0), (-90.0, 5.0), (-17.0, 179.99), (-17.0, -179.99), (10.0, 20.0), (-10.0, -160.0)]
    places = {u: (lat, lon + rng.choice((0, 0, 0.003, 0.02, 0.5))) for u in range(60) for lat, lon in [rng.choice(spots)]}
    places |= {u: (48.0, 11.0) for u in range(60, 200)}
    channels = [(c, u) for u in places for c in {rng.randrange(4), rng.randrange(4)}]
    contacts = {(u, v) for u in (0, 7) for v in range(u + 1, 200) if rng.random() < 0.7} | {(u, u + 1) for u in range(60, 199)}
    near = lambda a, b: km((0, 0, *places[a]), (0, 0, *places[b])) < 1
    shared = {(a, b) for c in range(4) for a, b in itertools.combinations(sorted({u for d, u in channels if d == c}), 2)}
    pairs = {(a, b) for a, b in shared - contacts if near(a, b)}
    wanted = {}
    for user in places:
        listed = sum(user in p for p in pairs)
        far = [(km((0, 0, *places[a]), (0, 0, *places[b])), a + b - user) for a, b in shared - contacts - pairs if user in (a, b)]
        wanted |= {(user, listed + n): d for n, (d, _) in enumerate(sorted(far), 1) if listed + n <= 10}
    edges = lambda rows: spark.createDataFrame(sorted(rows), "user_left long, user_right long")
    positions = spark.createDataFrame([(u, *p) for u, p in places.items()], "user_id long, lat double, lon double")
    found = fill_suggestions(edges(pairs), positions, spark.createDataFrame(channels, "channel_id long, user_id long"), edges(contacts)).collect()
    assert {(r["user_id"], r["rank"]) for r in found} == set(wanted) and len(found) == len(wanted) > 300
    assert len({(r["user_id"], r["suggested_id"]) for r in found}) == len(found)
    for row in found:
        ends = min(row["user_id"], row["suggested_id"]), max(row["user_id"], row["suggested_id"])
        assert ends in shared - contacts - pairs and math.isclose(row["distance_km"], wanted[row["user_id"], row["rank"]], abs_tol=1e-3)


def test_replayed_rows_reach_the_marts_once(spark, data_root):
    raw = spark.read.schema(RAW_EVENTS).parquet(os.path.join(data_root, "sf0.001", "geo_events.parquet"))
    folder = tempfile.mkdtemp(prefix="replay-")
    quarantine, usable, broken = (os.path.join(folder, name) for name in ("quarantine", "usable", "broken"))
    split_quarantine(raw, quarantine, usable)
    counts = set()
    for _ in range(2):
        repaired = replay_quarantine(spark, quarantine, usable, broken)
        fixed = repaired.where("still_broken IS NULL").count()
        counts.add((fixed, spark.read.parquet(usable).count(), spark.read.parquet(broken).count()))
        assert spark.read.parquet(usable).count() + spark.read.parquet(broken).count() == raw.count()
    assert len(counts) == 1 and fixed > 0


def test_erased_users_are_in_no_file_after_a_stop_at_each_step(spark, data_root, monkeypatch):
    from geomarts.plans import erasure, social

    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.schema(RAW_EVENTS).parquet(os.path.join(folder, "geo_events.parquet"))
    busiest = [r[0] for r in raw.groupBy("event.message_from").count().where("message_from IS NOT NULL").orderBy(F.desc("count")).limit(3).collect()]
    base = tempfile.mkdtemp(prefix="erase-")
    store, marts, cities = os.path.join(base, "store"), os.path.join(base, "marts"), os.path.join(folder, "geo_cities.parquet")
    erasure.run_nightly(spark, write_version(raw, store), cities, marts)
    ids = spark.createDataFrame([(u,) for u in [*busiest, -5, None]], "user_id long")

    def stopped(*_, **__):
        raise RuntimeError("stopped for the test")

    for module, step in ((erasure, "write_version"), (erasure, "run_nightly"), (social, "build_friend_recommendations")):
        with monkeypatch.context() as patched:
            patched.setattr(module, step, stopped)
            try:
                erase_users(spark, store, cities, marts, ids)
            except RuntimeError:
                pass
    remaining = erase_users(spark, store, cities, marts, ids)
    gone = F.array(*(F.lit(u) for u in busiest))
    events = spark.read.option("recursiveFileLookup", True).schema(RAW_EVENTS).parquet(store)
    assert events.count() == remaining.count() < raw.count()
    assert events.where(F.arrays_overlap(gone, F.array("event.message_from", "event.message_to", "event.reaction_from", "event.user"))).count() == 0
    everyone = lambda name: spark.read.option("recursiveFileLookup", True).parquet(os.path.join(marts, name))
    assert everyone("user_geo_profile").where(F.col("user_id").isin(busiest)).count() == 0
    assert everyone("friend_recommendations").where(F.col("user_left").isin(busiest) | F.col("user_right").isin(busiest)).count() == 0


def test_applied_changes_give_the_new_table(spark):
    schema = "user_id long, city string, route array<string>, processed_dttm int"
    old = spark.createDataFrame([(1, "a", ["x"], 1), (2, None, None, 1), (3, "c", [], 1), (4, "d", None, 1)], schema)
    new = spark.createDataFrame([(1, "a", ["x"], 2), (2, "b", None, 2), (4, None, ["y"], 2), (5, None, None, 2)], schema)
    found = {r["user_id"]: (r["change"], r["changed_columns"]) for r in table_changes(old, new, ["user_id"]).collect()}
    assert found == {2: ("update", ["city"]), 3: ("delete", []), 4: ("update", ["city", "route"]), 5: ("insert", [])}

    path = tempfile.mkdtemp(prefix="changes-")
    none = {
        "zone_activity": spark.createDataFrame([], "zone_id int, month_start date, week_start date, n int"),
        "friend_recommendations": spark.createDataFrame([], "user_left long, user_right long, zone_id int"),
    }
    publish_changes({"user_geo_profile": old, **none}, {"user_geo_profile": new, **none}, path)
    rows, deleted = (spark.read.parquet(f"{path}/user_geo_profile/{part}") for part in ("rows", "deleted"))
    kept = old.join(rows.unionByName(deleted, allowMissingColumns=True).select("user_id"), "user_id", "left_anti")
    applied = kept.unionByName(rows).drop("processed_dttm")
    assert applied.exceptAll(new.drop("processed_dttm")).count() == 0 and applied.count() == new.count()
