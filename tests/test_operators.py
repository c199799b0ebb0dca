"""Hand-worked cases and brute-force checks of the operators."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import local_time, parse_utc_text
from geomarts.operators import activity, graph, mobility, sequences, sketches, social
from geomarts.operators.normalize import normalize_zones
from geomarts.operators.zones import assign_zone, assign_zone_as_written, zone_distance_matrix
from geomarts.schemas import RAW_CITIES

EV = "event_type string, user_id bigint, recipient_id bigint, channel_id bigint, message_id bigint, ts timestamp_ntz, lat double, lon double"


def ts(day, hour=10):
    return dt.datetime(2024, int(day[:2]), int(day[3:]), hour)


def haversine_py(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((0, 0), (0, 0), 0.0),
        ((0, 0), (1, 0), 111.195),
        ((0, 0), (0, 180), 20015.087),
        ((0, 179.999), (0, -179.999), 0.222),
        ((-33.865, 151.2094), (-37.8136, 144.9631), 713.705),
    ],
)
def test_haversine(spark, a, b, km):
    got = spark.range(1).select(haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1]))).first()[0]
    assert got == pytest.approx(km, abs=1e-3)


def test_haversine_null(spark):
    got = spark.range(1).select(haversine_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(0.0))).first()[0]
    assert got is None


def test_local_time_with_daylight_saving(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2025, 1, 15), "Australia/Sydney"), (dt.datetime(2025, 1, 15), "Australia/Adelaide"),
         (dt.datetime(2025, 4, 5, 15, 30), "Australia/Sydney"), (dt.datetime(2025, 4, 5, 16, 30), "Australia/Sydney")],
        "ts timestamp_ntz, tz string",
    ).select(local_time("ts", "tz").alias("lt")).collect()
    assert [r.lt for r in rows] == [
        dt.datetime(2025, 1, 15, 11), dt.datetime(2025, 1, 15, 10, 30), dt.datetime(2025, 4, 6, 2, 30), dt.datetime(2025, 4, 6, 2, 30)
    ]


def test_time_text_validation(spark):
    texts = ["2025-01-01 10:00:00", "2025-01-01 10:00:00.123456", "2025-02-30 10:00:00", "2025-01-01 24:00:00",
             "2025-01-01T10:00:00", "31/12/2025 10:00", "", "1735725600", "2025-01-01 10:00:00.1234567", None]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_utc_text("s").alias("t")).collect()
    assert [r.t is not None for r in got] == [True, True, False, False, False, False, False, False, False, False]


def test_zone_table_repair(spark):
    raw = spark.createDataFrame(
        [(1, "A", " -33,712 ", " 151,034 ", "Australia/Sydney"), (2, "B", "-37.905", "145.212", "Australia/Melbourne"),
         (3, "C", "-25,201", None, "Australia/Brisbane"), (4, "D", "abc", "1", "Australia/Perth"), (5, "E", "95", "1", "X")],
        RAW_CITIES,
    )
    got = {r.zone_id: (r.lat, r.lon) for r in normalize_zones(raw).collect()}
    assert got == {1: (-33.712, 151.034), 2: (-37.905, 145.212)}


def _zones(spark, n=40, seed=7):
    rnd = random.Random(seed)
    rows = [(i + 1, f"c{i}", rnd.uniform(-60, 60), rnd.uniform(-180, 180), "UTC") for i in range(n)]
    return spark.createDataFrame(rows, "zone_id int, city string, lat double, lon double, timezone string")


def as_written_py(a, b):
    """The legacy distance: degrees taken as radians."""
    (la, lo), (zla, zlo) = a, b
    r = math.sin((zla - la) / 2) ** 2 + math.cos(zla) * math.cos(la) * math.sin((zlo - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(r)) if r <= 1 else math.inf


@pytest.mark.parametrize("n", [1, 32, 2000])
@pytest.mark.parametrize("assign, distance", [(assign_zone, haversine_py), (assign_zone_as_written, as_written_py)])
def test_nearest_zone_matches_brute_force(spark, n, assign, distance):
    zones = _zones(spark, n)
    zrows = zones.collect()
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(300)] + [(1000, None, None), (1001, 90.0, 0.0), (1002, 0.0, 0.0)]
    points = spark.createDataFrame(pts, "pid int, lat double, lon double")
    got = {r.pid: r for r in assign(points, zones).collect()}
    assert len(got) == len(pts)
    for pid, la, lo in pts:
        if la is None:
            assert got[pid].zone_id is None and got[pid].distance_km is None
            continue
        best = min(zrows, key=lambda z: (distance((la, lo), (z.lat, z.lon)), z.zone_id))
        assert got[pid].zone_id == best.zone_id
        assert got[pid].distance_km == pytest.approx(distance((la, lo), (best.lat, best.lon)), abs=1e-3)


def test_zone_distance_matrix_in_blocks(spark):
    zones = _zones(spark)
    where = {z.zone_id: (z.lat, z.lon) for z in zones.collect()}
    rows = zone_distance_matrix(zones, block=7).collect()
    assert sorted((r.from_zone_id, r.to_zone_id) for r in rows) == [(a, b) for a in sorted(where) for b in sorted(where)]
    for r in rows:
        assert r.distance_km == pytest.approx(haversine_py(where[r.from_zone_id], where[r.to_zone_id]), abs=1e-6)


def test_nearest_zone_tie_goes_to_smaller_id(spark):
    zones = spark.createDataFrame([(7, "east", 0.0, 1.0, "UTC"), (3, "west", 0.0, -1.0, "UTC")], "zone_id int, city string, lat double, lon double, timezone string")
    got = assign_zone(spark.createDataFrame([(0.0, 0.0)], "lat double, lon double"), zones).first()
    assert got.zone_id == 3 and got.city == "west"


STAY_CASES = {
    1: [("A", "01-01"), ("A", "01-10"), ("A", "01-20"), ("B", "01-29"), ("C", "02-01"), ("C", "02-05")],
    2: [("A", "01-01"), ("A", "01-05"), ("B", "01-28"), ("B", "01-29")],
    3: [("A", "01-01")],
    4: [("A", "01-01"), ("A", "01-02"), ("B", "01-20"), ("A", "02-05"), ("A", "02-06")],
}


def _stay_input(spark, copies=False):
    zone = {"A": 1, "B": 2, "C": 3}
    rows = []
    for user, msgs in STAY_CASES.items():
        for i, (city, day) in enumerate(msgs):
            row = (user, user * 100 + i, ts(day), float(zone[city]), 0.0, zone[city], city, "UTC")
            rows.append(row)
            if copies:
                rows.append(row)
    return spark.createDataFrame(rows, "user_id bigint, message_id bigint, ts timestamp_ntz, lat double, lon double, zone_id int, city string, timezone string")


@pytest.mark.parametrize("copies", [False, True])
def test_stays_route_and_home(spark, copies):
    """Worked by hand: 28 days qualifies, 27 does not, an only stay is home, one-message stay starts at the previous stay."""
    stays = sequences.stay_durations(sequences.stays(_stay_input(spark, copies)))
    days = {(r.user_id, r.stay_seq): r.days for r in stays.collect()}
    assert [days[(1, s)] for s in (1, 2, 3)] == [28, 12, 5]
    assert [days[(2, s)] for s in (1, 2)] == [27, 2]
    assert days[(3, 1)] == 1
    assert [days[(4, s)] for s in (1, 2, 3)] == [19, 34, 2]
    prof = {r.user_id: r for r in mobility.user_profiles(stays).collect()}
    assert {u: p.home_city for u, p in prof.items()} == {1: "A", 2: None, 3: "A", 4: "B"}
    assert {u: list(p.travel_array) for u, p in prof.items()} == {1: ["A", "B", "C"], 2: ["A", "B"], 3: ["A"], 4: ["A", "B", "A"]}
    arrival = sequences.stay_durations(sequences.stays(_stay_input(spark, copies)), single_start="arrival")
    homes = {r.user_id: r.home_city for r in mobility.home_city(arrival).collect()}
    assert homes[4] is None


def test_stays_across_minutes_match_single_scan(spark):
    """Random trails: runs inside minutes joined to stays equal a plain scan of each user."""
    rnd = random.Random(11)
    rows = []
    for user in range(1, 6):
        t = dt.datetime(2024, 1, 1)
        for i in range(200):
            t += dt.timedelta(minutes=rnd.choice([0.1, 0.3, 1, 5, 30, 90, 400]))
            z = rnd.choice([1, 1, 1, 2, 3])
            rows.append((user, i if rnd.random() > 0.05 else None, t, float(z), 0.0, z, f"z{z}", "UTC"))
    df = spark.createDataFrame(rows, "user_id bigint, message_id bigint, ts timestamp_ntz, lat double, lon double, zone_id int, city string, timezone string")
    got = {(r.user_id, r.stay_seq): (r.zone_id, r.first_ts, r.last_ts, r.n_messages) for r in sequences.stays(df).collect()}
    expected = {}
    for user in range(1, 6):
        trail = sorted([r for r in rows if r[0] == user], key=lambda r: (r[2], r[1] is not None, r[1] or 0))
        seq, prev = 0, None
        for r in trail:
            if r[5] != prev:
                seq += 1
            prev = r[5]
            _, first, _, n = expected.get((user, seq), (None, r[2], None, 0))
            expected[(user, seq)] = (r[5], first, r[2], n + 1)
    assert got == expected


def test_zone_counters_hand_worked(spark):
    ev = spark.createDataFrame(
        [("message", 1, ts("01-30")), ("message", 2, ts("01-30")), ("reaction", 1, ts("01-31")),
         ("message", 1, ts("02-01")), ("subscription", 3, ts("02-05"))],
        "event_type string, user_id bigint, ts timestamp_ntz",
    ).withColumn("zone_id", F.lit(1))
    regs = spark.createDataFrame([(1, ts("01-30"), 1), (2, ts("01-30"), 1)], "user_id bigint, registered_ts timestamp_ntz, zone_id int")
    running = activity.running_zone_counters(ev, regs).orderBy("ts", "event_type").collect()
    counters = [(r.week_message, r.week_reaction, r.week_subscription, r.week_user, r.month_message, r.month_reaction, r.month_subscription, r.month_user) for r in running]
    assert counters == [
        (2, 0, 0, 2, 2, 0, 0, 2), (2, 0, 0, 2, 2, 0, 0, 2), (2, 1, 0, 2, 2, 1, 0, 2), (3, 1, 0, 2, 1, 0, 0, 0), (0, 0, 1, 0, 1, 0, 1, 0)
    ]
    totals = {(r.month, r.week): (r.week_message, r.week_reaction, r.week_subscription, r.week_user, r.month_message, r.month_reaction, r.month_subscription, r.month_user)
              for r in activity.zone_period_totals(ev, regs).collect()}
    assert totals == {(1, 5): (3, 1, 0, 2, 2, 1, 0, 2), (2, 5): (3, 1, 0, 2, 1, 0, 1, 0), (2, 6): (0, 0, 1, 0, 1, 0, 1, 0)}


def test_channel_pairs_bucketed_equal_brute_force(spark):
    rnd = random.Random(5)
    members = {(c, u) for c in range(4) for u in range(60) if rnd.random() < (0.9 if c == 0 else 0.2)}
    df = spark.createDataFrame(sorted(members), "channel_id bigint, user_id bigint")
    got = sorted(tuple(r) for r in social.co_subscribers(df, bucket_size=7).collect())
    want = sorted({(a, b) for c in range(4) for a, b in itertools.combinations(sorted(u for cc, u in members if cc == c), 2)})
    assert got == want
    counts = {(r.user_left, r.user_right): r.shared for r in social.shared_channel_counts(df, bucket_size=5).collect()}
    for (a, b), n in list(counts.items())[:50]:
        assert n == sum(1 for c in range(4) if (c, a) in members and (c, b) in members)


@pytest.mark.parametrize("bucket_size", [2000, 7])
def test_nearby_pairs_equal_brute_force_at_poles_and_date_line(spark, bucket_size):
    rnd = random.Random(9)
    pts = []
    for i in range(400):
        base = rnd.choice([(89.995, 0.0), (-89.995, 120.0), (0.0, 179.999), (0.0, -179.999), (45.0, 10.0)])
        pts.append((i, base[0] + rnd.uniform(-0.004, 0.004), ((base[1] + rnd.uniform(-0.01, 0.01) + 180) % 360) - 180))
    pts = [(i, max(-90.0, min(90.0, la)), lo) for i, la, lo in pts]
    df = spark.createDataFrame(pts, "user_id bigint, lat double, lon double")
    got = sorted((r.user_left, r.user_right) for r in social.nearby_pairs(df, 1.0, bucket_size=bucket_size).collect())
    want = sorted((a[0], b[0]) for a, b in itertools.combinations(pts, 2) if haversine_py(a[1:], b[1:]) < 1.0)
    assert got == want and len(want) > 100


def test_friend_fixture(spark):
    """Exactly (1, 2) and (2, 4): distance, shared channel, contact and position rules."""
    rows = []
    pos = {1: (0.0, 0.0), 2: (0.008, 0.0), 3: (-0.010, 0.0), 4: (0.0, 0.0), 5: (0.0, 0.0)}
    for u, (la, lo) in pos.items():
        rows.append(("message", u, None, None, u, dt.datetime(2024, 1, 1, u), la, lo))
    rows.append(("message", 4, 1, None, 99, dt.datetime(2023, 1, 1), 5.0, 5.0))
    for u, chans in {1: [10, 11], 2: [10, 11], 3: [10], 4: [10], 5: [12], 6: [10]}.items():
        for c in chans:
            rows.append(("subscription", u, None, c, None, dt.datetime(2024, 1, 1), 0.0, 0.0))
    events = spark.createDataFrame(rows, EV).withColumns({"reaction_type": F.lit(None).cast("string"), "message_text": F.lit(None).cast("string"), "load_date": F.lit(None).cast("date")})
    zones = spark.createDataFrame([(1, "Z", 0.0, 0.0, "UTC")], "zone_id int, city string, lat double, lon double, timezone string")
    from geomarts.plans.social import build_friend_recommendations

    got = sorted((r.user_left, r.user_right) for r in build_friend_recommendations(events, zones).collect())
    assert got == [(1, 2), (2, 4)]


def test_similar_channels_against_exact_jaccard(spark):
    rnd = random.Random(2)
    base = list(range(200))
    sets = {1: set(base[:100]), 2: set(base[:90]) | set(base[150:160]), 3: set(base[:50]) | set(base[100:150]), 4: set(rnd.sample(base, 80)), 5: {1, 2, 3}}
    df = spark.createDataFrame([(c, u) for c, us in sets.items() for u in us], "channel_id bigint, user_id bigint")
    sig = sketches.minhash_signatures(df, "channel_id", "user_id", 256).where(F.col("size") >= 5)
    got = {(r.channel_id_left, r.channel_id_right): r.est_jaccard for r in sketches.similar_pairs(sig, "channel_id").collect()}
    for (a, b) in itertools.combinations(sorted(sets), 2):
        if 5 in (a, b):
            assert (a, b) not in got
            continue
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            assert (a, b) in got
        if j < 0.4:
            assert (a, b) not in got
        if (a, b) in got:
            assert abs(got[(a, b)] - j) <= 0.1
    pairs = sketches.similar_pairs(sig, "channel_id", min_estimate=0.4)
    counted = sketches.exact_similarity(pairs, sig, df, "channel_id", "user_id").collect()
    assert len(counted) == pairs.count() > 0
    for a, b, jaccard in counted:
        assert jaccard == len(sets[a] & sets[b]) / len(sets[a] | sets[b])


def test_components_and_pagerank_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 5), (6, 6)], "src bigint, dst bigint")
    labels = {r.node: r.label for r in graph.connected_components(edges).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    directed = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (1, 2)], "src bigint, dst bigint")
    ranks = {r.node: r.rank for r in graph.pagerank(directed).collect()}
    # Power iteration in plain Python on the same graph; node 4 has no out-edges.
    out = {1: [2], 2: [3], 3: [1, 4], 4: []}
    pr = {n: 0.25 for n in out}
    for _ in range(300):
        dangling = sum(pr[n] for n in out if not out[n])
        new = {n: 0.15 / 4 + 0.85 * dangling / 4 for n in out}
        for n, targets in out.items():
            for t in targets:
                new[t] += 0.85 * pr[n] / len(targets)
        pr = new
    assert all(abs(ranks[n] - pr[n]) / pr[n] < 1e-4 for n in out)
    assert sum(ranks.values()) == pytest.approx(1.0)


def test_plans_avoid_python_udfs_and_cartesian_products(spark, data_root):
    import os

    from geomarts.plans import activity as act, profiles, social as soc

    folder = os.path.join(data_root, "sf0.001")
    for df in (profiles.user_geo_profile_mart(spark, folder), act.zone_activity_mart(spark, folder), soc.friend_recommendation_mart(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rounds_of_pagerank_send_no_ranks_through_the_driver(spark, monkeypatch):
    rounds, keep = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: rounds.append(df) or keep(df))
    graph.pagerank(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long"), rel_tol=0.5)
    last = [df for df in rounds if "_prev" in df.columns][-1]
    last.collect()
    assert "BroadcastExchange" not in last._jdf.queryExecution().executedPlan().toString()
