"""Pairs of users are judged where they are formed: there are far more of them than of users."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from geomarts.operators import social
from geomarts.plans import social as plans
from geomarts.plans.predictions import link_candidates
from geomarts.plans.profiles import _inputs


def steps_after_pairing(df):
    """The physical plan above the last join, which must be the one that forms the pairs, block by block."""
    after, join = df._jdf.queryExecution().executedPlan().toString().split("Join", 1)
    assert "_p#" in join.splitlines()[0]
    return after


def block_lookup_moves_rows(df):
    """Whether the physical plan shuffles rows only to look up into how many blocks their group is split."""
    return bool(re.search(r"hashpartitioning\([^)]*_salt", df._jdf.queryExecution().executedPlan().toString()))


@pytest.mark.parametrize(
    "query",
    [
        plans.uncontacted_co_subscribers,
        plans.co_subscribers,
        plans.shared_channel_counts,
    ],
)
def test_pairs_are_not_shuffled(spark, data_root, query):
    after = steps_after_pairing(query(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in after and "Aggregate" not in after


def test_pairs_with_more_channels_than_a_set_has_bits(spark):
    """Made-up members of 90 channels, of which the smallest are in no user's bit set."""
    rnd = random.Random(3)
    members = {(c, u) for c in range(90) for u in range(40) if rnd.random() < 0.02 + 0.1 * (c < 70)}
    met = {(u, v) for u, v in itertools.combinations(range(40), 2) if u == 0 or rnd.random() < 0.1}
    channels = {u: {c for c, v in members if v == u} for u in range(40)}
    shared = {(u, v): len(channels[u] & channels[v]) for u, v in itertools.combinations(range(40), 2) if channels[u] & channels[v]}
    df = spark.createDataFrame(sorted(members), "channel_id long, user_id long")
    contacts = spark.createDataFrame(sorted(met), "user_left long, user_right long")
    counted = [tuple(r) for r in social.shared_channel_counts(df, bucket_size=7).collect()]
    assert sorted(counted) == [(u, v, n, n / len(channels[u] | channels[v])) for (u, v), n in sorted(shared.items())]
    assert sorted(map(tuple, social.co_subscribers(df, bucket_size=7).collect())) == sorted(shared)
    assert sorted(map(tuple, social.uncontacted_co_subscribers(df, contacts).collect())) == sorted(set(shared) - met)
    places = spark.createDataFrame([(u, 0.0, 0.001 * u) for u in range(40)], "user_id long, lat double, lon double")
    near = {(u, v) for u, v in shared if v - u < 9}
    assert sorted((r[0], r[1]) for r in social.recommended_pairs(places, df, contacts).collect()) == sorted(near - met)


@pytest.mark.parametrize("popular", [1000, 8])
def test_common_contacts_of_users_with_short_and_long_lists(spark, popular):
    """Made-up contacts; with the lower limit, several users are too popular for a list."""
    rnd = random.Random(4)
    met = {(u, v) for u, v in itertools.combinations(range(30), 2) if rnd.random() < (0.7 if u < 3 else 0.15)}
    of = {u: {v for v in range(30) if (min(u, v), max(u, v)) in met} for u in range(31)}
    sets = spark.range(31).withColumnRenamed("id", "user_id").join(social.contact_sets(spark.createDataFrame(sorted(met), "user_left long, user_right long"), popular), "user_id", "left")
    each = lambda name: sets.select(F.struct(*sets.columns).alias(name))
    counted = each("a").crossJoin(each("z")).where("a.user_id < z.user_id").select("a.user_id", "z.user_id", social.common_contacts("a", "z", popular))
    assert sorted(map(tuple, counted.collect())) == [(u, v, len(of[u] & of[v])) for u, v in itertools.combinations(range(31), 2)]


def test_link_candidates_are_not_shuffled(spark, data_root):
    after = steps_after_pairing(link_candidates(*_inputs(spark, f"{data_root}/sf0.001")))
    assert "Exchange" not in after and "Aggregate" not in after


def test_recommendations_are_not_shuffled(spark, data_root):
    after = steps_after_pairing(plans.build_friend_recommendations(*_inputs(spark, f"{data_root}/sf0.001")))
    assert "Exchange" not in after and "Aggregate" not in after


def test_pairs_recommended_at_two_times_are_left_out_of_their_comparison(spark):
    """Made-up users along a road, of whom some move, meet, join a channel, leave one or vanish."""
    rnd = random.Random(5)
    places = {u: (0.0, 0.001 * u, u % 4) for u in range(60)}
    members = {(c, u) for c in range(70) for u in range(60) if rnd.random() < 0.03}
    met = {(u, v) for u, v in itertools.combinations(range(60), 2) if rnd.random() < 0.1}
    moved = {**places, 7: (0.0, 0.03, 3), 20: (0.0, 0.02, 1), 60: (0.0, 0.01, 0)}
    del moved[33]
    changed = {m for m in members if m != min(members)} | {(1, 12), (69, 13), (1, 60)}

    def people(places, members, met):
        at = spark.createDataFrame([(u, *place) for u, place in places.items()], "user_id long, lat double, lon double, zone_id int")
        return social.recommendable(at, spark.createDataFrame(sorted(members), "channel_id long, user_id long"), spark.createDataFrame(sorted(met), "user_left long, user_right long"))

    old, new = people(places, members, met), people(moved, changed, met | {(u, u + 2) for u in range(40, 50)})
    rows = lambda *args, **more: {tuple(r) for r in social.pairs_among(*args, **more).collect()}
    all_old, all_new, some_old, some_new = rows(old), rows(new), rows(old, unlike=new), rows(new, unlike=old)
    assert some_old <= all_old and some_new <= all_new
    assert all_old - all_new <= some_old and all_new - all_old <= some_new
    touched = lambda pairs: {r for r in pairs if {r[0], r[1]} & {7, 20, 33, 60}}
    same = all_old & all_new
    assert all_old - some_old == all_new - some_new == same - touched(same) and len(same) > 10


def test_rows_stay_where_they_are_when_their_blocks_are_looked_up(spark):
    """Made-up users along a road, so dense that their cubes are split."""
    places = spark.range(60).selectExpr("id AS user_id", "0.0 AS lat", "0.0005 * id AS lon")
    pairs = social.nearby_pairs(places, bucket_size=5)
    assert not block_lookup_moves_rows(pairs)
    # 17 steps of 0.0005 degrees are 945 metres.
    assert sorted((r[0], r[1]) for r in pairs.collect()) == [(u, v) for u in range(60) for v in range(u + 1, min(u + 18, 60))]


def test_points_go_only_to_cubes_in_reach(spark):
    rnd, size, steps = random.Random(6), 0.001, list(itertools.product((-1, 0, 1), repeat=3))
    places = spark.createDataFrame([(u, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for u in range(500)], "user_id long, lat double, lon double")
    at = social.unit_vector("lat", "lon")
    points = places.select("user_id", social._cell(*at, size).alias("_cell"), *(v.alias(n) for v, n in zip(at, ("_x", "_y", "_z"))))
    assert 500 * 8 < social.cubes_in_reach(points, size, steps).count() < 500 * 16


def test_recommendations_per_zone_move_users_once(spark, data_root):
    assert not block_lookup_moves_rows(plans.friend_recommendations_per_zone(spark, f"{data_root}/sf0.001"))
