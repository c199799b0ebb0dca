"""Prediction and clustering jobs: brute-force, held-out accuracy and sanity laws."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geomarts.operators import mobility
from geomarts.plans import predictions
from geomarts.plans.profiles import stays_of, zoned_messages_of
from geomarts.sources.dataset import GeoDataset


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ds = GeoDataset.in_folder(folder)
    return folder, ds.events(spark), ds.zones(spark)


def test_next_city_matches_brute_force(spark, inputs):
    folder, events, zones = inputs
    stays = stays_of(events, zones).select("user_id", "stay_seq", "zone_id").toPandas()
    moves = Counter()
    current = {}
    for user, grp in stays.sort_values(["user_id", "stay_seq"]).groupby("user_id"):
        seq = list(grp["zone_id"])
        current[user] = seq[-1]
        for a, b in zip(seq, seq[1:]):
            moves[(a, b)] += 1
    got = {r.user_id: (r.predicted_zone_id, r.probability) for r in predictions.next_city_prediction(spark, folder).collect()}
    for user, zone in current.items():
        options = {b: n for (a, b), n in moves.items() if a == zone}
        if not options:
            assert got[user][0] is None
            continue
        best = sorted(options.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert got[user][0] == best[0]
        assert got[user][1] == pytest.approx(best[1] / sum(options.values()))


def test_home_classifier_beats_majority_on_held_out_users(spark, inputs):
    _, events, zones = inputs
    zoned = zoned_messages_of(events, zones)
    zone_ids = [r["zone_id"] for r in zones.select("zone_id").orderBy("zone_id").collect()]
    feats = predictions.zone_share_features(zoned, zone_ids)
    homes = mobility.home_city(stays_of(events, zones)).where(F.col("home_zone_id").isNotNull())
    data = predictions.checkpointed(feats.join(homes, "user_id").withColumn("label", F.col("home_zone_id").cast("double")))
    train = data.where(F.pmod(F.xxhash64("user_id"), F.lit(5)) != 0)
    test = data.where(F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0)
    from pyspark.ml.classification import LogisticRegression

    model = LogisticRegression(maxIter=200, regParam=0.001, family="multinomial").fit(train)
    scored = model.transform(test).select("label", "prediction").toPandas()
    accuracy = (scored["label"] == scored["prediction"]).mean()
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    baseline = (scored["label"] == majority).mean()
    assert len(scored) > 10 and accuracy > baseline and accuracy > 0.5


def test_mobility_segments_cover_every_sender_once(spark, inputs):
    folder, events, _ = inputs
    seg = predictions.user_mobility_segments(spark, folder)
    senders = events.where((F.col("event_type") == "message") & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("lat").isNotNull())
    assert seg.count() == seg.select("user_id").distinct().count() == senders.select("user_id").distinct().count()
    assert set(r.segment for r in seg.select("segment").distinct().collect()) <= set(predictions.SEGMENTS)
    means = {r.segment: r.z for r in seg.groupBy("segment").agg(F.avg("zones").alias("z")).collect()}
    ordered = [means[s] for s in predictions.SEGMENTS if s in means]
    assert ordered == sorted(ordered)


def test_stay_point_clusters_are_dense_and_disjoint(spark, inputs):
    folder, _, _ = inputs
    places = predictions.stay_point_clusters(spark, folder).toPandas()
    assert places["place_id"].is_unique
    assert (places["messages"] >= 10).all() and (places["cells"] >= 1).all()


def test_link_scores_cover_the_friend_candidates(spark, inputs):
    folder, _, _ = inputs
    from geomarts.plans import social

    scored = predictions.friend_link_prediction(spark, folder)
    pairs = {(r.user_left, r.user_right) for r in scored.collect()}
    mart = {(r.user_left, r.user_right) for r in social.friend_recommendation_mart(spark, folder).collect()}
    assert pairs == mart
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
