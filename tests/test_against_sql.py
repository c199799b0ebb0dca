"""Each query against its reference SQL run by DuckDB over the same raw tables."""

import os

import pytest

from compare import assert_same, duck
from geomarts.plans import activity, profiles, quality, social
from geomarts.streaming import jobs as streaming

STREAMS = [
    ("stream_events_quarantine", quality.EVENTS_QUARANTINE_SQL),
    ("stream_contact_edges", social.CONTACT_EDGES_SQL),
    ("stream_current_city", profiles.CURRENT_CITY_SQL),
    ("stream_registrations", profiles.REGISTRATIONS_SQL),
    ("stream_zone_weekly_activity", activity.ZONE_WEEKLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,query", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_matches_batch_sql(spark, data_root, name, query):
    folder = os.path.join(data_root, "sf0.001")
    assert assert_same(getattr(streaming, name)(spark, folder), duck(folder), query) >= 0


def test_friend_mart_without_run_time(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = social.friend_recommendation_mart(spark, folder)
    assert df.select("processed_dttm").distinct().count() <= 1
    assert assert_same(df.drop("processed_dttm"), duck(folder), social.FRIEND_RECOMMENDATION_MART_SQL) >= 0
