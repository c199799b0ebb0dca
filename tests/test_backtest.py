"""Which recommendations count, and which later messages make them true, at the very borders."""

import datetime as dt

from geomarts.plans import backtest
from geomarts.plans.backtest import backtest_recommendations

SCHEMA = "event_type string, user_id long, recipient_id long, channel_id long, message_id long, ts timestamp_ntz, lat double, lon double, load_date date"


def at(month, day, *time):
    return dt.datetime(2026, month, day, *time)


def message(sender, recipient, ts, lat=None, delivered=None):
    return ("message", sender, recipient, None, 1, ts, lat, None if lat is None else 0.0, (delivered or ts).date())


def joins(user, ts):
    return ("subscription", user, None, 5, None, ts, None, None, ts.date())


def test_borders_of_knowledge_and_of_the_thirty_days(spark):
    users = range(1, 9)
    rows = [message(u, None, at(1, 10), 0.0) for u in users] + [joins(u, at(1, 11)) for u in users]
    rows += [
        message(1, 2, at(2, 1)),  # at the very moment: known, so neither recommended nor new
        message(1, 3, at(2, 1, 0, 0, 1)),  # new
        message(4, 1, at(3, 3)),  # exactly 30 days after February began; also new in March
        message(1, 5, at(3, 3, 0, 0, 1)),  # too late for February, new in March
        message(1, 6, at(1, 20), delivered=at(2, 2)),  # sent before February but not known then: recommended, not new
        message(9, 1, at(2, 5)),  # new, but never recommended
        message(7, None, at(1, 15), 5.0, at(2, 9)),  # moved away, which February didn't know
        message(8, None, at(4, 1), 5.0),  # the last event, less than 30 days after April began
    ]
    zones = spark.createDataFrame([(1, "Made-up", 0.0, 0.0, "UTC"), (2, "Far", 5.0, 0.0, "UTC")], "zone_id int, city string, lat double, lon double, timezone string")
    found = {(r["as_of"], r["zone_id"]): tuple(r)[2:] for r in backtest_recommendations(spark.createDataFrame(rows * 2, SCHEMA), zones).collect()}
    # Eight users make 28 pairs; in March user 7 is elsewhere, and 1 has met 2, 3 and 6.
    assert found == {(at(2, 1), 1): (27, 3, 2), (at(3, 1), 1): (21 - 3, 2, 2)}


def test_pairs_that_never_meet_are_only_counted(spark, monkeypatch):
    """Made-up users at one place: 60 make 1,770 pairs, of whom one meets."""
    stored, keep = [], backtest.checkpointed
    monkeypatch.setattr(backtest, "checkpointed", lambda df: stored.append(keep(df)) or stored[-1])
    rows = [message(u, None, at(1, 10), 0.0) for u in range(60)] + [joins(u, at(1, 11)) for u in range(60)]
    rows += [message(1, 2, at(2, 5)), message(1, None, at(3, 20), 0.0)]
    zones = spark.createDataFrame([(1, "Made-up", 0.0, 0.0, "UTC")], "zone_id int, city string, lat double, lon double, timezone string")
    found = backtest_recommendations(spark.createDataFrame(rows, SCHEMA), zones)
    assert [tuple(r) for r in found.collect()] == [(at(2, 1), 1, 1770, 1, 1)]
    assert max(df.count() for df in stored) < 200


def test_no_events(spark):
    zones = spark.createDataFrame([], "zone_id int, city string, lat double, lon double, timezone string")
    assert backtest_recommendations(spark.createDataFrame([], SCHEMA), zones).count() == 0
