"""Current and home cities over time, as they were known on each date.

A late message may split or join stays of long ago, so every date has its own list of
stays. They are not worked out from the messages again: the stays of the whole log are cut
by the date on which their messages became known, and any earlier view of a user is made of
these pieces. Their number follows a user's stays and dates, however many messages they send.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.sequences import numbered_runs

UNSEEN = np.iinfo(np.int64).min


def stay_pieces(zoned: DataFrame) -> DataFrame:
    """Stays of the whole log, split by the date ``known`` on which their messages became known.

    ``first_day`` and ``last_day`` count days since 1970. ``single`` marks pieces of one message
    and its copies, which ``message`` identifies.
    """
    day = lambda ts: F.unix_date(F.to_date(ts)).cast("long")
    one = F.min("_first")
    return (
        numbered_runs(zoned, ("known",))
        .groupBy("user_id", "stay_seq", "known")
        .agg(
            F.first("zone_id").alias("zone_id"),
            F.first("city").alias("city"),
            day(F.min("_first.ts")).alias("first_day"),
            day(F.max("_last.ts")).alias("last_day"),
            (one == F.max("_last")).alias("single"),
            F.xxhash64(one["ts"], one["message_id"].isNull(), one["message_id"], one["lat"], one["lon"]).alias("message"),
        )
        .withColumn("known", F.unix_date("known").cast("long"))
    )


def home_stay(first: np.ndarray, last: np.ndarray, single: np.ndarray, home_days: int) -> int | None:
    """Position of the home among stays in order: the latest of more than ``home_days`` days, else the only one.

    A stay ends when the next one starts, the last one a day after its last message. A single
    message after another stay starts when that one's last message was sent.
    """
    start = np.where(single & (np.arange(len(first)) > 0), np.r_[first[:1], last[:-1]], first)
    long = np.flatnonzero(np.r_[first[1:], last[-1] + 1] - start > home_days)
    return int(long[-1]) if len(long) else 0 if len(first) == 1 else None


def city_history(zoned: DataFrame, home_days: int = 27) -> DataFrame:
    """Spans of dates with the same cities: ``user_id, valid_from, valid_to, act_city, home_city``.

    ``zoned`` holds located messages with their zone and the date ``known`` from which they
    count. The latest span of a user is open: ``valid_to`` is null.
    """

    def spans(user: pd.DataFrame) -> pd.DataFrame:
        place = user.drop_duplicates("stay_seq").sort_values("stay_seq")
        zone, city = place["zone_id"].fillna(np.inf).to_numpy(), place["city"].to_numpy()
        user = user.sort_values("known")
        stay, known = np.searchsorted(place["stay_seq"], user["stay_seq"]), user["known"].to_numpy()
        first_day, last_day, alone, sent = (user[c].to_numpy() for c in ("first_day", "last_day", "single", "message"))
        first, last, message = (np.full(len(place), UNSEEN) for _ in range(3))
        single = np.ones(len(place), dtype=bool)
        rows = []
        dates = np.flatnonzero(np.r_[True, known[1:] != known[:-1]])
        for piece in map(slice, dates, np.r_[dates[1:], len(known)]):
            at = stay[piece]
            new = last[at] == UNSEEN
            single[at] = alone[piece] & (new | (single[at] & (message[at] == sent[piece])))
            message[at] = sent[piece]
            first[at] = np.where(new, first_day[piece], np.minimum(first[at], first_day[piece]))
            last[at] = np.maximum(last[at], last_day[piece])
            # Pieces of one zone with nothing known between them are one stay on this date.
            seen = np.flatnonzero(last != UNSEEN)
            starts = np.flatnonzero(np.r_[True, zone[seen][1:] != zone[seen][:-1]])
            ends = np.r_[starts[1:], len(seen)] - 1
            home = home_stay(first[seen[starts]], last[seen[ends]], single[seen[starts]] & (starts == ends), home_days)
            cities = city[seen[-1]], None if home is None else city[seen[starts[home]]]
            if not rows or rows[-1][1:] != cities:
                rows.append((known[piece.start], *cities))
        found = pd.DataFrame(rows, columns=["since", "act_city", "home_city"])
        return found.assign(user_id=user["user_id"].iloc[0], until=(found["since"].shift(-1) - 1).astype("Int64"))

    found = stay_pieces(zoned).groupBy("user_id").applyInPandas(spans, "user_id long, since int, until int, act_city string, home_city string")
    return found.select(
        "user_id", F.date_from_unix_date("since").alias("valid_from"), F.date_from_unix_date("until").alias("valid_to"), "act_city", "home_city"
    )
