"""Per-user message sequences: runs of one zone (stays) without one task per user.

A user's messages are ordered by ``(ts, message_id, lat, lon)``, nulls first.
A window over all messages of a user would put a broadcast account with a tenth of the
log into one task. Instead messages are first reduced to runs of one zone inside each
(user, minute). A user who stays put has one run a minute, whatever the number of messages.
A window over these runs then joins them to stays. Both steps read the messages once,
and all that follows keeps the partitioning by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import minute_index

ORDER_COLUMNS = ["ts", "message_id", "lat", "lon"]


def _order_struct():
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def numbered_runs(zoned: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
    """Runs of one zone inside each (user, minute), with the number ``stay_seq`` of their stay.

    The columns ``parts`` split runs further, without a change to the numbers. ``_first`` and
    ``_last`` are the order keys of a run's ends and ``_n`` its messages.
    """
    in_minute = Window.partitionBy("user_id", "_minute").orderBy(*ORDER_COLUMNS)
    moved = F.lag("ts").over(in_minute).isNotNull() & ~F.lag("zone_id").over(in_minute).eqNullSafe(F.col("zone_id"))
    so_far = Window.unboundedPreceding, Window.currentRow
    place = [F.first(c).alias(c) for c in ("zone_id", "city", "timezone")]
    runs = (
        zoned.withColumn("_minute", minute_index("ts"))
        .withColumn("_moved", moved.cast("int"))
        .withColumn("_run", F.sum("_moved").over(in_minute.rowsBetween(*so_far)))
        .groupBy("user_id", "_minute", "_run", *parts)
        .agg(*place, F.min(_order_struct()).alias("_first"), F.max(_order_struct()).alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    by_user = Window.partitionBy("user_id").orderBy("_minute", "_run")
    starts = F.lag("_minute").over(by_user).isNull() | ~F.lag("zone_id").over(by_user).eqNullSafe(F.col("zone_id"))
    return runs.withColumn("_starts", starts.cast("int")).withColumn("stay_seq", F.sum("_starts").over(by_user.rowsBetween(*so_far)).cast("int"))


def stays(zoned: DataFrame) -> DataFrame:
    """One row per stay: ``user_id, stay_seq, zone_id, city, timezone, first_ts, last_ts, n_messages``.

    A stay is a maximal run of consecutive located, timed messages in one zone; a return to a
    zone starts a new stay. Zones are compared null-safely by id. ``single`` marks a stay
    whose rows all share one order key, i.e. one message and its re-delivered copies; copies
    are counted in ``n_messages``.
    """
    return (
        numbered_runs(zoned)
        .groupBy("user_id", "stay_seq")
        .agg(
            *[F.first(c).alias(c) for c in ("zone_id", "city", "timezone")],
            F.min("_first.ts").alias("first_ts"),
            F.max("_last.ts").alias("last_ts"),
            F.sum("_n").alias("n_messages"),
            (F.min("_first") == F.max("_last")).alias("single"),
        )
    )


def with_neighbours(stay_rows: DataFrame) -> DataFrame:
    """Attach the previous stay's ``last_ts`` and the next stay's ``first_ts`` and ``zone_id``."""
    by_user = Window.partitionBy("user_id").orderBy("stay_seq")
    return stay_rows.withColumns(
        {
            "prev_last_ts": F.lag("last_ts").over(by_user),
            "next_first_ts": F.lead("first_ts").over(by_user),
            "next_zone_id": F.lead("zone_id").over(by_user),
        }
    )


def stay_durations(stay_rows: DataFrame, single_start: str = "previous", last_stay_hours: int = 24) -> DataFrame:
    """Add ``days``: UTC calendar days from a stay's start to its end.

    End is the next stay's first message, or the stay's last message plus
    ``last_stay_hours`` for the last stay. With ``single_start="previous"`` a
    one-message stay that has a predecessor starts at the previous stay's last
    message (the rule of the original job); with ``"arrival"`` every stay starts
    at its own first message.
    """
    if single_start not in ("previous", "arrival"):
        raise ValueError("single_start must be 'previous' or 'arrival'")
    linked = with_neighbours(stay_rows)
    end = F.coalesce(F.col("next_first_ts"), F.col("last_ts") + F.expr(f"INTERVAL {int(last_stay_hours)} HOURS"))
    start = F.col("first_ts")
    if single_start == "previous":
        start = F.when(F.col("single") & F.col("prev_last_ts").isNotNull(), F.col("prev_last_ts")).otherwise(start)
    return linked.withColumn("days", F.datediff(F.to_date(end), F.to_date(start)).cast("int")).withColumn(
        "is_last", F.col("next_first_ts").isNull()
    )


def with_previous(rows: DataFrame, payload: list[str], user: str = "user_id") -> DataFrame:
    """Add ``prev`` (a struct of ``payload``) holding each row's predecessor in the user's order.

    Works minute by minute: a lag inside each (user, minute)
    chunk, and for a chunk's first row the last row of the user's previous
    non-empty chunk, found by a window over the bounded per-chunk summaries.
    """
    rows = rows.withColumn("_chunk", minute_index("ts"))
    fields = F.struct(*[F.col(c) for c in payload])
    in_chunk = Window.partitionBy(user, "_chunk").orderBy(*ORDER_COLUMNS)
    rows = rows.withColumn("_prev_in_chunk", F.lag(fields).over(in_chunk))
    chunks = rows.groupBy(user, "_chunk").agg(
        F.max(F.struct(_order_struct().alias("o"), fields.alias("p"))).alias("_last")
    )
    by_user = Window.partitionBy(user).orderBy("_chunk")
    chunks = chunks.select(user, "_chunk", F.lag(F.col("_last.p")).over(by_user).alias("_prev_chunk"))
    return (
        rows.join(chunks, [user, "_chunk"])
        .withColumn("prev", F.coalesce(F.col("_prev_in_chunk"), F.col("_prev_chunk")))
        .drop("_chunk", "_prev_in_chunk", "_prev_chunk")
    )
