"""Zone activity counters by week and month.

Period totals are aggregations with map-side combine. The running counters
(one row per event) use a two-level prefix sum so that no window spans a whole
zone-week: events are first summed per (zone, time), the sums are accumulated
inside each (zone, minute), and per-minute totals (at most 10,080 per zone-week
and 44,640 per zone-month, whatever the data volume) supply the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import minute_index, month_start, week_start
from geomarts.session import checkpointed

COUNTERS = ("message", "reaction", "subscription", "user")


def _type_flags() -> dict[str, Column]:
    return {
        "message": F.count_if(F.col("event_type") == "message"),
        "reaction": F.count_if(F.col("event_type") == "reaction"),
        "subscription": F.count_if(F.col("event_type") == "subscription"),
    }


def iso_year(day) -> Column:
    """ISO week-numbering year of a date (the year of its week's Thursday)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.year(F.date_add(F.date_trunc("week", day).cast("date"), 3))


def period_counts(counted: DataFrame, regs: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Counts of messages, reactions, subscriptions and registrations per zone and period.

    ``keys`` maps output column names to expressions over a ``ts`` column, e.g.
    ``{"week_start": week_start("ts")}``. Registrations are counted in the zone
    and period of the registering message.
    """
    events = counted.groupBy("zone_id", *[v.alias(k) for k, v in keys.items()]).agg(
        *[c.alias(f"{n}s") for n, c in _type_flags().items()]
    )
    reg = regs.withColumnRenamed("registered_ts", "ts").groupBy(
        "zone_id", *[v.alias(k) for k, v in keys.items()]
    ).agg(F.count(F.lit(1)).alias("registrations"))
    return events.join(reg, ["zone_id", *keys], "left").withColumn(
        "registrations", F.coalesce(F.col("registrations"), F.lit(0)).cast("long")
    )


def zone_period_totals(counted: DataFrame, regs: DataFrame) -> DataFrame:
    """One row per (zone, month_start, week_start) with weekly and monthly totals.

    A week that straddles two months has two rows and both carry the whole
    week's totals.
    """
    base = period_counts(counted, regs, {"month_start": month_start("ts"), "week_start": week_start("ts")})
    by_week = Window.partitionBy("zone_id", "week_start")
    by_month = Window.partitionBy("zone_id", "month_start")
    src = {"message": "messages", "reaction": "reactions", "subscription": "subscriptions", "user": "registrations"}
    cols = {}
    for name, column in src.items():
        cols[f"week_{name}"] = F.sum(column).over(by_week).cast("long")
        cols[f"month_{name}"] = F.sum(column).over(by_month).cast("long")
    return base.withColumns(cols).select(
        "zone_id",
        "month_start",
        "week_start",
        F.month("month_start").alias("month"),
        F.weekofyear("week_start").alias("week"),
        *[f"week_{n}" for n in COUNTERS],
        *[f"month_{n}" for n in COUNTERS],
    )


def running_zone_counters(counted: DataFrame, regs: DataFrame) -> DataFrame:
    """One row per counted event with running weekly and monthly counters of its zone.

    A counter holds the events of the same zone and period at or before the
    event's time; events with equal times share values. Events and
    registrations are first summed per (zone, time); running sums inside each
    (zone, minute) plus offsets from the per-minute totals give the counters, and the
    event rows are re-expanded from the per-time counts, so the events are not
    joined back onto the result. The counts are checkpointed: they are read twice.
    """
    per_time = checkpointed(
        counted.select(
            "zone_id",
            "ts",
            (F.col("event_type") == "message").cast("long").alias("message"),
            (F.col("event_type") == "reaction").cast("long").alias("reaction"),
            (F.col("event_type") == "subscription").cast("long").alias("subscription"),
            F.lit(0).cast("long").alias("user"),
        )
        .unionByName(
            regs.select(
                "zone_id",
                F.col("registered_ts").alias("ts"),
                *[F.lit(0).cast("long").alias(n) for n in ("message", "reaction", "subscription")],
                F.lit(1).cast("long").alias("user"),
            )
        )
        .groupBy("zone_id", "ts")
        .agg(*[F.sum(n).alias(n) for n in COUNTERS])
        .withColumns({"_minute": minute_index("ts"), "week_start": week_start("ts"), "month_start": month_start("ts")})
    )
    in_minute = Window.partitionBy("zone_id", "_minute").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_time.withColumns({f"_in_{n}": F.sum(n).over(in_minute) for n in COUNTERS})

    per_minute = per_time.groupBy("zone_id", "_minute", "week_start", "month_start").agg(*[F.sum(n).alias(n) for n in COUNTERS])
    before = Window.unboundedPreceding, -1
    wk = Window.partitionBy("zone_id", "week_start").orderBy("_minute").rowsBetween(*before)
    mo = Window.partitionBy("zone_id", "month_start").orderBy("_minute").rowsBetween(*before)
    offsets = per_minute.select(
        "zone_id",
        "_minute",
        *[F.coalesce(F.sum(n).over(wk), F.lit(0)).alias(f"_wk_{n}") for n in COUNTERS],
        *[F.coalesce(F.sum(n).over(mo), F.lit(0)).alias(f"_mo_{n}") for n in COUNTERS],
    )
    types = F.concat(
        F.array_repeat(F.lit("message"), F.col("message").cast("int")),
        F.array_repeat(F.lit("reaction"), F.col("reaction").cast("int")),
        F.array_repeat(F.lit("subscription"), F.col("subscription").cast("int")),
    )
    return running.join(offsets, ["zone_id", "_minute"]).select(
        "zone_id",
        "ts",
        F.explode(types).alias("event_type"),
        "week_start",
        "month_start",
        F.weekofyear("week_start").alias("week"),
        F.month("month_start").alias("month"),
        *[(F.col(f"_wk_{n}") + F.col(f"_in_{n}")).cast("long").alias(f"week_{n}") for n in COUNTERS],
        *[(F.col(f"_mo_{n}") + F.col(f"_in_{n}")).cast("long").alias(f"month_{n}") for n in COUNTERS],
    )
