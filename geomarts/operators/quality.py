"""Data-quality rules over the raw event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import minute_index, parse_utc_text
from geomarts.operators.normalize import event_actor, event_time, valid_location
from geomarts.schemas import EVENT_TYPES

# Rules in report order; the first five, in this order, decide the quarantine reason.
RULES = [
    "unknown_type",
    "missing_actor",
    "missing_time",
    "bad_time_text",
    "missing_location",
    "out_of_range_location",
    "null_island",
    "repeated_row",
    "subscription_without_channel",
    "self_message",
]
QUARANTINE_RULES = ["unknown_type", "missing_actor", "missing_time", "missing_location", "out_of_range_location"]


def rule_checks() -> dict[str, Column]:
    """Row-level rule predicates (all but ``repeated_row``, which needs the whole log)."""
    t = F.col("event_type")
    known = t.isin(*EVENT_TYPES)
    lat, lon = F.col("lat"), F.col("lon")
    message_ts = F.col("event.message_ts")
    return {
        "unknown_type": ~F.coalesce(known, F.lit(False)),
        "missing_actor": F.coalesce(known, F.lit(False)) & event_actor().isNull(),
        "missing_time": event_time().isNull(),
        "bad_time_text": message_ts.isNotNull() & parse_utc_text(message_ts).isNull(),
        "missing_location": lat.isNull() | lon.isNull(),
        "out_of_range_location": lat.isNotNull() & lon.isNotNull() & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)),
        "null_island": F.coalesce((lat == 0.0) & (lon == 0.0), F.lit(False)),
        "subscription_without_channel": F.coalesce(t == "subscription", F.lit(False)) & F.col("event.subscription_channel").isNull(),
        "self_message": F.coalesce(
            (t == "message") & (F.col("event.message_to") == F.col("event.message_from")), F.lit(False)
        ),
    }


def validation_report(raw: DataFrame) -> DataFrame:
    """Rows breaking each rule and their share of all rows; every rule always reported.

    Identical rows break the same rules, so the log is first grouped into
    distinct rows with their multiplicity; one aggregation over that then gives
    every rule count, the copies beyond the first, and the total.
    """
    checks = rule_checks()
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_all"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"),
        *[F.coalesce(F.sum(F.when(c, F.col("_n"))), F.lit(0)).alias(n) for n, c in checks.items()],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("failing_rows")) for n in RULES])
    )
    return totals.select(stacked.alias("_r"), "_all").select(
        "_r.rule",
        "_r.failing_rows",
        F.when(F.col("_all") > 0, F.col("_r.failing_rows") / F.col("_all")).otherwise(F.lit(0.0)).alias("share"),
    )


def quarantine_reason() -> Column:
    """The first quarantine rule a raw row breaks, or null for a usable row."""
    checks = rule_checks()
    expr = None
    for name in QUARANTINE_RULES:
        expr = F.when(checks[name], F.lit(name)) if expr is None else expr.when(checks[name], F.lit(name))
    return expr


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", quarantine_reason())


def deduplicate(raw: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (nulls equal)."""
    return raw.distinct()


def with_surrogate_ids(raw: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``event_id`` (partition id in the upper bits, row position below)."""
    return raw.withColumn("event_id", F.monotonically_increasing_id())


def latest_positions(asked: DataFrame, good: DataFrame) -> DataFrame:
    """``asked`` with ``found``: where its user was last seen in ``good`` at or before its time.

    Both have ``user_id`` and ``ts``, never null in ``good``; ``good`` also has ``lat, lon``. Of equal times the
    larger latitude counts, then the larger longitude. Times are searched within their minute
    first, then among the last positions of earlier minutes, so a user with very many rows is
    spread over many tasks.
    """
    spot = F.struct("ts", "lat", "lon")
    row = F.struct(*asked.columns)
    both = good.select("user_id", "ts", spot.alias("_spot"), F.lit(None).cast(asked.select(row).schema[0].dataType).alias("_row")).unionByName(
        asked.select("user_id", "ts", F.lit(None).cast(good.select(spot).schema[0].dataType).alias("_spot"), row.alias("_row"))
    )
    both = both.withColumn("_minute", minute_index("ts"))
    within = Window.partitionBy("user_id", "_minute").orderBy("ts", F.col("_row").isNotNull()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = both.withColumn("_here", F.max("_spot").over(within)).where("_row IS NOT NULL").select("user_id", "_minute", "_row", "_here")
    minutes = both.groupBy("user_id", "_minute").agg(F.max("_spot").alias("_last"), F.count("_row").alias("_asked"))
    before = Window.partitionBy("user_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = minutes.withColumn("_earlier", F.max("_last").over(before)).where("_asked > 0").select("user_id", "_minute", "_earlier")
    return here.join(earlier, ["user_id", "_minute"], "left").select("_row.*", F.coalesce("_here", "_earlier").alias("found"))


def repair_quarantined(quarantined: DataFrame, usable: DataFrame) -> DataFrame:
    """Quarantined raw rows with what the log itself can put right, and ``still_broken``: the first rule they still break.

    A row of unknown type gets the type whose actor alone is filled in. Swapped coordinates are
    swapped back. A position that is still missing or impossible is taken from the user's latest
    row in ``usable`` (raw rows that break no rule) at or before this one, exact (0, 0) left out.
    """
    actors = {"message": "event.message_from", "reaction": "event.reaction_from", "subscription": "event.user"}
    only = None
    for kind, own in actors.items():
        alone = F.col(own).isNotNull()
        for other in actors.values():
            alone = alone & F.col(other).isNull() if other != own else alone
        only = F.when(alone, F.lit(kind)) if only is None else only.when(alone, F.lit(kind))
    typed = quarantined.withColumn("event_type", F.when(rule_checks()["unknown_type"], F.coalesce(only, "event_type")).otherwise(F.col("event_type")))
    lat, lon = F.col("lat"), F.col("lon")
    swapped = F.coalesce(rule_checks()["out_of_range_location"] & lon.between(-90.0, 90.0) & lat.between(-180.0, 180.0), F.lit(False))
    turned = typed.withColumns({"lat": F.when(swapped, lon).otherwise(lat), "lon": F.when(swapped, lat).otherwise(lon)})
    placed = turned.withColumns({"user_id": event_actor(), "ts": event_time()})
    ask = ~F.coalesce(valid_location(), F.lit(False)) & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    good = usable.select(event_actor().alias("user_id"), event_time().alias("ts"), "lat", "lon").where("NOT (lat = 0 AND lon = 0)")
    found = latest_positions(placed.where(ask), good)
    moved = found.withColumns({c: F.when(F.col("found").isNotNull(), F.col(f"found.{c}")).otherwise(F.col(c)) for c in ("lat", "lon")}).drop("found")
    return placed.where(~ask).unionByName(moved).select(*quarantined.columns, quarantine_reason().alias("still_broken"))
