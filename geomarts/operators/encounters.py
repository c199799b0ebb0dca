"""Who was at the same place at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from geomarts.operators.social import BUCKET_SIZE

_AXES = ("x", "y", "z", "t")


def user_encounters(messages: DataFrame, radius_km: float = 1.0, max_minutes: int = 60, block_size: int = BUCKET_SIZE) -> DataFrame:
    """Pairs of users who each sent a message within ``radius_km`` and ``max_minutes`` of the other's.

    ``messages`` has ``user_id, ts, lat, lon``. Returns ``user_left, user_right, meeting_days,
    first_ts, last_ts``; a meeting happens at the later of its two messages. Every message lies
    in a box of the unit sphere and of time, twice as wide as two messages may be apart. It is
    compared with the messages of each box that its own surroundings touch, mostly four to
    eight. Poles, the date line and midnight are no borders there. A box with more than
    ``block_size`` messages is cut into blocks that are compared two by two in tasks of their
    own. ``messages`` is read several times: pass a checkpoint or a stored table.
    """
    # The chord of the radius bounds every axis; the margin covers rounding.
    reach = {axis: chord_for_km(radius_km, EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-12 for axis in "xyz"} | {"t": max_minutes * 60_000_000}
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    place = dict(zip(_AXES, (*unit_vector("lat", "lon"), micros)))
    box = lambda axis, value: F.floor(value / (2 * reach[axis])).cast("long")
    points = messages.select("user_id", "ts", "lat", "lon").distinct().withColumns({f"_{a}": v for a, v in place.items()})
    points = points.withColumn("_box", F.struct(*(box(a, F.col(f"_{a}")).alias(a) for a in _AXES)))

    dense = points.groupBy("_box").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_size)
    dense = dense.select("_box", F.ceil(F.col("_n") / block_size).cast("int").alias("_blocks"))
    row = F.struct("user_id", "ts", "lat", "lon")

    def blocked(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with their own block of their box, once for each block of the other side."""
        found = rows.join(dense, "_box", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
        return found.select(
            "_row", "_box", F.pmod(F.xxhash64("_row"), F.col("_blocks")).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias(other)
        )

    sides = [F.array_distinct(F.array(box(a, F.col(f"_{a}") - reach[a]), box(a, F.col(f"_{a}") + reach[a]))) for a in _AXES]
    touched = F.transform(sides[0], lambda x: F.struct(x.alias("x")))
    for axis, side in zip(_AXES[1:], sides[1:]):
        known = _AXES[: _AXES.index(axis)]
        touched = F.flatten(F.transform(touched, lambda b: F.transform(side, lambda v: F.struct(*(b[k].alias(k) for k in known), v.alias(axis)))))
    left = blocked(points.select(row.alias("_row"), F.explode(touched).alias("_box")), "_p", "_q").withColumnRenamed("_row", "_a")
    right = blocked(points.select(row.alias("_row"), "_box"), "_q", "_p").withColumnRenamed("_row", "_z")

    apart = F.abs(F.unix_micros(F.col("_a.ts").cast("timestamp")) - F.unix_micros(F.col("_z.ts").cast("timestamp")))
    met = (
        left.join(right, ["_box", "_p", "_q"])
        .where((F.col("_a.user_id") < F.col("_z.user_id")) & (apart <= reach["t"]))
        .where(haversine_km("_a.lat", "_a.lon", "_z.lat", "_z.lon") < radius_km)
        .select(F.col("_a.user_id").alias("user_left"), F.col("_z.user_id").alias("user_right"), F.greatest("_a.ts", "_z.ts").alias("_ts"))
    )
    by_day = met.groupBy("user_left", "user_right", F.to_date("_ts").alias("_day")).agg(F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"))
    return by_day.groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias("meeting_days"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
