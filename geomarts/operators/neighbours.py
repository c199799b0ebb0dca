"""The nearest members of a user's own channels, at any distance.

No radius fits everyone: in a village the tenth-nearest person may live in a city far away,
together with a million others. So the search goes down a tree of cubes on the unit sphere, in
which each channel counts its members. At every level a user keeps only the cubes that can still
hold one of the nearest members: a few, however many people live in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import chord_for_km, haversine_km, unit_vector
from geomarts.session import checkpointed

# Levels of the tree; a cube has 4 x 4 x 4 parts, and the smallest are 12 metres wide.
LEVELS = 10
AXES = ("x", "y", "z")
# Relative rounding error allowed for when straight-line distances are compared.
SLACK = 1e-9


def _cube(level: int):
    """Number of the cube of the given level that holds the point ``x, y, z``."""
    part = lambda axis: F.least(F.floor((F.col(axis) + 1) / 2 * 4**LEVELS), F.lit(4**LEVELS - 1)).cast("long")
    x, y, z = (F.shiftright(part(axis), 2 * (LEVELS - level)) for axis in AXES)
    return F.shiftleft(x, 40).bitwiseOR(F.shiftleft(y, 20)).bitwiseOR(z)


def channel_cubes(points: DataFrame) -> DataFrame:
    """Members of each channel in each cube of each level, with the box ``low`` to ``high`` that holds them."""
    levels = [F.struct(F.lit(n).alias("level"), _cube(n - 1).alias("parent"), _cube(n).alias("cube")) for n in range(1, LEVELS + 1)]
    box = lambda side: F.struct(*(side(axis).alias(axis) for axis in AXES))
    return (
        points.select("channel_id", *AXES, F.explode(F.array(*levels)).alias("_at"))
        .groupBy("channel_id", "_at.level", "_at.parent", "_at.cube")
        .agg(F.count(F.lit(1)).alias("members"), box(F.min).alias("low"), box(F.max).alias("high"))
    )


def member_points(positions: DataFrame, members: DataFrame) -> DataFrame:
    """Channel members with their position on the unit sphere and their ``turn``, by id, among those at the same spot."""
    placed = positions.select("user_id", "lat", "lon", *(v.alias(axis) for v, axis in zip(unit_vector("lat", "lon"), AXES)))
    same_spot = Window.partitionBy("channel_id", "lat", "lon").orderBy("user_id")
    return members.select("channel_id", "user_id").distinct().join(placed, "user_id").withColumn("turn", F.row_number().over(same_spot))


def nearest_members(seekers: DataFrame, points: DataFrame, cubes: DataFrame, from_km: float = 1.0) -> DataFrame:
    """For each seeker and channel at least the ``wanted`` nearest members ``from_km`` or more away, if there are as many.

    ``seekers`` holds ``user_id, wanted``, ``points`` comes from ``member_points`` and ``cubes`` from
    ``channel_cubes``. Returns ``user_id, suggested_id, distance_km`` without repeats; some members
    further away may be among them.
    """
    inner = chord_for_km(from_km)
    own = points.select("channel_id", "user_id", "lat", "lon", *AXES).join(seekers, "user_id")
    reached = own.withColumn("cube", F.lit(0).cast("long"))
    below = lambda axis: F.col(f"low.{axis}") - F.col(axis)
    above = lambda axis: F.col(axis) - F.col(f"high.{axis}")
    length = lambda parts: F.sqrt(sum((p * p for p in parts), F.lit(0.0)))
    search = Window.partitionBy("user_id", "channel_id")
    for level in range(1, LEVELS + 1):
        parts = cubes.where(F.col("level") == level).select("channel_id", F.col("parent").alias("_parent"), F.col("cube").alias("_cube"), "members", "low", "high")
        reached = (
            reached.withColumnRenamed("cube", "_parent")
            .join(parts, ["channel_id", "_parent"])
            .withColumn("_nearest", length(F.greatest(below(a), above(a), F.lit(0.0)) for a in AXES))
            .withColumn("_furthest", length(F.greatest(F.abs(below(a)), F.abs(above(a))) for a in AXES))
            .where(F.col("_furthest") >= inner * (1 - SLACK))
            # Only cubes wholly outside the inner circle surely hold members to suggest.
            .withColumn("_sure", F.sum(F.when(F.col("_nearest") >= inner * (1 + SLACK), F.col("members")).otherwise(0)).over(search.orderBy("_furthest")))
            .withColumn("_enough", F.min(F.when(F.col("_sure") >= F.col("wanted"), F.col("_furthest"))).over(search))
            .where(F.col("_enough").isNull() | (F.col("_nearest") <= F.col("_enough") * (1 + SLACK)))
            .select("user_id", "channel_id", "lat", "lon", *AXES, "wanted", F.col("_cube").alias("cube"))
        )
    there = points.select("channel_id", _cube(LEVELS).alias("cube"), F.col("user_id").alias("suggested_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "turn")
    found = reached.join(there, ["channel_id", "cube"]).where("turn <= wanted AND user_id <> suggested_id")
    apart = found.select("user_id", "suggested_id", haversine_km("lat", "lon", "_lat", "_lon").alias("distance_km"))
    return apart.where(F.col("distance_km") >= from_km).dropDuplicates(["user_id", "suggested_id"])


def fill_suggestions(pairs: DataFrame, positions: DataFrame, members: DataFrame, contacts: DataFrame, top: int = 10, from_km: float = 1.0) -> DataFrame:
    """Fill lists of fewer than ``top`` suggestions: ``user_id, rank, suggested_id, distance_km``.

    ``pairs`` (``user_left, user_right``) are the suggestions that exist. The nearest others who
    share a channel with the user and are not among the user's ``contacts`` follow, ties by the
    smaller id. All of a user's contacts may live nearer than the people to suggest, so the search
    asks for as many members more.
    """
    each = lambda edges, name: (
        edges.select(F.explode(F.array("user_left", "user_right")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
    )
    listed = positions.select("user_id").join(each(pairs, "listed"), "user_id", "left").fillna(0, ["listed"]).where(F.col("listed") < top)
    known = listed.join(each(contacts, "known"), "user_id", "left").fillna(0, ["known"])
    points = checkpointed(member_points(positions, members))
    seekers = known.select("user_id", (top - F.col("listed") + F.col("known")).alias("wanted"))
    found = nearest_members(seekers, points, checkpointed(channel_cubes(points)), from_km)
    ends = {"user_left": F.least("user_id", "suggested_id"), "user_right": F.greatest("user_id", "suggested_id")}
    new = found.withColumns(ends).join(contacts.select("user_left", "user_right"), ["user_left", "user_right"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("distance_km", "suggested_id")
    ranked = new.withColumn("_next", F.row_number().over(order)).where(F.col("_next") <= top).join(listed, "user_id")
    return ranked.select("user_id", (F.col("listed") + F.col("_next")).cast("int").alias("rank"), "suggested_id", "distance_km").where(F.col("rank") <= top)
