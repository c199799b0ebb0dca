"""Nearest-zone assignment and zone-to-zone distances, for any number of zones.

The unit sphere is cut into small cubes. A table lists, for every cube, the few zones that
can be the nearest one to some point in it. Points look up their cube and take the closest of
its zones. The table does not depend on the points and is stored once for each set of
zones, so Spark knows its size and chooses the join: the delivered city table is broadcast
and the log stays where it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_as_written, haversine_km, unit_vector
from geomarts.session import work_path

# Sides of the cubes, on a sphere of radius 1. Every step cuts a cube into 4 x 4 x 4; the last side is about 200 km.
CUBE_SIDES = (0.5, 0.125, 0.03125)
# Allowance for rounding when zones are ruled out.
TOLERANCE = 1e-9
# Zones per block when all pairs of zones are formed.
PAIR_BLOCK = 1000

_STORED_CUBES: dict[tuple, str] = {}


def _vector(lat: str, lon: str, as_written: bool) -> tuple[Column, Column, Column]:
    """Position on the unit sphere; the legacy job takes degrees for radians."""
    return unit_vector(F.degrees(lat), F.degrees(lon)) if as_written else unit_vector(lat, lon)


def _cube_key(x: Column, y: Column, z: Column) -> Column:
    """One number for the cube of the smallest side that holds a position."""
    i, j, k = (F.floor(v / CUBE_SIDES[-1]).cast("long") + 64 for v in (x, y, z))
    return (i * 128 + j) * 128 + k


def _possible_zones(zones: DataFrame, as_written: bool) -> DataFrame:
    """``cube, candidates``: the zones that are nearest to some point of each cube.

    With ``c`` and ``r`` the centre and half diagonal of a cube and ``b`` the zone nearest to
    ``c``, zone ``a`` is never nearer than ``b`` when ``c(a - b) + r|a - b| < 0``.
    """
    x, y, z = _vector("lat", "lon", as_written)
    rows = zones.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        F.struct("zone_id", "city", "timezone", "lat", "lon").alias("zone"), x.alias("x"), y.alias("y"), z.alias("z")
    )
    rows = rows.withColumns({"cx": F.lit(0.0), "cy": F.lit(0.0), "cz": F.lit(0.0)})
    before = 2.5  # the first cubes reach past 1, so that a coordinate of exactly 1 has a cube
    for side in CUBE_SIDES:
        steps = round(before / side)
        for axis in ("cx", "cy", "cz"):
            offsets = F.array(*[F.lit((n + 0.5) * side - before / 2) for n in range(steps)])
            rows = rows.withColumn("_offset", F.explode(offsets)).withColumn(axis, F.col(axis) + F.col("_offset")).drop("_offset")
        before, radius = side, side * math.sqrt(3) / 2
        on_sphere = F.abs(F.sqrt(F.expr("cx * cx + cy * cy + cz * cz")) - 1) <= radius + TOLERANCE
        nearest = F.max(F.struct(F.expr("cx * x + cy * y + cz * z").alias("near"), "x", "y", "z")).over(Window.partitionBy("cx", "cy", "cz"))
        apart = [F.col(v) - F.col(f"_best.{v}") for v in ("x", "y", "z")]
        reach = F.sqrt(apart[0] * apart[0] + apart[1] * apart[1] + apart[2] * apart[2]) * radius
        gain = F.col("cx") * apart[0] + F.col("cy") * apart[1] + F.col("cz") * apart[2]
        rows = rows.where(on_sphere).withColumn("_best", nearest).where(gain + reach >= -TOLERANCE).drop("_best")
    return rows.groupBy(_cube_key(F.col("cx"), F.col("cy"), F.col("cz")).alias("cube")).agg(F.collect_list("zone").alias("candidates"))


def zone_cubes(zones: DataFrame, as_written: bool = False) -> DataFrame:
    """The table of possible zones, stored once in a session for each content of the zone table."""
    spark = zones.sparkSession
    rows = F.xxhash64("zone_id", "city", "timezone", "lat", "lon").cast("decimal(38,0)")
    content = zones.agg(F.count(F.lit(1)), F.sum(rows)).first()
    key = (spark.sparkContext.applicationId, as_written, *content)
    if key not in _STORED_CUBES:
        path = work_path(spark, "zone-cubes")
        _possible_zones(zones, as_written).coalesce(1).write.parquet(path)
        _STORED_CUBES[key] = path
    schema = "cube long, candidates array<struct<zone_id: int, city: string, timezone: string, lat: double, lon: double>>"
    return spark.read.schema(schema).parquet(_STORED_CUBES[key])


def _assign(points: DataFrame, zones: DataFrame, lat: str, lon: str, as_written: bool) -> DataFrame:
    kept = [c for c in points.columns if c not in ("zone_id", "city", "timezone", "distance_km")]
    distance = haversine_as_written if as_written else haversine_km
    nearest = F.array_min(
        F.transform(
            "candidates",
            lambda z: F.struct(distance(lat, lon, z["lat"], z["lon"]).alias("distance_km"), *[z[c].alias(c) for c in ("zone_id", "city", "timezone")]),
        )
    )
    return (
        points.select(*kept, _cube_key(*_vector(lat, lon, as_written)).alias("cube"))
        .join(zone_cubes(zones, as_written), "cube", "left")
        .select(*kept, nearest.alias("_nearest"))
        .select(*kept, *[f"_nearest.{c}" for c in ("zone_id", "city", "timezone", "distance_km")])
    )


def assign_zone(points: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``zone_id, city, timezone, distance_km`` of the nearest zone to every row.

    Ties in distance go to the smaller zone id. Rows without coordinates keep
    null zone columns. The row count is unchanged.
    """
    return _assign(points, zones, lat, lon, as_written=False)


def assign_zone_as_written(points: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Zone assignment of the legacy job, which takes degrees as radians.

    Used to compare new marts with ones built by the old job. Its formula is the same distance
    between other points of the sphere. NaN distances rank after every number; ties go to
    the smaller zone id.
    """
    return _assign(points, zones, lat, lon, as_written=True)


def zone_distance_matrix(zones: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Great-circle distance between every ordered pair of zone centres, self pairs included.

    Zones are hashed into blocks of about ``block`` zones, and every pair of blocks is one
    group of the join, so the work spreads however many zones there are.
    """
    blocks = max(1, math.ceil(zones.count() / block))
    own = F.pmod(F.xxhash64("zone_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = zones.select(F.col("zone_id").alias("from_zone_id"), F.col("lat").alias("_lat1"), F.col("lon").alias("_lon1"), own.alias("_p"), every.alias("_q"))
    right = zones.select(F.col("zone_id").alias("to_zone_id"), F.col("lat").alias("_lat2"), F.col("lon").alias("_lon2"), every.alias("_p"), own.alias("_q"))
    return left.join(right, ["_p", "_q"]).select("from_zone_id", "to_zone_id", haversine_km("_lat1", "_lon1", "_lat2", "_lon2").alias("distance_km"))
