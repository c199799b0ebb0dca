"""Great-circle geometry as native Spark column expressions (no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by every distance in the marts.
EARTH_RADIUS_KM = 6371.0


def _col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    Null when any coordinate is null. The radicand is clamped to 1 so rounding
    at antipodal points cannot produce NaN; the clamp propagates nulls.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def closer_than(a: str, z: str, km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Whether two structs with ``lat, lon`` are less than ``km`` apart.

    Most pairs further apart already differ too much in latitude, which is quick to see.
    """
    latitudes = F.abs(F.col(f"{a}.lat") - F.col(f"{z}.lat")) <= math.degrees(km / radius_km) * (1 + 1e-6)
    return latitudes & (haversine_km(f"{a}.lat", f"{a}.lon", f"{z}.lat", f"{z}.lon", radius_km) < km)


def haversine_as_written(lat, lon, zlat, zlon, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """The legacy distance that feeds degrees straight into the trigonometry.

    Kept only to compare new marts with ones built by the old job. A radicand
    above 1 yields NaN, which Spark orders after every number.
    """
    lat, lon, zlat, zlon = _col(lat), _col(lon), _col(zlat), _col(zlon)
    a = F.pow(F.sin((zlat - lat) / 2), 2) + F.cos(zlat) * F.cos(lat) * F.pow(F.sin((zlon - lon) / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere for an arc of ``km``."""
    theta = min(km / radius_km, math.pi)
    return 2.0 * math.sin(theta / 2.0)
