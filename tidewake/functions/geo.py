"""Great-circle geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in km used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0088
#: Kilometres per nautical mile.
KM_PER_NM = 1.852


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; null when any coordinate is null.

    ``h`` is clamped to 1 with ``when`` rather than ``least``, because
    ``least(1, NULL)`` would turn a missing coordinate into a distance.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; the chord between two points equals 2 sin(d / 2R)."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance ``km``."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def to_radians(df, lat_col: str = "lat", lon_col: str = "lon"):
    """Add ``<lat_col>_rad`` and ``<lon_col>_rad`` columns in radians."""
    return df.withColumn(f"{lat_col}_rad", F.radians(lat_col)).withColumn(f"{lon_col}_rad", F.radians(lon_col))
