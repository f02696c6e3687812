import datetime as dt

import numpy as np

from tidewake.functions.geo import EARTH_RADIUS_KM, haversine_km


def _hav(a1, o1, a2, o2):
    a1, o1, a2, o2 = map(np.radians, (a1, o1, a2, o2))
    h = np.sin((a2 - a1) / 2) ** 2 + np.cos(a1) * np.cos(a2) * np.sin((o2 - o1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def test_haversine_antimeridian_and_null(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5), (None, 1.0, 2.0, 3.0)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.195) < 1e-3 and got[1] is None


def _points(rng, n):
    lat = np.concatenate([rng.uniform(-90, 90, n - 4), [89.99, -89.99, 0.0, 91.0]])
    lon = np.concatenate([rng.uniform(-180, 180, n - 4), [10.0, -170.0, 179.99, 181.0]])
    return lat, lon
