"""Jobs without SQL against independent pandas computations over the smallest tables."""

import json
import os

import numpy as np
import pandas as pd
import pytest
from tidewake.functions.geo import EARTH_RADIUS_KM
from tidewake.plans import spatial


def _hav(a1, o1, a2, o2):
    a1, o1, a2, o2 = map(np.radians, (a1, o1, a2, o2))
    h = np.sin((a2 - a1) / 2) ** 2 + np.cos(a1) * np.cos(a2) * np.sin((o2 - o1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


@pytest.fixture(scope="module")
def events(tiny):
    return pd.read_parquet(os.path.join(tiny, "ingest_events.parquet"))


def _first(events):
    return events.sort_values("received_at", kind="stable").drop_duplicates("request_id")


def test_track_lengths(spark, tiny):
    ais = pd.read_parquet(os.path.join(tiny, "ais_positions.parquet")).drop_duplicates("ping_id")
    p = ais.dropna(subset=["imo", "voyage_id", "timestamp", "lat", "lon"])
    p = p[(p.lat != 91) & (p.lon != 181)].sort_values(["imo", "voyage_id", "timestamp", "ping_id"])
    expect = {}
    for key, g in p.groupby(["imo", "voyage_id"]):
        la, lo = g.lat.values, g.lon.values
        expect[key] = (len(g), _hav(la[:-1], lo[:-1], la[1:], lo[1:]).sum() / 1.852)
    got = spatial.reported_vs_tracked_distance(spark, tiny).collect()
    assert got
    for r in got:
        n, nm = expect[(r["imo"], r["voyage_id"])]
        assert r["pings"] == n and abs(r["track_nm"] - nm) <= 1e-9 * max(1.0, nm)
