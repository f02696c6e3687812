"""Port pairs, unreported voyages and plausibility scores against plain loops over the tables."""

import math
import statistics
from collections import defaultdict

import pytest

from tidewake.operators.comparisons import report_plausibility
from tidewake.plans import tracks as jobs
from tidewake.plans.features import latest_voyage_reports


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


@pytest.fixture(scope="module")
def reports(spark, tiny):
    return latest_voyage_reports(spark, tiny).collect()


@pytest.fixture(scope="module")
def voyages(spark, tiny):
    found = defaultdict(set)
    for p in spark.read.parquet(f"{tiny}/ais_positions.parquet").collect():
        if p["imo"] is not None and p["voyage_id"] is not None:
            real = p["lat"] is not None and p["lon"] is not None and abs(p["lat"]) <= 90 and abs(p["lon"]) <= 180
            found[p["imo"], p["voyage_id"]] |= {(p["timestamp"], p["ping_id"], p["lat"], p["lon"])} if real else set()
    return {k: [p[2:] for p in sorted(v)] for k, v in found.items()}


def test_port_pairs(spark, tiny, reports, voyages):
    ports = [(p["port_id"], (p["lat"], p["lon"])) for p in spark.read.parquet(f"{tiny}/ports.parquet").collect() if p["lat"] is not None and p["lon"] is not None]
    port = lambda place: min(((d, i) for i, at in ports if (d := km(place, at)) <= 20), default=(0, None))[1]
    pairs = defaultdict(list)
    for r in reports:
        if track := voyages.get((r["imo"], r["voyage_id"])):
            pairs[port(track[0]), port(track[-1])].append(r)
    got = {(r["from_port_id"], r["to_port_id"]): r for r in jobs.emissions_by_port_pair(spark, tiny).collect()}
    assert got.keys() == pairs.keys() and len(got) > 5
    for pair, rows in pairs.items():
        known = [r for r in rows if None not in (r["co2_kg"], r["payload_tonnes"], r["distance_nm"])]
        total = lambda c: sum(r[c] for r in rows if r[c] is not None) if any(r[c] is not None for r in rows) else None
        eeoi = sum(r["co2_kg"] for r in known) / (sum(r["payload_tonnes"] * r["distance_nm"] for r in known) + 1e-9) if known else None
        row = got[pair]
        assert row["voyages"] == len(rows)
        for value, expected in ((row["co2_kg"], total("co2_kg")), (row["distance_nm"], total("distance_nm")), (row["eeoi"], eeoi)):
            assert value == expected or value == pytest.approx(expected, rel=1e-9)


def test_unreported_voyages(spark, tiny, reports, voyages):
    reported = {(r["imo"], r["voyage_id"]) for r in spark.read.parquet(f"{tiny}/mrv_reports.parquet").collect()}
    known = [r for r in reports if r["co2_kg"] is not None and (r["distance_nm"] or 0) > 0]
    rate = lambda rows: sum(r["co2_kg"] for r in rows) / sum(r["distance_nm"] for r in rows)
    got = {(r["imo"], r["voyage_id"]): r for r in jobs.estimate_unreported_emissions(spark, tiny).collect()}
    assert got.keys() == voyages.keys() - reported and {r["basis"] for r in got.values()} <= {"vessel", "fleet"}
    for (imo, voyage), row in got.items():
        track, own = voyages[imo, voyage], [r for r in known if r["imo"] == imo]
        assert row["basis"] == ("vessel" if own else "fleet")
        if not track:
            assert row["track_nm"] is None and row["est_co2_kg"] is None
            continue
        miles = sum(km(a, b) for a, b in zip(track, track[1:])) / 1.852
        assert row["track_nm"] == pytest.approx(miles, abs=1e-6)
        assert row["est_co2_kg"] == pytest.approx(miles * rate(own or known), rel=1e-6, abs=1e-6)


def test_plausibility(spark, tiny, reports):
    values = defaultdict(dict)
    for r in reports:
        if (r["co2_kg"] or 0) > 0 and (r["distance_nm"] or 0) > 0:
            values[r["imo"]][r["voyage_id"]] = math.log(r["co2_kg"] / r["distance_nm"])
    usual = {imo: statistics.median(v.values()) for imo, v in values.items() if len(v) > 1}
    gaps = {(imo, voyage): x - usual[imo] for imo in usual for voyage, x in values[imo].items()}
    spread = statistics.median(map(abs, gaps.values()))
    got = {(r["imo"], r["voyage_id"]): r for r in jobs.rate_report_plausibility(spark, tiny).collect()}
    assert got.keys() == gaps.keys() and got
    for key, gap in gaps.items():
        assert got[key]["score"] == pytest.approx(gap / (1.4826 * spread), abs=1e-9)
        assert got[key]["co2_kg"] / got[key]["expected_co2_kg"] == pytest.approx(math.exp(gap))


def test_plausibility_of_equal_and_no_reports(spark):
    schema = "report_id long, imo long, voyage_id string, co2_kg double, distance_nm double"
    rows = [(1, 1, "a", 10.0, 5.0), (2, 1, "b", 20.0, 10.0), (3, 2, "a", 1.0, 1.0), (4, 1, "c", None, 1.0), (5, 1, "d", float("nan"), 1.0), (6, 1, "e", 1.0, 0.0)]
    got = report_plausibility(spark.createDataFrame(rows, schema)).orderBy("report_id").collect()
    assert [(r["report_id"], r["score"]) for r in got] == [(1, None), (2, None)]
    assert report_plausibility(spark.createDataFrame([], schema)).collect() == []
