"""Weather that matches: every expected value below is worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewake.operators.lookup import spread_over
from tidewake.plans.features import build_features
from tidewake.sources import sinks

NOON = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def features(spark):
    """Two invented voyages whose median position is the grid point 55.0, 4.0; only one day has weather."""
    reports = spark.createDataFrame(
        [(i, 9000000 + i, f"V{i}", 2024, "5000", "100", "50", " hfo", ship, "x", NOON, None) for i, ship in ((1, "Oil tanker"), (2, ""))],
        "report_id BIGINT, imo BIGINT, voyage_id STRING, report_year INT, co2_kg STRING, payload_tonnes STRING, distance_nm STRING,"
        " fuel_type STRING, ship_type STRING, verifier STRING, submitted_at TIMESTAMP, remarks STRING",
    )
    pings = spark.createDataFrame(
        [
            (10 * i + k, 9000000 + i, f"V{i}", NOON + dt.timedelta(days=i - 1), NOON, 55.0 + step, 4.0 - step, 10.0 + 2 * step, "satellite")
            for i in (1, 2) for k, step in enumerate((-0.5, 0.0, 0.5))
        ],
        "ping_id BIGINT, imo BIGINT, voyage_id STRING, timestamp TIMESTAMP, received_at TIMESTAMP, lat DOUBLE, lon DOUBLE,"
        " speed_over_ground DOUBLE, source STRING",
    )
    weather = spark.createDataFrame(
        [(NOON.date(), 55.0, 4.0, 10.0, 0.5, 2.0), (NOON.date(), 55.25, 4.0, 99.0, 9.0, 9.0)],
        "date DATE, lat DOUBLE, lon DOUBLE, wind_speed_m_s DOUBLE, precip_mm_per_h DOUBLE, wave_height_m DOUBLE",
    )
    return build_features(reports, pings, weather).features


def test_partitioned_features_come_back_whole(spark, features, scratch):
    path = sinks.write_partitioned(features.withColumn("ship_type", F.when(F.col("imo") == 9000001, None).otherwise(F.col("ship_type"))), f"{scratch}/f")
    back = sinks.read_partitioned(spark, path, features.schema)
    assert back.columns == features.columns and back.schema.simpleString() == features.schema.simpleString()
    assert [r["ship_type"] for r in back.orderBy("imo").collect()] == [None, ""]
    assert back.drop("ship_type").exceptAll(features.drop("ship_type")).isEmpty()
    assert back.where("report_year = 2023").isEmpty()


def test_pairing_is_the_same_beyond_the_literal_limit(spark):
    left = spark.range(5)
    right = spark.range(7).select(F.col("id").alias("s"), F.lit("x").alias("t"))
    pairs = {(r["id"], r["p"]["s"]) for r in spread_over(left, right, "p", max_rows=2).collect()}
    assert pairs == {(i, j) for i in range(5) for j in range(7)}
