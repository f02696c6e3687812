"""Place and time matching jobs: nearest ports, nearest hourly weather, track lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewake.functions.geo import KM_PER_NM, haversine_km
from tidewake.functions.time import utc_date
from tidewake.operators.lineage import cut_lineage
from tidewake.operators.nearby import with_nearest
from tidewake.operators.quality import distinct_pings
from tidewake.operators.rollup import ROLLUP_KEYS, voyage_day_rollup
from tidewake.operators.spatial import nearest, nearest_within
from tidewake.plans.features import latest_voyage_reports
from tidewake.sources.tables import read_table

DAY_KEYS = list(ROLLUP_KEYS)
PORT_COLS = ["port_id", "locode", "port_name"]
WEATHER_COLS = ["valid_time", "lat", "lon", "wind_speed_m_s", "precip_mm_per_h", "wave_height_m"]
#: Weather ranking after distance and time gap: earlier time, then lat, then lon.
WEATHER_ORDER = ["valid_time", "lat", "lon"]
MAX_KM = 20.0
MAX_MINUTES = 60.0


def _ports(spark: SparkSession, tables: str) -> DataFrame:
    p = read_table(spark, tables, "ports")
    return p.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def nearest_port_per_voyage_day(spark: SparkSession, tables: str) -> DataFrame:
    """The single closest port of every voyage-day, no distance limit, ties to lowest port_id."""
    days = voyage_day_rollup(read_table(spark, tables, "ais_positions"))
    m = nearest(days, _ports(spark, tables), DAY_KEYS, PORT_COLS, ["port_id"])
    return m.select(
        *DAY_KEYS,
        F.col("m.port_id").alias("port_port_id"),
        F.col("m.locode").alias("port_locode"),
        F.col("m.port_name").alias("port_port_name"),
        "distance_km",
    )


def port_visits_within_radius(spark: SparkSession, tables: str, max_km: float = MAX_KM) -> DataFrame:
    """Nearest port within ``max_km`` (inclusive) of every voyage-day, or nulls."""
    days = voyage_day_rollup(read_table(spark, tables, "ais_positions"))
    hit = nearest_within(days, _ports(spark, tables), DAY_KEYS, ["port_id"], ["port_id"], max_km, keep_unmatched=True)
    return hit.select(*DAY_KEYS, F.col("m.port_id").alias("port_id"), "distance_km")


def ping_weather_nearest(
    spark: SparkSession, tables: str, max_km: float = MAX_KM, max_minutes: float = MAX_MINUTES
) -> DataFrame:
    """Nearest hourly weather within 20 km and 60 minutes of each distinct position report."""
    pings = distinct_pings(read_table(spark, tables, "ais_positions")).select(
        "ping_id", "lat", "lon", "timestamp"
    )
    weather = read_table(spark, tables, "weather_hourly")
    measured = [c for c in WEATHER_COLS if c not in ("lat", "lon")]
    # Overlapping extracts repeat grid rows.
    points = weather.groupBy("valid_time", "lat", "lon").agg(*(F.max(c).alias(c) for c in measured if c != "valid_time"))
    near = with_nearest(
        pings, points, measured, WEATHER_ORDER, max_km, time=("timestamp", "valid_time", max_minutes)
    )
    return near.select("ping_id", *(F.col(f"near.{c}") for c in [*measured, "distance_km", "gap_minutes"]))


def enrich_voyage_days_spatiotemporal(spark: SparkSession, tables: str) -> DataFrame:
    """Voyage-days with their nearest port and the nearest hourly weather within 20 km / 60 min.

    Each voyage-day's time is the mean time of its position reports.
    """
    days = cut_lineage(voyage_day_rollup(read_table(spark, tables, "ais_positions"), with_mean_time=True))
    port = nearest(days, _ports(spark, tables), DAY_KEYS, ["port_id"], ["port_id"]).select(
        *DAY_KEYS, F.col("m.port_id").alias("port_id"), F.col("distance_km").alias("port_distance_km")
    )
    wx = nearest_within(
        days, read_table(spark, tables, "weather_hourly"), DAY_KEYS, WEATHER_COLS, WEATHER_ORDER,
        MAX_KM, time=("t", "valid_time", MAX_MINUTES), keep_unmatched=True,
    ).select(
        *DAY_KEYS,
        F.col("m.wind_speed_m_s").alias("wind_speed_m_s"),
        F.col("m.precip_mm_per_h").alias("precip_mm_per_h"),
        F.col("m.wave_height_m").alias("wave_height_m"),
        F.col("distance_km").alias("weather_distance_km"),
    )
    return (
        days.select(*DAY_KEYS, "lat", "lon")
        .join(port, DAY_KEYS, "left")
        .join(wx, DAY_KEYS, "left")
        .select(
            *DAY_KEYS, "lat", "lon", "port_id", "port_distance_km",
            "wind_speed_m_s", "precip_mm_per_h", "wave_height_m", "weather_distance_km",
        )
    )


def track_lengths(pings: DataFrame) -> DataFrame:
    """Great-circle length in nautical miles of each voyage's track, and its ping count.

    Pings with a null key, time or position, or the 91 / 181 not-available
    codes, are left out; a repeated ping_id counts once. Consecutive pings are
    ordered by (timestamp, ping_id). To keep a long, dense voyage from landing
    in one task, legs are summed within each UTC day and the day boundaries are
    bridged from a small per-day table of first and last pings.
    """
    p = distinct_pings(pings).where(
        F.col("imo").isNotNull() & F.col("voyage_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & (F.col("lat") != 91) & (F.col("lon") != 181)
    ).withColumn("_d", utc_date(F.col("timestamp")))
    keys = ["imo", "voyage_id"]
    w = Window.partitionBy(*keys, "_d").orderBy("timestamp", "ping_id")
    legs = p.select(
        *keys, "_d",
        haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("leg_km"),
    )
    within = legs.groupBy(*keys, "_d").agg(F.sum("leg_km").alias("km"), F.count(F.lit(1)).alias("n"))
    order = F.struct("timestamp", "ping_id")
    ends = p.groupBy(*keys, "_d").agg(
        F.min_by(F.struct("lat", "lon"), order).alias("first"),
        F.max_by(F.struct("lat", "lon"), order).alias("last"),
    )
    wd = Window.partitionBy(*keys).orderBy("_d")
    bridges = ends.select(
        *keys, "_d",
        haversine_km(
            F.lag("last.lat").over(wd), F.lag("last.lon").over(wd), F.col("first.lat"), F.col("first.lon")
        ).alias("bridge_km"),
    )
    per_day = within.join(bridges, [*keys, "_d"])
    return per_day.groupBy(*keys).agg(
        F.sum("n").alias("pings"),
        ((F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("bridge_km"), F.lit(0.0))) / F.lit(KM_PER_NM)).alias("track_nm"),
    )


def reported_vs_tracked_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Reported distance of each current report against the great-circle length of its track."""
    reports = latest_voyage_reports(spark, tables).select("imo", "voyage_id", "distance_nm")
    tracks = track_lengths(read_table(spark, tables, "ais_positions"))
    j = reports.join(tracks, ["imo", "voyage_id"])
    return j.select(
        "imo", "voyage_id", F.col("pings").cast("long").alias("pings"), "track_nm",
        F.col("distance_nm").alias("reported_nm"),
        F.when(F.col("track_nm") != 0, F.col("distance_nm") / F.col("track_nm")).alias("ratio"),
    )
