"""Equi-joins of reports, voyage-days and gridded weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOYAGE_KEYS = ("imo", "voyage_id")
WEATHER_MEASURES = ("wind_speed_m_s", "precip_mm_per_h", "wave_height_m")


def join_voyage_days(reports: DataFrame, days: DataFrame, prefix: str = "mrv_") -> DataFrame:
    """Left join reports to voyage-days on (imo, voyage_id).

    A report repeats once per voyage-day; a report without a track appears once
    with null day columns; null keys never match. Report columns that clash with
    day columns are prefixed so neither side is lost.
    """
    day_cols = [c for c in days.columns if c not in VOYAGE_KEYS]
    renamed = reports.select(
        [F.col(c).alias(prefix + c) if c in day_cols else F.col(c) for c in reports.columns]
    )
    return renamed.join(days, list(VOYAGE_KEYS), "left")


def join_weather_exact(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join daily weather where date, lat and lon equal the row's vdate, lat, lon exactly.

    Repeated weather rows repeat the row; unmatched rows keep null weather. The
    weather date is kept as ``date``; its coordinates are dropped.
    """
    w = weather.select(
        F.col("date"),
        F.col("lat").alias("_w_lat"),
        F.col("lon").alias("_w_lon"),
        *[F.col(m) for m in weather.columns if m not in ("date", "lat", "lon")],
    )
    cond = (
        (df["vdate"] == w["date"]) & (df["lat"] == w["_w_lat"]) & (df["lon"] == w["_w_lon"])
    )
    return df.join(w, cond, "left").drop("_w_lat", "_w_lon")
