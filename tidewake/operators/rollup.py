"""Voyage-day rollup of AIS position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewake.functions.measures import nan_to_null
from tidewake.functions.time import parse_date_time_text, utc_date
from tidewake.operators.lineage import cut_lineage
from tidewake.operators.quantiles import grouped_exact_quantiles

ROLLUP_KEYS = ("imo", "voyage_id", "vdate")
#: Reports of one voyage-day up to which a single task takes its medians.
ONE_TASK = 1_000_000


def with_ping_timestamp(pings: DataFrame) -> DataFrame:
    """Give a position feed a ``timestamp`` column.

    The choice is made per table: a feed with a ``timestamp`` column keeps it;
    a feed without one gets it parsed from ``date`` ('yyyy-MM-dd') and ``time``
    ('HH:mm:ss[.ffffff]') text as UTC, NULL where the text does not parse.
    """
    if "timestamp" in pings.columns:
        return pings
    if not {"date", "time"} <= set(pings.columns):
        raise ValueError("position feed needs a timestamp column or date and time columns")
    return pings.withColumn("timestamp", parse_date_time_text(F.col("date"), F.col("time")))


def voyage_day_rollup(pings: DataFrame, with_mean_time: bool = False, one_task: int = ONE_TASK) -> DataFrame:
    """One row per (imo, voyage_id, UTC calendar day) of position reports.

    ``avg_speed_knots`` is the mean of non-null, non-NaN speeds (the 102.3 code
    counts); ``lat`` and ``lon`` are independent exact medians, linearly
    interpolated, of non-null values. Every row counts, repeats included.
    Rows with a null key or timestamp are left out. With ``with_mean_time`` the
    mean report time ``t`` is added.

    Means combine map-side. A median needs all values of its group in one task,
    so the groups are counted first: those with more than ``one_task`` reports
    have their medians found by histograms over many tasks, with equal results.
    """
    p = with_ping_timestamp(pings).where(
        F.col("imo").isNotNull() & F.col("voyage_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    days = p.withColumn("vdate", utc_date(F.col("timestamp")))
    speed = F.avg(nan_to_null(F.col("speed_over_ground"))).alias("avg_speed_knots")
    medians = [F.median(nan_to_null(F.col(c))).alias(c) for c in ("lat", "lon")]
    time = [F.timestamp_micros(F.avg(F.unix_micros("timestamp")).cast("long")).alias("t")] if with_mean_time else []
    large = cut_lineage(days.groupBy(*ROLLUP_KEYS).count().where(F.col("count") > one_task).select(*ROLLUP_KEYS))
    if large.isEmpty():
        return days.groupBy(*ROLLUP_KEYS).agg(speed, *medians, *time)
    keys = list(ROLLUP_KEYS)
    busy = days.join(large, keys, "left_semi")
    spread = busy.groupBy(*keys).agg(speed, *time)
    for c in ("lat", "lon"):
        spread = spread.join(grouped_exact_quantiles(busy, keys, c, {c: 0.5}, direct_max_rows=one_task), keys, "left")
    return days.join(large, keys, "left_anti").groupBy(*keys).agg(speed, *medians, *time).unionByName(spread)
