"""Position-feed quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewake.operators import quality
from tidewake.sources.tables import read_table


def dedupe_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Each ping_id once, with all its columns."""
    return quality.distinct_pings(read_table(spark, tables, "ais_positions"))


def ping_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily data-quality counts of position reports per source."""
    return quality.ping_quality_summary(read_table(spark, tables, "ais_positions"))


def ping_arrival_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly arrival delay of position reports per source."""
    return quality.ping_arrival_latency(read_table(spark, tables, "ais_positions"))


def approx_daily_vessels(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct vessels per day and source, with exact ping counts."""
    return quality.approx_daily_vessels(read_table(spark, tables, "ais_positions"))
