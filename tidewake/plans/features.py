"""Voyage-day feature table: reports x daily positions x same-day weather, with EEOI.

Jobs in this module take ``(spark, tables)`` where ``tables`` is a folder of
Parquet tables (``mrv_reports``, ``ais_positions``, ``weather_daily``...).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.functions.measures import eeoi
from tidewake.operators.joins import join_voyage_days, join_weather_exact
from tidewake.operators.rollup import voyage_day_rollup
from tidewake.sources import sinks
from tidewake.sources.reports import latest_reports, normalize_columns, parse_measures, require_columns
from tidewake.sources.tables import read_table
from tidewake.workspace import run_dir

#: Columns of the feature table, in order.
FEATURE_COLUMNS = (
    "report_id", "imo", "voyage_id", "report_year", "co2_kg", "payload_tonnes", "distance_nm",
    "fuel_type", "ship_type", "verifier", "submitted_at", "remarks", "vdate", "avg_speed_knots",
    "lat", "lon", "date", "wind_speed_m_s", "precip_mm_per_h", "wave_height_m", "eeoi",
)


@dataclass
class FeatureBuild:
    features: DataFrame
    quarantine: DataFrame


def build_features(reports: DataFrame, pings: DataFrame, weather: DataFrame | None) -> FeatureBuild:
    """Join parsed reports with voyage-days and exact-match daily weather; add EEOI.

    Every parsed report row joins each voyage-day of its (imo, voyage_id); a
    report without positions appears once with nulls. Weather joins on the day
    and the exact median position, where it is given. Reports whose measures do not parse are
    returned separately as quarantine.
    """
    reports = require_columns(normalize_columns(reports))
    parsed, quarantine = parse_measures(reports)
    days = voyage_day_rollup(pings)
    joined = join_voyage_days(parsed, days)
    if weather is not None:
        joined = join_weather_exact(joined, weather)
    feats = joined.withColumn("eeoi", eeoi(F.col("co2_kg"), F.col("payload_tonnes"), F.col("distance_nm")))
    extra = [c for c in feats.columns if c not in FEATURE_COLUMNS]
    ordered = [c for c in FEATURE_COLUMNS if c in feats.columns] + extra
    return FeatureBuild(feats.select(ordered), quarantine)


def materialize_features(spark: SparkSession, tables: str, out: str | None = None, exact_weather: bool = True) -> DataFrame:
    """Build the feature table from a table folder, write it as Parquet, return the written table.

    Reading the written table back cuts the lineage, so the many statistics
    passes of binning, mining and clustering scan Parquet instead of re-running
    the joins. Without ``exact_weather`` the table has no weather columns, for
    jobs that attach it in another way.
    """
    out = out or run_dir(spark, "features")
    fb = build_features(
        read_table(spark, tables, "mrv_reports"),
        read_table(spark, tables, "ais_positions"),
        read_table(spark, tables, "weather_daily") if exact_weather else None,
    )
    sinks.write_parquet(fb.quarantine, f"{out}/quarantine")
    sinks.write_parquet(fb.features, f"{out}/features")
    return spark.read.parquet(f"{out}/features")


# ---------------------------------------------------------------------------
# Jobs


def build_voyage_features(spark: SparkSession, tables: str) -> DataFrame:
    """Voyage-day feature table with EEOI (written as Parquet; quarantine alongside)."""
    return materialize_features(spark, tables)


def normalize_report_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Reports with trimmed, lower-cased column names, rows unchanged."""
    return normalize_columns(read_table(spark, tables, "mrv_reports"))


def require_report_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Reports, after checking the eight required columns are present."""
    return require_columns(normalize_columns(read_table(spark, tables, "mrv_reports")))


def _parsed_reports(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    reports = require_columns(normalize_columns(read_table(spark, tables, "mrv_reports")))
    return parse_measures(reports)


def parse_report_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Reports with measures as doubles; unparseable rows written to quarantine."""
    parsed, quarantine = _parsed_reports(spark, tables)
    sinks.write_parquet(quarantine, f"{run_dir(spark, 'report_quarantine')}/quarantine")
    return parsed


def latest_voyage_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The current report per (imo, voyage_id)."""
    parsed, _ = _parsed_reports(spark, tables)
    return latest_reports(parsed)


def voyage_eeoi(spark: SparkSession, tables: str) -> DataFrame:
    """EEOI of each current report."""
    cur = latest_voyage_reports(spark, tables)
    return cur.select(
        "imo", "voyage_id", "report_year", "ship_type",
        eeoi(F.col("co2_kg"), F.col("payload_tonnes"), F.col("distance_nm")).alias("eeoi"),
    )


def annual_emissions_by_ship_type(spark: SparkSession, tables: str) -> DataFrame:
    """Reported CO2 (t), distance and voyage count per report year and normalized ship type."""
    cur = latest_voyage_reports(spark, tables)
    return (
        cur.withColumn("ship_type", F.lower(F.trim(F.col("ship_type"))))
        .groupBy("report_year", "ship_type")
        .agg(
            F.count(F.lit(1)).alias("voyages"),
            (F.sum("co2_kg") / F.lit(1000.0)).alias("co2_t"),
            F.sum("distance_nm").alias("distance_nm"),
        )
    )


def voyage_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Voyages with a report but no positions ('no_track') or positions but no report ('no_report')."""
    reports = read_table(spark, tables, "mrv_reports")
    pings = read_table(spark, tables, "ais_positions")
    keys = ["imo", "voyage_id"]
    reported = (
        reports.where(F.col("imo").isNotNull() & F.col("voyage_id").isNotNull())
        .select(*keys).distinct().withColumn("_r", F.lit(True))
    )
    tracked = (
        pings.where(F.col("imo").isNotNull() & F.col("voyage_id").isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_pings"))
    )
    both = reported.join(tracked, keys, "full_outer")
    return both.where(F.col("_r").isNull() | F.col("_pings").isNull()).select(
        *keys,
        F.when(F.col("_r").isNull(), "no_report").otherwise("no_track").alias("status"),
        F.coalesce(F.col("_pings"), F.lit(0)).cast("long").alias("pings"),
    )


def voyage_day_rollup_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per vessel, voyage and UTC day with mean speed and median position."""
    return voyage_day_rollup(read_table(spark, tables, "ais_positions"))


def voyage_day_weather_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Voyage-days with daily weather where date and median position hit a grid point exactly."""
    days = voyage_day_rollup(read_table(spark, tables, "ais_positions"))
    out = join_weather_exact(days, read_table(spark, tables, "weather_daily"))
    return out.select(
        "imo", "voyage_id", "vdate", "lat", "lon", "date",
        "wind_speed_m_s", "precip_mm_per_h", "wave_height_m",
    )


def write_features_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table written by report year and ship type, read back from the folder."""
    feats = materialize_features(spark, tables)
    path = sinks.write_partitioned(feats, f"{run_dir(spark, 'features_partitioned')}/features", replace=True)
    back = sinks.read_partitioned(spark, path, feats.schema)
    return back.select("report_id", "imo", "voyage_id", "report_year", "ship_type", "vdate", "eeoi")


def publish_feature_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table's schema as rows, also written as JSON next to the features."""
    out = run_dir(spark, "feature_schema")
    feats = materialize_features(spark, tables, out)
    sinks.write_schema_json(spark, feats.schema, f"{out}/features_schema")
    return spark.read.schema("position INT, name STRING, type STRING, nullable BOOLEAN").json(
        f"{out}/features_schema"
    )
