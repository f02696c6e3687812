"""Feature statistics, bin models and binned feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.operators.binning import (
    BIN_FEATURES,
    BIN_MODEL_SCHEMA,
    BinSpec,
    apply_bins,
    approx_quantile_cuts,
    feature_medians,
    fit_binning,
    imputed,
    model_frame,
    quantile_cuts,
    specs_from_frame,
    surge_label,
    with_label_and_fill,
)
from tidewake.operators.lineage import cut_lineage
from tidewake.operators.mdlp import mdlp_cuts
from tidewake.operators.quantiles import approx_quantiles, exact_quantiles
from tidewake.operators.weather import with_nearest_daily_weather
from tidewake.plans.features import materialize_features
from tidewake.sources import sinks
from tidewake.sources.tables import read_table
from tidewake.workspace import run_dir

#: Continuous features whose distribution is reported.
STAT_FEATURES = ("avg_speed_knots", "precip_mm_per_h", "wind_speed_m_s", "eeoi", "co2_kg")
ROW_ID = ("report_id", "imo", "voyage_id", "vdate")


def _cuts_frame(spark: SparkSession, cuts: dict[str, list[float]]) -> DataFrame:
    return spark.createDataFrame(
        [(c, [float(x) for x in v]) for c, v in cuts.items()], "feature STRING, cuts ARRAY<DOUBLE>"
    )


def feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median and 90th percentile of each continuous feature."""
    feats = materialize_features(spark, tables)
    stats = exact_quantiles(feats, list(STAT_FEATURES), [0.5, 0.9])
    rows = [(c, s.n, s.nulls, s.quantile(0.5), s.quantile(0.9)) for c, s in stats.items()]
    return spark.createDataFrame(rows, "feature STRING, n BIGINT, nulls BIGINT, median DOUBLE, p90 DOUBLE")


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based median and 90th percentile of each continuous feature, with exact counts."""
    feats = materialize_features(spark, tables)
    res = approx_quantiles(feats, list(STAT_FEATURES), [0.5, 0.9])
    rows = [(c, n, q[0] if q else None, q[1] if q else None) for c, (n, q) in res.items()]
    return spark.createDataFrame(rows, "feature STRING, n BIGINT, median DOUBLE, p90 DOUBLE")


def surge_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each voyage-day labelled 1 when its CO2 is strictly above the 90th percentile."""
    feats = materialize_features(spark, tables)
    stats = exact_quantiles(feats, ["co2_kg"], [0.9])
    p90 = stats["co2_kg"].quantile(0.9)
    return feats.select(*ROW_ID, "co2_kg", surge_label(F.col("co2_kg"), p90).cast("int").alias("surge"))


def median_imputed_features(spark: SparkSession, tables: str) -> DataFrame:
    """Binning features with null or NaN replaced by the column's exact median."""
    feats = materialize_features(spark, tables)
    stats = exact_quantiles(feats, list(BIN_FEATURES), [0.5])
    return feats.select(
        *ROW_ID, *[imputed(F.col(c), stats[c].quantile(0.5)).alias(c) for c in BIN_FEATURES]
    )


def _filled(feats: DataFrame) -> tuple[DataFrame, list[str]]:
    medians, p90 = feature_medians(feats, list(BIN_FEATURES), "co2_kg", 0.9)
    return with_label_and_fill(feats, list(BIN_FEATURES), medians, "co2_kg", p90), [
        f"_f_{c}" for c in BIN_FEATURES
    ]


def mdlp_cut_points(spark: SparkSession, tables: str) -> DataFrame:
    """Entropy cut points of each binning feature against the CO2-surge label."""
    filled, fcols = _filled(materialize_features(spark, tables))
    cuts = mdlp_cuts(filled, fcols, "surge")
    return _cuts_frame(spark, {c: cuts[f"_f_{c}"] for c in BIN_FEATURES})


def quantile_cut_points(spark: SparkSession, tables: str) -> DataFrame:
    """Six-bin equal-frequency cut points of each imputed binning feature."""
    filled, fcols = _filled(materialize_features(spark, tables))
    cuts = quantile_cuts(filled, fcols, 6)
    return _cuts_frame(spark, {c: cuts[f"_f_{c}"] for c in BIN_FEATURES})


def approx_quantile_cut_points(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based six-bin cut points, for inputs too large for exact quantiles."""
    filled, fcols = _filled(materialize_features(spark, tables))
    cuts = approx_quantile_cuts(filled, fcols, 6)
    return _cuts_frame(spark, {c: cuts[f"_f_{c}"] for c in BIN_FEATURES})


def save_bin_model(spark: SparkSession, specs: list[BinSpec], path: str) -> DataFrame:
    """Write the bin model as a Parquet table and return it as read back."""
    sinks.write_parquet(model_frame(spark, specs).coalesce(1), path)
    return spark.read.schema(BIN_MODEL_SCHEMA).parquet(path)


def bin_model_table(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the bin model, store it, and return the reloaded table."""
    out = run_dir(spark, "bin_model")
    feats = materialize_features(spark, tables, out)
    fit = fit_binning(feats)
    return save_bin_model(spark, fit.specs, f"{out}/bin_model")


def apply_bin_model(spark: SparkSession, tables: str) -> DataFrame:
    """Bin codes of each voyage-day from a stored bin model."""
    out = run_dir(spark, "apply_bins")
    feats = materialize_features(spark, tables, out)
    model = save_bin_model(spark, fit_binning(feats).specs, f"{out}/bin_model")
    binned = apply_bins(feats, specs_from_frame(model))
    return binned.select(*ROW_ID, *[f"{c}_bin" for c in BIN_FEATURES])


def discretize(spark: SparkSession, tables: str, out: str, force_method: str | None = None):
    """Binned feature table and bin model, both written under ``out``."""
    feats = materialize_features(spark, tables, out)
    fit = fit_binning(feats, force_method=force_method)
    model = save_bin_model(spark, fit.specs, f"{out}/bin_model")
    binned = apply_bins(feats, specs_from_frame(model))
    sinks.write_parquet(binned, f"{out}/binned")
    return spark.read.parquet(f"{out}/binned"), fit


def discretize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature table plus four INT bin columns (entropy cuts, quantile fallback)."""
    binned, _ = discretize(spark, tables, run_dir(spark, "discretize"))
    return binned


def weather_emission_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, mean EEOI and surge rate per wind bin and precipitation bin.

    Weather is that of the nearest daily grid point within 20 km, in six bins by quantiles.
    """
    feats = materialize_features(spark, tables, run_dir(spark, "weather_profile"), exact_weather=False)
    feats = cut_lineage(with_nearest_daily_weather(feats, read_table(spark, tables, "weather_daily")))
    fit = fit_binning(feats, ("wind_speed_m_s", "precip_mm_per_h"), force_method="quantile")
    return (
        apply_bins(feats, fit.specs).withColumn("surge", surge_label(F.col("co2_kg"), fit.surge_threshold))
        .groupBy("wind_speed_m_s_bin", "precip_mm_per_h_bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.col("eeoi")).alias("mean_eeoi"),
            F.avg(F.col("surge").cast("double")).alias("surge_rate"),
        )
    )
