"""Scoring new voyage-days with a pipeline fitted on past ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.operators.binning import BIN_FEATURES
from tidewake.operators.scoring import scoring_pipeline
from tidewake.plans.features import materialize_features
from tidewake.workspace import run_dir

#: Voyage-days before this date train, the others are scored.
NEW_FROM = dt.date(2024, 2, 1)
SCORES = ["report_id", "imo", "voyage_id", "vdate", *(f"{c}_bin" for c in BIN_FEATURES), "surge", "cluster"]


def fit_past_days(spark: SparkSession, features: str, model: str, new_from: dt.date = NEW_FROM) -> None:
    """Fit the pipeline on the days before ``new_from`` of the stored feature table and save it at ``model``."""
    past = spark.read.parquet(features).where(F.col("vdate") < F.lit(new_from))
    scoring_pipeline().fit(past).save(model)


def score_days(spark: SparkSession, features: str, model: str, new_from: dt.date = NEW_FROM) -> DataFrame:
    """Apply the saved pipeline to the days from ``new_from`` on of the stored feature table."""
    new = spark.read.parquet(features).where(F.col("vdate") >= F.lit(new_from))
    return PipelineModel.load(model).transform(new).select(*SCORES)


def score_new_voyage_days(spark: SparkSession, tables: str) -> DataFrame:
    """Bins, surge label and archetype of later voyage-days, all learnt from earlier ones."""
    out = run_dir(spark, "scoring")
    materialize_features(spark, tables, out)
    fit_past_days(spark, f"{out}/features", f"{out}/pipeline")
    return score_days(spark, f"{out}/features", f"{out}/pipeline")
