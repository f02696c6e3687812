"""Spark ML stages that label voyage-days: CO2 surge and efficiency archetype.

With ``EntropyDiscretizer`` they make up the pipeline that is fitted on past
voyage-days, saved, and applied to new ones without looking at them.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewake.operators.binning import surge_label
from tidewake.operators.clustering import CLUSTER_FEATURES, Scaling, complete, fit_kmeans, fit_scaling, nearest_centre, standardize
from tidewake.operators.discretizer import EntropyDiscretizer, Fitted
from tidewake.operators.lineage import cut_lineage
from tidewake.operators.quantiles import exact_quantiles


class SurgeLabeller(Estimator):
    """Learns the exact 90th percentile of ``co2_kg``."""

    def _fit(self, dataset: DataFrame) -> "SurgeLabellerModel":
        return SurgeLabellerModel({"above": exact_quantiles(dataset, ["co2_kg"], [0.9])["co2_kg"].quantile(0.9)})


class SurgeLabellerModel(Fitted):
    """Adds ``surge``: 1 where CO2 is above the learnt threshold, else 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("surge", surge_label(F.col("co2_kg"), self.values["above"]).cast("int"))


class ArchetypeClusterer(Estimator):
    """Learns the scaling of the clustering features and three K-means centres."""

    def _fit(self, dataset: DataFrame) -> "ArchetypeClustererModel":
        scaling = fit_scaling(dataset)
        fit = fit_kmeans(cut_lineage(standardize(dataset, scaling, [])), 3)
        return ArchetypeClustererModel({"mean": scaling.mean, "std": scaling.std, "centres": fit.centres})


class ArchetypeClustererModel(Fitted):
    """Adds ``cluster``: the nearest learnt centre, null if a feature is missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaling = Scaling(self.values["mean"], self.values["std"])
        nearest = nearest_centre([scaling.z(c) for c in CLUSTER_FEATURES], self.values["centres"])
        return dataset.withColumn("cluster", F.when(complete(dataset), nearest).cast("int"))


def scoring_pipeline() -> Pipeline:
    """Bins, surge label and archetype of voyage-days, in one pipeline."""
    return Pipeline(stages=[EntropyDiscretizer(), SurgeLabeller(), ArchetypeClusterer()])
