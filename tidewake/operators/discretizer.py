"""The feature binning as a Spark ML Estimator and Model, for use in ML pipelines.

``EntropyDiscretizer.fit`` imputes medians, labels CO2 surges, finds entropy
cuts (or quantile cuts when the label has one class) and returns an
``EntropyDiscretizerModel`` whose ``transform`` adds the ``<col>_bin``
columns. The fitted model can be saved alone or in a pipeline, or kept as a
small table.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from tidewake.operators.binning import BIN_FEATURES, BinSpec, apply_bins, fit_binning, model_frame, specs_from_frame


class Fitted(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose fitted values are one JSON parameter, which Spark ML saves and loads with the others."""

    fitted = Param(Params._dummy(), "fitted", "fitted values as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, values: object = None):
        super().__init__()
        if values is not None:
            self._set(fitted=json.dumps(values))

    @property
    def values(self):
        return json.loads(self.getOrDefault(self.fitted))


class _DiscretizerParams(HasInputCols):
    labelCol = Param(Params._dummy(), "labelCol", "column whose upper quantile defines the label",
                     typeConverter=TypeConverters.toString)
    surgeQuantile = Param(Params._dummy(), "surgeQuantile", "quantile above which the label is 1",
                          typeConverter=TypeConverters.toFloat)
    numBins = Param(Params._dummy(), "numBins", "equal-frequency bins of the fallback",
                    typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=list(BIN_FEATURES), labelCol="co2_kg", surgeQuantile=0.9, numBins=6)


class EntropyDiscretizer(Estimator, _DiscretizerParams):
    @keyword_only
    def __init__(self, *, inputCols=None, labelCol=None, surgeQuantile=None, numBins=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "EntropyDiscretizerModel":
        fit = fit_binning(
            dataset,
            tuple(self.getOrDefault(self.inputCols)),
            self.getOrDefault(self.labelCol),
            self.getOrDefault(self.surgeQuantile),
            self.getOrDefault(self.numBins),
        )
        return self._copyValues(EntropyDiscretizerModel(fit.specs))


class EntropyDiscretizerModel(Fitted, _DiscretizerParams):
    def __init__(self, specs: list[BinSpec] | None = None):
        super().__init__(None if specs is None else [[s.feature, s.method, s.fill_value, list(s.cuts)] for s in specs])

    @property
    def specs(self) -> list[BinSpec]:
        return [BinSpec(feature, method, fill, tuple(cuts)) for feature, method, fill, cuts in self.values]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_bins(dataset, self.specs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The model as rows (feature, method, fill_value, cuts)."""
        return model_frame(spark, self.specs)

    @staticmethod
    def from_table(table: DataFrame) -> "EntropyDiscretizerModel":
        return EntropyDiscretizerModel(specs_from_frame(table))
