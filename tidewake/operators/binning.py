"""Binning of continuous features: imputation, surge label, cut points and bin codes.

A bin model is a small table ``(feature, method, fill_value, cuts)``:

* ``fill_value`` is the column's exact median, used in place of null or NaN;
* ``method`` 'mdlp' means entropy cuts, where a value equal to a cut goes to
  the lower bin; 'quantile' means equal-frequency cuts, where it goes to the
  upper bin;
* bins are zero-based and equal the number of cuts below (or at) the value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.functions.measures import nan_to_null
from tidewake.operators.mdlp import mdlp_cuts
from tidewake.operators.quantiles import approx_quantiles, exact_quantiles

#: Features binned for rule mining.
BIN_FEATURES = ("avg_speed_knots", "precip_mm_per_h", "wind_speed_m_s", "eeoi")
#: Edges closer than this to the previous kept edge are merged.
EDGE_TOLERANCE = 1e-8

BIN_MODEL_SCHEMA = "feature STRING, method STRING, fill_value DOUBLE, cuts ARRAY<DOUBLE>"


@dataclass(frozen=True)
class BinSpec:
    feature: str
    method: str
    fill_value: float | None
    cuts: tuple[float, ...]


def surge_label(value: Column, threshold: float | None) -> Column:
    """1 when the value is strictly above the threshold, else 0 (null gives 0)."""
    if threshold is None:
        return F.lit(0)
    return F.when(value > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def imputed(value: Column, fill: float | None) -> Column:
    """Null or NaN replaced by ``fill``."""
    v = nan_to_null(value.cast("double"))
    return v if fill is None else F.coalesce(v, F.lit(fill))


def merge_edges(edges: list[float], tol: float = EDGE_TOLERANCE) -> list[float]:
    """Walk upward, dropping an edge within ``tol`` of the last kept one."""
    kept: list[float] = []
    for e in edges:
        if not kept or e - kept[-1] > tol:
            kept.append(e)
    return kept


def quantile_cuts_from_edges(edges: list[float]) -> list[float]:
    """Inner edges after merging: the cut points of equal-frequency bins."""
    return merge_edges(edges)[1:-1]


def bin_code(value: Column, spec: BinSpec) -> Column:
    """Zero-based bin of a value (already imputed) under ``spec``."""
    cuts = F.array(*[F.lit(float(c)) for c in spec.cuts]) if spec.cuts else F.array().cast("array<double>")
    if spec.method == "mdlp":
        below = F.filter(cuts, lambda c: c < value)
    else:
        below = F.filter(cuts, lambda c: c <= value)
    return F.when(value.isNotNull(), F.size(below)).cast("int")


def apply_bins(df: DataFrame, specs: list[BinSpec], suffix: str = "_bin") -> DataFrame:
    """Add ``<feature>_bin`` INT columns; the feature columns themselves are unchanged."""
    out = df
    for s in specs:
        out = out.withColumn(s.feature + suffix, bin_code(imputed(F.col(s.feature), s.fill_value), s))
    return out


def model_frame(spark: SparkSession, specs: list[BinSpec]) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature, s.method, s.fill_value, [float(c) for c in s.cuts]) for s in specs],
        BIN_MODEL_SCHEMA,
    )


def specs_from_frame(model: DataFrame) -> list[BinSpec]:
    """Load a stored bin model (one row per feature, so it is small by construction)."""
    return [
        BinSpec(r["feature"], r["method"], r["fill_value"], tuple(r["cuts"] or ()))
        for r in model.collect()
    ]


# ---------------------------------------------------------------------------
# Fitting


@dataclass
class BinningFit:
    medians: dict[str, float | None]
    surge_threshold: float | None
    positives: int
    rows: int
    specs: list[BinSpec]


def feature_medians(df: DataFrame, cols: list[str], label_col: str, q: float):
    """Exact medians of ``cols`` and the ``q`` quantile of ``label_col`` in one search."""
    stats = exact_quantiles(df, list(dict.fromkeys([*cols, label_col])), [0.5, q])
    medians = {c: stats[c].quantile(0.5) for c in cols}
    return medians, stats[label_col].quantile(q)


def with_label_and_fill(
    df: DataFrame, cols: list[str], medians: dict[str, float | None], label_col: str,
    threshold: float | None, label: str = "surge",
) -> DataFrame:
    """Rows with the surge label and every feature imputed (prefixed ``_f_``)."""
    return df.select(
        surge_label(F.col(label_col), threshold).alias(label),
        *[imputed(F.col(c), medians[c]).alias(f"_f_{c}") for c in cols],
    )


def quantile_cuts(filled: DataFrame, cols: list[str], n_bins: int = 6) -> dict[str, list[float]]:
    """Equal-frequency cuts of already-imputed columns (exact quantiles at j / n_bins)."""
    qs = [j / n_bins for j in range(n_bins + 1)]
    stats = exact_quantiles(filled, cols, qs)
    out = {}
    for c in cols:
        if stats[c].n == 0:
            out[c] = []
        else:
            out[c] = quantile_cuts_from_edges([stats[c].quantile(q) for q in qs])
    return out


def approx_quantile_cuts(filled: DataFrame, cols: list[str], n_bins: int = 6) -> dict[str, list[float]]:
    """Approximate equal-frequency cuts from the quantile sketch: distinct, ascending."""
    qs = [j / n_bins for j in range(1, n_bins)]
    res = approx_quantiles(filled, cols, qs)
    return {c: sorted(set(vals)) if vals else [] for c, (_, vals) in res.items()}


def fit_binning(
    df: DataFrame,
    cols: tuple[str, ...] = BIN_FEATURES,
    label_col: str = "co2_kg",
    q: float = 0.9,
    n_bins: int = 6,
    force_method: str | None = None,
) -> BinningFit:
    """Fit the bin model: medians, surge label, then entropy cuts or quantile fallback.

    The quantile method is used only when the label has fewer than two classes
    (or when ``force_method='quantile'``). No entropy cut means one bin.
    """
    cols = list(cols)
    medians, threshold = feature_medians(df, cols, label_col, q)
    filled = with_label_and_fill(df, cols, medians, label_col, threshold)
    fcols = [f"_f_{c}" for c in cols]
    counts = filled.agg(F.count(F.lit(1)).alias("n"), F.sum("surge").alias("p")).first()
    rows, positives = counts["n"], counts["p"] or 0
    two_classes = 0 < positives < rows
    method = force_method or ("mdlp" if two_classes else "quantile")
    if method == "mdlp":
        cuts = mdlp_cuts(filled, fcols, "surge")
    else:
        cuts = quantile_cuts(filled, fcols, n_bins)
    specs = [BinSpec(c, method, medians[c], tuple(cuts.get(f"_f_{c}", []))) for c in cols]
    return BinningFit(medians, threshold, positives, rows, specs)
