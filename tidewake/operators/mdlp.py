"""Supervised entropy discretization (Fayyad and Irani's MDL criterion) on Spark.

For an interval S of N rows with k classes present, the best cut is the
midpoint between adjacent distinct values that minimizes the weighted class
entropy E of the two halves (the lowest cut wins a tie). It is accepted, and
both halves are split in turn, when

    H(S) - E > (log2(N - 1) + log2(3^k - 2) - (k H(S) - k1 H(S1) - k2 H(S2))) / N

Distributed plan:

1. Unpivot the features and aggregate to one row per (feature, value) with its
   row count and positive count.
2. Running totals over the sorted values without putting a whole feature in
   one task: range-partition the distinct values, take running sums within
   each range and add the range offsets from a small per-range table.
3. Each tree level joins the distinct values with the (few) open intervals and
   takes one ``min_by`` per interval. Only the winning cut of each interval
   reaches the driver, where the MDL test decides whether to split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.operators.lineage import cut_lineage


def entropy(pos: int, n: int) -> float:
    """Binary class entropy in bits of ``pos`` positives among ``n`` rows."""
    if n <= 0 or pos <= 0 or pos >= n:
        return 0.0
    q = pos / n
    return -(q * math.log2(q) + (1 - q) * math.log2(1 - q))


def _entropy_col(pos, n):
    q = pos / n
    return F.when((pos <= 0) | (pos >= n), F.lit(0.0)).otherwise(
        -(q * F.log2(q) + (1 - q) * F.log2(1 - q))
    )


def _classes(pos: int, n: int) -> int:
    return int(pos > 0) + int(n - pos > 0)


def mdl_accepts(n: int, p: int, n1: int, p1: int) -> bool:
    """Fayyad-Irani acceptance test for splitting (n, p) into (n1, p1) and the rest."""
    n2, p2 = n - n1, p - p1
    if n < 2 or n1 <= 0 or n2 <= 0:
        return False
    h = entropy(p, n)
    h1, h2 = entropy(p1, n1), entropy(p2, n2)
    e = (n1 * h1 + n2 * h2) / n
    k, k1, k2 = _classes(p, n), _classes(p1, n1), _classes(p2, n2)
    delta = math.log2(3**k - 2) - (k * h - k1 * h1 - k2 * h2)
    return (h - e) > (math.log2(n - 1) + delta) / n


@dataclass
class _Interval:
    feature: str
    lo: float | None  # exclusive; None is minus infinity
    hi: float | None  # inclusive; None is plus infinity
    n: int
    p: int
    base_n: int  # rows of the feature at or below lo
    base_p: int


#: Distinct values that one task puts in order, on average.
RANGE_VALUES = 200_000


def value_totals(df: DataFrame, cols: list[str], label: str, range_values: int = RANGE_VALUES) -> DataFrame:
    """(feature, v, n, p, next_v, cum_n, cum_p) with running totals over ascending v.

    ``cum_*`` include ``v`` itself; ``next_v`` is the next larger distinct value.
    """
    spark = df.sparkSession
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                    for c in cols
                ]
            )
        ).alias("s"),
        F.col(label).cast("long").alias("y"),
    ).select("s.feature", "s.v", "y")
    hist = (
        stacked.where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("feature", "v")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p"))
    )
    hist = cut_lineage(hist)
    # Stored with its range number: totals and offsets must see the same ranges.
    ranged = cut_lineage(
        hist.repartitionByRange(hist.count() // range_values + 1, "feature", "v").withColumn("rng", F.spark_partition_id())
    )
    w = Window.partitionBy("feature", "rng").orderBy("v")
    local = ranged.select(
        "feature", "v", "n", "p", "rng",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ln"),
        F.sum("p").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("lp"),
        F.lead("v").over(w).alias("lead_v"),
    )
    # Per-range totals: at most features x ranges rows, so its window is tiny.
    per_range = ranged.groupBy("feature", "rng").agg(
        F.sum("n").alias("rn"), F.sum("p").alias("rp"), F.min("v").alias("rmin")
    )
    wr = Window.partitionBy("feature").orderBy("rng")
    offsets = per_range.select(
        "feature", "rng",
        (F.sum("rn").over(wr) - F.col("rn")).alias("off_n"),
        (F.sum("rp").over(wr) - F.col("rp")).alias("off_p"),
        F.lead("rmin").over(wr).alias("next_rmin"),
    )
    out = local.join(F.broadcast(offsets), ["feature", "rng"]).select(
        "feature", "v", "n", "p",
        F.coalesce("lead_v", "next_rmin").alias("next_v"),
        (F.col("ln") + F.col("off_n")).alias("cum_n"),
        (F.col("lp") + F.col("off_p")).alias("cum_p"),
    )
    return cut_lineage(out)


def mdlp_cuts(df: DataFrame, cols: list[str], label: str) -> dict[str, list[float]]:
    """Entropy cut points of each column against a 0/1 label column, ascending."""
    spark: SparkSession = df.sparkSession
    totals = value_totals(df, cols, label)
    feature_totals = {
        r["feature"]: (r["n"], r["p"])
        for r in totals.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("p").alias("p")).collect()
    }
    cuts: dict[str, list[float]] = {c: [] for c in cols}
    open_iv = [
        _Interval(c, None, None, n, p, 0, 0)
        for c, (n, p) in feature_totals.items()
        if n >= 2
    ]
    schema = T.StructType(
        [
            T.StructField("iid", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
            T.StructField("in", T.LongType()),
            T.StructField("ip", T.LongType()),
            T.StructField("bn", T.LongType()),
            T.StructField("bp", T.LongType()),
        ]
    )
    while open_iv:
        iv_df = spark.createDataFrame(
            [(i, iv.feature, iv.lo, iv.hi, iv.n, iv.p, iv.base_n, iv.base_p) for i, iv in enumerate(open_iv)],
            schema,
        )
        t = totals.alias("t")
        cond = (
            (F.col("t.feature") == F.col("i.feature"))
            & (F.col("i.lo").isNull() | (F.col("t.v") > F.col("i.lo")))
            & F.col("t.next_v").isNotNull()
            & (F.col("i.hi").isNull() | (F.col("t.next_v") <= F.col("i.hi")))
        )
        n1 = F.col("t.cum_n") - F.col("i.bn")
        p1 = F.col("t.cum_p") - F.col("i.bp")
        n2 = F.col("i.in") - n1
        p2 = F.col("i.ip") - p1
        e = (n1 * _entropy_col(p1, n1) + n2 * _entropy_col(p2, n2)) / F.col("i.in")
        cut = (F.col("t.v") + F.col("t.next_v")) / 2
        best = (
            t.join(F.broadcast(iv_df.alias("i")), cond)
            .groupBy("i.iid")
            .agg(
                F.min_by(
                    F.struct(cut.alias("cut"), F.col("t.v").alias("v"), n1.alias("n1"), p1.alias("p1")),
                    F.struct(e.alias("e"), cut.alias("c")),
                ).alias("b")
            )
            .collect()
        )
        next_iv: list[_Interval] = []
        for row in best:
            iv = open_iv[row["iid"]]
            b = row["b"]
            if not mdl_accepts(iv.n, iv.p, b["n1"], b["p1"]):
                continue
            cuts[iv.feature].append(b["cut"])
            left = _Interval(iv.feature, iv.lo, b["v"], b["n1"], b["p1"], iv.base_n, iv.base_p)
            right = _Interval(
                iv.feature, b["v"], iv.hi, iv.n - b["n1"], iv.p - b["p1"],
                iv.base_n + b["n1"], iv.base_p + b["p1"],
            )
            next_iv += [x for x in (left, right) if x.n >= 2]
        open_iv = next_iv
    return {c: sorted(v) for c, v in cuts.items()}
