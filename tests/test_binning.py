import math

import numpy as np

from tidewake.operators.binning import BinSpec, apply_bins, merge_edges, quantile_cuts_from_edges
from tidewake.operators.mdlp import mdl_accepts, mdlp_cuts


def _ent(y):
    if len(y) == 0:
        return 0.0
    p = float(np.mean(y))
    return 0.0 if p in (0.0, 1.0) else -(p * math.log2(p) + (1 - p) * math.log2(1 - p))


def brute_mdlp(x, y):
    o = np.argsort(x, kind="stable")
    x, y = x[o], y[o]
    cuts = []

    def rec(lo, hi):
        xs, ys = x[lo:hi], y[lo:hi]
        n = len(xs)
        best = None
        for i in range(1, n):
            if xs[i] != xs[i - 1]:
                e = (i * _ent(ys[:i]) + (n - i) * _ent(ys[i:])) / n
                c = (xs[i] + xs[i - 1]) / 2
                if best is None or (e, c) < (best[0], best[1]):
                    best = (e, c, i)
        if best is None:
            return
        _, c, i = best
        if mdl_accepts(n, int(ys.sum()), i, int(ys[:i].sum())):
            cuts.append(c)
            rec(lo, lo + i)
            rec(lo + i, hi)

    rec(0, len(x))
    return sorted(cuts)


def test_mdlp_single_threshold(spark):
    df = spark.createDataFrame([(float(v), int(v > 10)) for v in range(1, 21)], "x DOUBLE, y INT")
    assert mdlp_cuts(df, ["x"], "y") == {"x": [10.5]}


def test_mdlp_constant_label_has_no_cut(spark):
    df = spark.createDataFrame([(float(v), 0) for v in range(1, 21)], "x DOUBLE, y INT")
    assert mdlp_cuts(df, ["x"], "y") == {"x": []}


def test_mdlp_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=600), 2)
    y = ((x + rng.normal(scale=0.4, size=600)) > 0.8).astype(int)
    z = np.round(rng.uniform(size=600), 1)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x, z, y)], "x DOUBLE, z DOUBLE, y INT")
    got = mdlp_cuts(df.repartition(7), ["x", "z"], "y")
    assert got["x"] == brute_mdlp(x, y)
    assert got["z"] == brute_mdlp(z, y)


def test_merge_edges_and_cuts():
    assert merge_edges([0.0, 1.0, 1.0 + 1e-9, 2.0]) == [0.0, 1.0, 2.0]
    assert quantile_cuts_from_edges([0.0, 1.0, 2.0, 2.0, 2.0, 3.0, 4.0]) == [1.0, 2.0, 3.0]


def test_bin_codes_at_cuts(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x DOUBLE")
    m = apply_bins(df, [BinSpec("x", "mdlp", 2.0, (2.0,))])
    q = apply_bins(df, [BinSpec("x", "quantile", None, (2.0,))])
    assert [r["x_bin"] for r in m.orderBy("x").collect()] == [0, 0, 0, 1]  # null filled with 2.0
    assert [r["x_bin"] for r in q.orderBy("x").collect()] == [None, 0, 1, 1]


def test_estimator_round_trip(spark):
    from pyspark.ml import Pipeline

    from tidewake.operators.discretizer import EntropyDiscretizer, EntropyDiscretizerModel

    rows = [(float(v), float(v % 7), float(1000 + (50 if v > 30 else 0) + v)) for v in range(1, 61)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, co2_kg DOUBLE")
    model = Pipeline(stages=[EntropyDiscretizer(inputCols=["a", "b"])]).fit(df).stages[0]
    assert [s.method for s in model.specs] == ["mdlp", "mdlp"]
    out = model.transform(df)
    assert {"a_bin", "b_bin"} <= set(out.columns)
    back = EntropyDiscretizerModel.from_table(model.to_table(spark))
    assert back.specs == model.specs
    bins = [r["a_bin"] for r in back.transform(df).orderBy("a").collect()]
    assert bins == sorted(bins)


def test_running_totals_over_many_ranges(spark):
    from itertools import accumulate

    from tidewake.operators.mdlp import value_totals

    rows = [(float(i * 7919 % 1000), int(i % 3 == 0)) for i in range(3000)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = value_totals(spark.createDataFrame(rows, "a DOUBLE, y INT"), ["a"], "y", range_values=90).orderBy("v").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = sorted({v for v, _ in rows})
    assert [r["v"] for r in got] == values and [r["next_v"] for r in got] == [*values[1:], None]
    assert [r["cum_n"] for r in got] == list(accumulate(sum(v == w for w, _ in rows) for v in values))
    assert [r["cum_p"] for r in got] == list(accumulate(sum(y for w, y in rows if v == w) for v in values))
