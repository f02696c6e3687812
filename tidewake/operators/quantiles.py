"""Exact and approximate whole-column quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory. Over a whole continuous column at scale that is the entire
column, so exact quantiles here are found by histogram narrowing instead:

1. one aggregate gives each column's count, minimum and maximum;
2. every pass counts, for each still-open target rank, the values of its
   current interval in ``buckets`` equal-width buckets (a ``groupBy`` whose
   result is at most targets x buckets rows) and narrows the interval to the
   bucket holding the rank;
3. once an interval holds at most ``max_final`` values, the next pass groups
   by the values themselves and the rank is read off exactly.

Each pass is a distributed scan with map-side partial counts; only bucket
counts reach the driver. Interpolation follows numpy's default 'linear'
method, bit for bit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewake.operators.lineage import cut_lineage


def lerp(a: float, b: float, t: float) -> float:
    """numpy's linear interpolation between neighbouring order statistics."""
    diff = b - a
    if t >= 0.5:
        return b - diff * (1 - t)
    return a + diff * t


def _valid(c: Column) -> Column:
    d = c.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d), d)


@dataclass
class _Target:
    feature: str
    rank: int  # 0-based
    lo: float
    hi: float
    below: int  # values strictly below lo
    count: int  # values within [lo, hi]
    value: float | None = None
    exact_mode: bool = False


@dataclass
class ColumnStats:
    n: int
    nulls: int
    minimum: float | None
    maximum: float | None
    order_stats: dict[int, float] = field(default_factory=dict)

    def quantile(self, q: float) -> float | None:
        if self.n == 0:
            return None
        vi = (self.n - 1) * q
        lo = math.floor(vi)
        hi = min(lo + 1, self.n - 1)
        return lerp(self.order_stats[lo], self.order_stats[hi], vi - lo)


def column_counts(df: DataFrame, cols: list[str]) -> dict[str, ColumnStats]:
    """Count, nulls (null or NaN), min and max of each column in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = _valid(F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}")]
    r = df.agg(*aggs).first()
    return {
        c: ColumnStats(r[f"n{i}"], r["_rows"] - r[f"n{i}"], r[f"a{i}"], r[f"b{i}"])
        for i, c in enumerate(cols)
    }


def order_statistics(
    df: DataFrame,
    ranks: dict[str, list[int]],
    stats: dict[str, ColumnStats],
    buckets: int = 2048,
    max_final: int = 8192,
    max_passes: int = 200,
) -> None:
    """Fill ``stats[c].order_stats[r]`` with the exact r-th smallest value (0-based)."""
    targets: list[_Target] = []
    for c, rs in ranks.items():
        st = stats[c]
        for r in sorted(set(rs)):
            if st.n == 0:
                continue
            t = _Target(c, r, st.minimum, st.maximum, 0, st.n)
            if r == 0:
                t.value = st.minimum
            elif r == st.n - 1:
                t.value = st.maximum
            elif st.minimum == st.maximum:
                t.value = st.minimum
            targets.append(t)

    for _ in range(max_passes):
        open_t = [t for t in targets if t.value is None]
        if not open_t:
            break
        # Targets sharing a feature and an interval share one histogram.
        intervals: dict[tuple[str, float, float, bool], int] = {}
        for t in open_t:
            t.exact_mode = t.count <= max_final
            intervals.setdefault((t.feature, t.lo, t.hi, t.exact_mode), len(intervals))
        entries = []
        for (c, lo, hi, exact), tid in intervals.items():
            v = _valid(F.col(c))
            if exact:
                key = v
            else:
                half_span = F.lit(hi * 0.5 - lo * 0.5)
                raw = F.floor((v * 0.5 - F.lit(lo * 0.5)) / half_span * F.lit(float(buckets)))
                key = F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("double")
            entries.append(
                F.when(
                    (v >= F.lit(lo)) & (v <= F.lit(hi)),
                    F.struct(F.lit(tid).alias("tid"), key.alias("k"), v.alias("v")),
                )
            )
        hist = (
            df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .groupBy("e.tid", "e.k")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("e.v").alias("mn"), F.max("e.v").alias("mx"))
            .collect()
        )
        by_tid: dict[int, list] = {}
        for row in hist:
            by_tid.setdefault(row["tid"], []).append(row)
        for rows in by_tid.values():
            rows.sort(key=lambda r: r["k"])
        for t in open_t:
            rows = by_tid[intervals[(t.feature, t.lo, t.hi, t.exact_mode)]]
            acc = t.below
            for row in rows:
                if acc + row["cnt"] > t.rank:
                    t.lo, t.hi, t.below, t.count = row["mn"], row["mx"], acc, row["cnt"]
                    if row["mn"] == row["mx"]:
                        t.value = row["mn"]
                    break
                acc += row["cnt"]
            else:
                raise RuntimeError(f"rank {t.rank} of {t.feature} not found")
    else:
        raise RuntimeError("exact quantile search did not converge")

    for t in targets:
        stats[t.feature].order_stats[t.rank] = t.value


def exact_quantiles(
    df: DataFrame, cols: list[str], qs: list[float], **kw
) -> dict[str, ColumnStats]:
    """Exact, numpy-interpolated quantiles ``qs`` of each column (nulls and NaN skipped).

    Returns per column its ``ColumnStats``; read values with ``.quantile(q)``.
    """
    stats = column_counts(df, cols)
    ranks: dict[str, list[int]] = {}
    for c in cols:
        n = stats[c].n
        if n == 0:
            continue
        rs = []
        for q in qs:
            vi = (n - 1) * q
            lo = math.floor(vi)
            rs += [lo, min(lo + 1, n - 1)]
        ranks[c] = rs
    order_statistics(df, ranks, stats, **kw)
    return stats


def approx_quantiles(
    df: DataFrame, cols: list[str], qs: list[float], accuracy: int = 10_000
) -> dict[str, tuple[int, list[float] | None]]:
    """Approximate quantiles from Spark's mergeable quantile sketch, plus exact counts.

    Each returned value is a value of the column whose rank is within
    ``n / accuracy`` of the target rank; one aggregate, bounded memory.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = _valid(F.col(c))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.percentile_approx(v, F.array(*[F.lit(float(q)) for q in qs]), accuracy).alias(f"q{i}"),
        ]
    r = df.agg(*aggs).first()
    return {c: (r[f"n{i}"], r[f"q{i}"]) for i, c in enumerate(cols)}


def grouped_exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    qs: dict[str, float],
    buckets: int = 256,
    max_final: int = 10_000,
    max_passes: int = 200,
    direct_max_rows: int = 1_000_000,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group, for groups of any size.

    Spark's ``percentile`` merges a whole group's distinct values in one task,
    which fails for a group of hundreds of millions of rows. Here every group's
    target ranks are narrowed by histograms, as in ``exact_quantiles``, but
    the targets themselves are a DataFrame: each pass joins the values with the
    open targets of their group, counts per (group, rank, bucket) and keeps the
    bucket holding each rank. Nothing but a count of open targets reaches the
    driver. Returns ``keys`` plus one column per entry of ``qs`` (null for a
    group without values).

    When a count shows that no group exceeds ``direct_max_rows`` values, every
    group fits one task and Spark's single-pass ``percentile`` is used instead.
    """
    values = df.select(*keys, _valid(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    stats = cut_lineage(values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx")
    ))
    largest = stats.agg(F.max("_n")).first()[0] or 0
    if largest <= direct_max_rows:
        return values.groupBy(*keys).agg(
            *[F.percentile(F.col("_v"), F.lit(float(q))).alias(name) for name, q in qs.items()]
        )
    base = cut_lineage(values)
    ranks = []
    for q in qs.values():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(pos).cast("long")
        ranks += [lo, F.least(lo + 1, F.col("_n") - 1)]
    targets = stats.select(*keys, "_n", "_mn", "_mx", F.explode(F.array_distinct(F.array(*ranks))).alias("_rank"))
    targets = targets.select(
        *keys, "_rank",
        F.col("_mn").alias("_lo"), F.col("_mx").alias("_hi"), F.lit(0).cast("long").alias("_below"),
        F.col("_n").alias("_cnt"),
        F.when(F.col("_rank") == 0, F.col("_mn"))
        .when(F.col("_rank") == F.col("_n") - 1, F.col("_mx"))
        .when(F.col("_mn") == F.col("_mx"), F.col("_mn"))
        .alias("_val"),
    )
    targets = cut_lineage(targets)
    for _ in range(max_passes):
        open_t = targets.where(F.col("_val").isNull())
        if open_t.isEmpty():
            break
        v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
        raw = F.floor((v * 0.5 - lo * 0.5) / (hi * 0.5 - lo * 0.5) * F.lit(float(buckets)))
        k = F.when(F.col("_cnt") <= max_final, v).otherwise(
            F.least(F.greatest(raw, F.lit(0.0)), F.lit(float(buckets - 1)))
        )
        hist = (
            base.join(open_t.select(*keys, "_rank", "_lo", "_hi", "_cnt"), keys)
            .where((v >= lo) & (v <= hi))
            .groupBy(*keys, "_rank", k.alias("_k"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmn"), F.max("_v").alias("_bmx"))
        )
        w = Window.partitionBy(*keys, "_rank").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
        located = (
            hist.join(open_t.select(*keys, "_rank", "_below"), [*keys, "_rank"])
            .withColumn("_before", F.col("_below") + F.coalesce(F.sum("_c").over(w), F.lit(0)))
            .where((F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("_before") + F.col("_c")))
            .select(
                *keys, "_rank", F.col("_bmn").alias("_lo"), F.col("_bmx").alias("_hi"),
                F.col("_before").alias("_below"), F.col("_c").alias("_cnt"),
                F.when(F.col("_bmn") == F.col("_bmx"), F.col("_bmn")).alias("_val"),
            )
        )
        targets = cut_lineage(targets.where(F.col("_val").isNotNull()).unionByName(located))
    else:
        raise RuntimeError("grouped exact quantile search did not converge")

    found = targets.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_rank", "_val"))).alias("_m")
    )
    out = stats.select(*keys, "_n").join(found, keys, "left")
    cols = []
    for name, q in qs.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        r_lo, r_hi = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
        a, b = F.element_at(F.col("_m"), r_lo), F.element_at(F.col("_m"), r_hi)
        # The very formula of ``percentile``, so that a group's size never shows in its result.
        cols.append(F.when(a == b, a).otherwise((r_hi - pos) * a + (pos - r_lo) * b).alias(name))
    return out.select(*keys, *cols)
