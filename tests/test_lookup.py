"""Size-checked broadcast helpers: same rows on both paths, no shuffle of the large side."""

import pytest

from tidewake.operators.lookup import without_present_keys


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def frames(spark):
    batch = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 3), ("c", 4), (None, 5), ("e", 6)], "k STRING, v INT"
    )
    existing = spark.createDataFrame(
        [("b",), ("b",), ("c",), ("x",), (None,)] + [(f"z{i}",) for i in range(200)], "k STRING"
    )
    return batch, existing


@pytest.mark.parametrize("max_rows", [0, 100])
def test_without_present_keys_matches_brute_force(spark, frames, max_rows):
    batch, existing = frames
    present = {r["k"] for r in existing.collect() if r["k"] is not None}
    expected = sorted(
        (r["k"] or "", r["v"]) for r in batch.collect() if r["k"] is None or r["k"] not in present
    )
    got = without_present_keys(batch, existing, "k", max_rows=max_rows)
    assert sorted((r["k"] or "", r["v"]) for r in got.collect()) == expected


def test_without_present_keys_without_table(frames):
    batch, _ = frames
    assert without_present_keys(batch, None, "k") is batch


def test_few_keys_probe_the_large_side_without_shuffling_it(spark, frames):
    batch, existing = frames
    plan = _plan(without_present_keys(batch, existing, "k"))
    assert plan.count("BroadcastHashJoin") == 2, plan
    assert "SortMergeJoin" not in plan, plan
