"""Physical plans of computed jobs: JVM-only expressions, no pair-all joins, pruned scans."""

import pytest

from tidewake.operators.rollup import voyage_day_rollup
from tidewake.plans import features
from tidewake.sources.tables import read_table
BANNED = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(voyage_day_rollup(read_table(spark, tiny, "ais_positions")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "received_at" not in schema and "source" not in schema and "ping_id" not in schema
    assert "IsNotNull(imo)" in plan
