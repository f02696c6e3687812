"""Cutting lineage in iterative jobs.

Iterative fits re-read their inputs many times. A reliable checkpoint in the
shared checkpoint folder both avoids recomputing the upstream plan and lets a
lost executor's work be re-read instead of recomputed from the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewake.workspace import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
