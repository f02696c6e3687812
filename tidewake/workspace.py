"""Where jobs keep intermediate and output tables.

Jobs write their outputs and lineage-cutting checkpoints under the shared
folder that the cluster names in ``spark.checkpoint.dir``. A local session
without that setting (tests, a laptop) gets a fresh temporary folder; a
cluster session without it is an error, because a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CLAIMED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tidewake-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, claimed for overwriting by this process."""
    path = f"{checkpoint_root(spark)}/tidewake-runs/{name}/{uuid.uuid4().hex}"
    claim(path)
    return path


def claim(path: str) -> str:
    """Mark a path as created by this run, so this run may replace it."""
    _CLAIMED.add(path.rstrip("/"))
    return path


def claimed(path: str) -> bool:
    """True when ``path`` lies inside a folder this run created."""
    p = path.rstrip("/")
    return any(p == c or p.startswith(c + "/") for c in _CLAIMED)
