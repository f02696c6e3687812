"""A replay-safe, append-only table of micro-batch outputs.

``foreachBatch`` is at-least-once: after a failure a batch runs again with
the same id. Each run writes its rows under a fresh attempt folder and then
records ``(batch_id, attempt)`` in a commit table. Readers take one committed
attempt per batch, so a replayed batch is never counted twice, a half-written
attempt is never read, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id BIGINT, attempt STRING"


class BatchLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def commit_path(self) -> str:
        return f"{self.path}/commits"

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.data_path}/batch_id={batch_id}/attempt={attempt}")
        df.sparkSession.createDataFrame([(int(batch_id), attempt)], COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.commit_path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Committed rows with their ``batch_id`` (one attempt per batch)."""
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)
        chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        data = spark.read.schema(f"{schema}, batch_id BIGINT, attempt STRING").option(
            "basePath", self.data_path
        ).parquet(self.data_path)
        return data.join(F.broadcast(chosen), ["batch_id", "attempt"]).drop("attempt")

    def latest(self, spark: SparkSession, schema: str, keys: list[str]) -> DataFrame:
        """The last committed version of each key (update-mode aggregates)."""
        rows = self.read(spark, schema)
        cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
        return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
