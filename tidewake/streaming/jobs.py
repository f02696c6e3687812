"""Structured Streaming jobs: voyage-day rollup, event rates and encrypted ingestion.

Each job reads a table as a file stream, keeps its progress in a checkpoint
under the shared checkpoint folder and writes through replay-safe sinks, so
stopping and restarting a job neither loses nor double-counts rows. Here they
run with ``availableNow``: all that is there, then stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.functions.measures import nan_to_null
from tidewake.functions.time import utc_date, utc_minute
from tidewake.operators import ingest
from tidewake.operators.lookup import without_present_keys
from tidewake.operators.rollup import ROLLUP_KEYS
from tidewake.sources.tables import stream_table
from tidewake.streaming.batchlog import BatchLog
from tidewake.workspace import run_dir

ROLLUP_SCHEMA = "imo BIGINT, voyage_id STRING, vdate DATE, avg_speed_knots DOUBLE, lat DOUBLE, lon DOUBLE"
RATE_SCHEMA = "window_start TIMESTAMP, request_id STRING, n BIGINT, inv BIGINT"


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str) -> None:
    """Process everything available now through ``sink`` and stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ---------------------------------------------------------------------------
# Voyage-day rollup


def rollup_stream(pings: DataFrame) -> DataFrame:
    """The voyage-day rollup as a streaming aggregation with no watermark.

    Without a watermark no row is ever too late: a ping that arrives days after
    its voyage-day still updates that day. The state holds each open group's
    exact-median buffer, which is what an exact median of late data requires.
    """
    p = pings.where(
        F.col("imo").isNotNull() & F.col("voyage_id").isNotNull() & F.col("timestamp").isNotNull()
    ).withColumn("vdate", utc_date(F.col("timestamp")))
    return p.groupBy(*ROLLUP_KEYS).agg(
        F.avg(nan_to_null(F.col("speed_over_ground"))).alias("avg_speed_knots"),
        F.median(nan_to_null(F.col("lat"))).alias("lat"),
        F.median(nan_to_null(F.col("lon"))).alias("lon"),
    )


def stream_voyage_day_rollup_into(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Run the streaming rollup over ``ais_positions`` into ``out``; return the current table."""
    log = BatchLog(f"{out}/rollup")
    run_available(rollup_stream(stream_table(spark, tables, "ais_positions")), f"{out}/checkpoint",
                  log.write, "update")
    return log.latest(spark, ROLLUP_SCHEMA, list(ROLLUP_KEYS))


def stream_voyage_day_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming voyage-day rollup, run to the end of the table."""
    return stream_voyage_day_rollup_into(spark, tables, run_dir(spark, "stream_rollup"))


# ---------------------------------------------------------------------------
# Event rates


def rate_stream(events: DataFrame) -> DataFrame:
    """Per one-minute arrival window and request id: rows and invalid bodies.

    Keying the state by (window, request) makes the distinct-request count exact
    without a distinct aggregate, which streaming does not support.
    """
    e = events.select(
        utc_minute(F.col("received_at")).alias("window_start"),
        "request_id",
        (~ingest.json_valid(ingest.body_text(F.col("body")))).cast("int").alias("bad"),
    )
    return e.groupBy("window_start", "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").cast("long").alias("inv")
    )


def event_rates(spark: SparkSession, log: BatchLog) -> DataFrame:
    per_request = log.latest(spark, RATE_SCHEMA, ["window_start", "request_id"])
    return per_request.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("distinct_requests"),
        F.sum("inv").cast("long").alias("invalid"),
    )


def event_rate_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Events, distinct requests and invalid bodies per one-minute arrival window."""
    out = run_dir(spark, "event_rate")
    log = BatchLog(f"{out}/rates")
    run_available(rate_stream(stream_table(spark, tables, "ingest_events")), f"{out}/checkpoint", log.write, "update")
    return event_rates(spark, log)


# ---------------------------------------------------------------------------
# Encrypted ingestion


QUARANTINE_SCHEMA = "request_id STRING, received_at TIMESTAMP, object_key STRING, reason STRING"


class IngestSink:
    """foreachBatch sink: quarantine invalid bodies, then encrypt, store and audit once per request."""

    def __init__(self, spark: SparkSession, keys_path: str, store: str, audit: str, quarantine: str):
        self.spark, self.keys_path = spark, keys_path
        self.store, self.audit, self.quarantine = store, audit, quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = ingest.parse_bodies(ingest.with_arrival_order(batch))
        first = ingest.first_arrivals(parsed.select("request_id", "received_at", "body", "valid", "_seq"))
        first = first.persist()
        bad = first.where(~F.col("valid")).select(
            "request_id", "received_at", ingest.object_key(F.col("request_id")).alias("object_key"),
            F.lit("invalid_json").alias("reason"),
        )
        seen = ingest.existing_table(spark, self.quarantine, QUARANTINE_SCHEMA)
        bad = without_present_keys(bad, seen, "request_id")
        bad.write.mode("append").parquet(self.quarantine)
        keys = ingest.read_key_table(spark, self.keys_path)
        ingest.store_and_audit(spark, first.select("request_id", "received_at", "body"), keys, self.store, self.audit)
        first.unpersist()


def ingest_encrypted_events_into(spark: SparkSession, tables: str, out: str, keys_path: str) -> DataFrame:
    sink = IngestSink(spark, keys_path, f"{out}/store", f"{out}/audit", f"{out}/quarantine")
    run_available(stream_table(spark, tables, "ingest_events"), f"{out}/checkpoint", sink, "append")
    return spark.read.schema(ingest.AUDIT_SCHEMA).parquet(f"{out}/audit")


def ingest_encrypted_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stream events into the encrypted store and audit table; return the audit."""
    out = run_dir(spark, "ingest")
    keys_path = ingest.create_key_table(spark, f"{out}/keys")
    return ingest_encrypted_events_into(spark, tables, out, keys_path)


# ---------------------------------------------------------------------------
# Deduplication


class FirstSeenSink:
    """foreachBatch sink keeping the first arrival of each key, across all micro-batches.

    Within a batch the earliest row per key wins (``order`` columns, then file
    order); rows whose key is already in the output are skipped. Each append is
    one atomic file commit, so a replayed batch finds its keys present and
    adds nothing. The stream reads the table in arrival order, so the first
    batch that holds a key holds its first arrival.
    """

    def __init__(self, path: str, key: str, order: list[str]):
        self.path, self.key, self.order = path, key, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.withColumn("_seq", F.monotonically_increasing_id())
        cols = [c for c in batch.columns if c != self.key]
        best = b.groupBy(self.key).agg(
            F.min_by(F.struct(*cols), F.struct(*self.order, "_seq")).alias("r")
        ).select(self.key, *[F.col(f"r.{c}").alias(c) for c in cols]).persist()
        seen = ingest.existing_table(spark, self.path, batch.schema)
        new = without_present_keys(best, seen, self.key)
        new.select(*batch.columns).write.mode("append").parquet(self.path)
        best.unpersist()


def first_seen_stream_into(spark: SparkSession, tables: str, name: str, key: str, order: list[str], out: str) -> DataFrame:
    """Stream table ``name`` through a first-seen dedupe on ``key`` into ``out``; return the result."""
    stream = stream_table(spark, tables, name)
    run_available(stream, f"{out}/checkpoint", FirstSeenSink(f"{out}/rows", key, order), "append")
    return spark.read.schema(stream.schema).parquet(f"{out}/rows")


def dedupe_events_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each request id once at its first arrival, computed over the events read as a stream."""
    out = run_dir(spark, "dedupe_events_stream")
    rows = first_seen_stream_into(spark, tables, "ingest_events", "request_id", ["received_at"], out)
    return rows.select("request_id", "received_at", "body")


def dedupe_pings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each ping id once, computed over the position table read as a stream."""
    out = run_dir(spark, "dedupe_pings_stream")
    return first_seen_stream_into(spark, tables, "ais_positions", "ping_id", ["received_at"], out)
