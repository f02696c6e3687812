"""Re-encrypting the event store under a new key.

The new store is written beside the old one, read back and opened with the new key;
only then does a small record name it as the store that counts. The old store is
left to its owner to remove. A run that stopped before the record starts anew, one that
stopped later adds the audit rows that are still missing.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.operators.ingest import AUDIT_SCHEMA, STORE_SCHEMA, decrypt, encrypt_bodies, existing_table, with_request_id
from tidewake.operators.lookup import without_present_keys
from tidewake.sources.files import read_texts, write_text

RECORDS = f"{STORE_SCHEMA}, request_id STRING, old_hash STRING, plaintext_bytes INT"


def rotated_store(spark: SparkSession, out: str) -> DataFrame:
    """The store that a finished rotation wrote under ``out``."""
    record = json.loads(read_texts(spark, f"{out}/commits")[0])
    return spark.read.schema(STORE_SCHEMA).parquet(f"{out}/{record['attempt']}")


def newest_audit(audit: DataFrame) -> DataFrame:
    """The last audit row of each object, which tells what the store holds now."""
    last = audit.groupBy("object_key").agg(F.max_by(F.struct("request_id", "timestamp", "hash"), "timestamp").alias("last"))
    return last.select("last.request_id", "last.timestamp", "object_key", "last.hash")


def rotate_keys(spark: SparkSession, store: DataFrame, old_keys: DataFrame, new_keys: DataFrame, audit_path: str, out: str) -> DataFrame:
    """Encrypt every stored record with the new key and add an audit row for each.

    Returns one row per object: object_key, request_id, old_hash, new_hash and
    plaintext_bytes. Records that the old key does not open are carried over as they
    are; their last two columns are null. Added audit rows bear the time of rotation.
    """
    commits = f"{out}/commits"
    if not read_texts(spark, commits):
        attempt = f"store-{uuid.uuid4().hex}"
        opened = decrypt(with_request_id(store), old_keys).withColumnsRenamed({"ciphertext": "old", "plaintext": "body"})
        # Encryption draws at random, so the new text is used once here and read back for all else.
        encrypt_bodies(opened, new_keys).select(
            "object_key", F.coalesce("ciphertext", "old").alias("ciphertext"), "request_id",
            F.sha2("old", 256).alias("old_hash"), F.octet_length("body").alias("plaintext_bytes"),
        ).write.parquet(f"{out}/{attempt}")
        written = spark.read.schema(RECORDS).parquet(f"{out}/{attempt}").where("plaintext_bytes is not null")
        wrong = decrypt(written, new_keys).where(~F.col("plaintext_bytes").eqNullSafe(F.octet_length("plaintext"))).count()
        if wrong:
            raise RuntimeError(f"{wrong} records do not open with the new key; the old store stays in use")
        write_text(spark, f"{commits}/0", json.dumps({"attempt": attempt, "at": int(time.time())}))
    record = json.loads(read_texts(spark, commits)[0])
    rows = spark.read.schema(RECORDS).parquet(f"{out}/{record['attempt']}")
    rows = rows.withColumn("new_hash", F.when(F.col("plaintext_bytes").isNotNull(), F.sha2("ciphertext", 256)))
    added = rows.where("new_hash is not null").select(
        "request_id", F.lit(record["at"]).cast("long").alias("timestamp"), "object_key", F.col("new_hash").alias("hash")
    )
    without_present_keys(added, existing_table(spark, audit_path, AUDIT_SCHEMA), "hash").write.mode("append").parquet(audit_path)
    return rows.select("object_key", "request_id", "old_hash", "new_hash", "plaintext_bytes")
