"""Incremental upsert of voyage reports in daily batches.

The table of current reports is kept in parts by a hash of the voyage. A batch
(one UTC day of ``submitted_at``) merges into the parts that it touches and
writes a new version of those alone; a commit record, written last, names the
day, a digest of its rows and the parts. Reading takes the last committed version
of every part, so what a stopped run left half-written is never read.

Each call applies the days that are new or whose rows have changed since they
were applied. Merging keeps the latest report of a voyage, so a day may be applied
again at any time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewake.functions.time import utc_date
from tidewake.sources.files import read_texts, write_text
from tidewake.sources.reports import latest_reports, normalize_columns, parse_measures, require_columns
from tidewake.sources.tables import read_table
from tidewake.workspace import run_dir

#: Rows of a part, which one task writes. A table that outgrows its parts is laid out anew in more of them.
PART_ROWS = 1 << 16


def _commits(spark: SparkSession, path: str) -> list[dict]:
    """Committed batches in order."""
    return sorted((json.loads(line) for line in read_texts(spark, path)), key=lambda r: r["seq"])


def merge_reports(current: DataFrame, batch: DataFrame, part: Column, parts: int) -> DataFrame:
    """Upsert parsed report rows: per (imo, voyage_id) keep the greatest (submitted_at, report_id).

    Rows are shuffled once, by their part ``_part``; each part is merged in one task, ready to be written.
    """
    rows = current.unionByName(batch).withColumn("_part", part)
    return latest_reports(rows.repartition(parts, "_part"), "_part")


def _stored(spark: SparkSession, out: str, done: list[dict], schema: StructType, touched: set[int] | None = None) -> DataFrame:
    """Current rows, or those of some parts: the last version of each."""
    current = [r for r in done if r["of"] == done[-1]["of"]]  # a new layout starts with every part
    versions = {part: r["version"] for r in current for part in r["parts"] if touched is None or part in touched}
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{out}/versions/{v}/_part={p}" for p, v in sorted(versions.items()))).select(schema.fieldNames())


def incremental_merge(
    spark: SparkSession, reports: DataFrame, out: str, max_batches: int | None = None, part_rows: int = PART_ROWS
) -> DataFrame:
    """Apply what is new in ``reports`` to the table under ``out``, day by day; return the table.

    Reports without a submission time belong to no day and are left out.
    ``max_batches`` stops early (as a stopped job would); calling again resumes.
    """
    commits = f"{out}/commits"
    done = _commits(spark, commits)
    reports = require_columns(normalize_columns(reports)).withColumn("_day", utc_date(F.col("submitted_at")))
    schema = StructType([f for f in parse_measures(reports)[0].schema if f.name != "_day"])
    applied = {r["day"]: r["digest"] for r in done}
    digest = F.concat_ws(" ", F.count("*"), F.sum(F.xxhash64(*reports.columns).cast("decimal(38,0)")))
    found = reports.where("_day is not null").groupBy("_day").agg(digest.alias("digest")).collect()
    todo = sorted((r["_day"], r["digest"]) for r in found if applied.get(r["_day"].isoformat()) != r["digest"])
    if todo:
        run = f"{out}/runs/{uuid.uuid4().hex}"
        parsed, quarantine = parse_measures(reports.where(F.col("_day").isin([day for day, _ in todo])))
        quarantine.write.parquet(f"{run}/quarantine")
        rows = parsed.count() + _stored(spark, out, done, schema).count()
        # Doubling keeps new layouts rare, and no layout ever comes back.
        parts = max(1 << (rows // part_rows).bit_length(), done[-1]["of"] if done else 1)
        part = F.pmod(F.xxhash64("imo", "voyage_id"), F.lit(parts)).cast("int")
        keyed = parsed.where("imo is not null and voyage_id is not null").withColumn("_part", part)
        keyed.write.partitionBy("_day").parquet(f"{run}/staged")
        staged = spark.read.schema(keyed.schema).parquet(f"{run}/staged")
        parts_of = {r["_day"]: sorted(r["parts"]) for r in staged.groupBy("_day").agg(F.collect_set("_part").alias("parts")).collect()}
    for day, value in todo[:max_batches]:
        batch = staged.where(F.col("_day") == F.lit(day))
        touched = parts_of.get(day, [])
        anew = bool(done) and done[-1]["of"] != parts
        merged = merge_reports(_stored(spark, out, done, schema, None if anew else set(touched)), batch.select(schema.fieldNames()), part, parts)
        version = uuid.uuid4().hex
        merged.write.partitionBy("_part").parquet(f"{out}/versions/{version}")
        if anew:
            touched = sorted(r["_part"] for r in spark.read.parquet(f"{out}/versions/{version}").select("_part").distinct().collect())
        record = {"seq": len(done), "day": day.isoformat(), "digest": value, "version": version, "of": parts, "parts": touched}
        write_text(spark, f"{commits}/{len(done):08d}", json.dumps(record))
        done.append(record)
    return _stored(spark, out, done, schema)


def incremental_report_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The latest report of each voyage, brought up to date by daily upserts of all reports."""
    return incremental_merge(spark, read_table(spark, tables, "mrv_reports"), run_dir(spark, "report_merge"))
