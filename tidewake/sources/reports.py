"""Voyage CO2 reports: column normalization, required-column check, measure parsing
and reading many CSV files whose headers differ.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidewake.functions.measures import decimal_ok, parse_decimal

#: The eight columns every report table must carry, in the order they are checked.
REQUIRED_COLUMNS = (
    "imo",
    "voyage_id",
    "report_year",
    "co2_kg",
    "payload_tonnes",
    "distance_nm",
    "fuel_type",
    "ship_type",
)

#: Report measures that arrive as text and are parsed into doubles.
MEASURES = ("co2_kg", "payload_tonnes", "distance_nm")

#: Types of the known report columns as they are stored (measures still text).
RAW_REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("imo", LongType()),
        StructField("voyage_id", StringType()),
        StructField("report_year", IntegerType()),
        StructField("co2_kg", StringType()),
        StructField("payload_tonnes", StringType()),
        StructField("distance_nm", StringType()),
        StructField("fuel_type", StringType()),
        StructField("ship_type", StringType()),
        StructField("verifier", StringType()),
        StructField("submitted_at", TimestampType()),
        StructField("remarks", StringType()),
    ]
)


def normalize_name(name: str) -> str:
    return name.strip().lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; names that collide are an error."""
    seen: dict[str, str] = {}
    for original in df.columns:
        norm = normalize_name(original)
        if norm in seen:
            raise ValueError(
                f"columns {seen[norm]!r} and {original!r} both normalize to {norm!r}"
            )
        seen[norm] = original
    return df.toDF(*[normalize_name(c) for c in df.columns])


def require_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming the first missing required column, before any data is read."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise ValueError(f"missing required column: {name}")
    return df


def _failed_measures(measures: tuple[str, ...]):
    return F.filter(
        F.array(*[F.when(~decimal_ok(F.col(m)), F.lit(m)) for m in measures]),
        lambda x: x.isNotNull(),
    )


def parse_measures(
    df: DataFrame, measures: tuple[str, ...] = MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Split reports into parsed rows and quarantined rows.

    A measure is parsed after trimming white space as a plain decimal number;
    null stays null. A row whose non-null measures all parse is returned with
    the measures as DOUBLE. Any other row goes to the quarantine frame with its
    original values, ``failed_columns`` and a ``reason`` text. Together the two
    frames hold every input row exactly once.
    """
    ok = F.lit(True)
    for m in measures:
        ok = ok & decimal_ok(F.col(m))
    parsed = df.where(ok).select(
        [parse_decimal(F.col(c)).alias(c) if c in measures else F.col(c) for c in df.columns]
    )
    failed = _failed_measures(measures)
    quarantine = (
        df.where(~ok)
        .withColumn("failed_columns", failed)
        .withColumn("reason", F.concat(F.lit("unparseable: "), F.array_join(failed, ",")))
    )
    return parsed, quarantine


def latest_reports(parsed: DataFrame, *within: str) -> DataFrame:
    """The current report per voyage: latest ``submitted_at``, ties to the higher ``report_id``.

    Rows already dealt out by columns ``within``, equal for all reports of a voyage, stay where they are.

    One hash aggregate with map-side partial results, so a vessel with many
    resubmissions never needs a sort of its whole group.
    """
    cols = parsed.columns
    keyed = parsed.where(F.col("imo").isNotNull() & F.col("voyage_id").isNotNull())
    best = keyed.groupBy(*within, "imo", "voyage_id").agg(
        F.max_by(F.struct(*cols), F.struct("submitted_at", "report_id")).alias("r")
    )
    return best.select([F.col(f"r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# CSV input


def _first_lines(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Header line of each file, read through the Hadoop file system (local, HDFS, S3)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    headers: dict[str, str] = {}
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        stream = fs.open(hp)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
        finally:
            stream.close()
        headers[p] = (line or "").lstrip("﻿")
    return headers


def _list_csv_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(conf)
    statuses = fs.globStatus(hp)
    files: list[str] = []
    for st in statuses or []:
        if st.isDirectory():
            it = fs.listFiles(st.getPath(), True)
            while it.hasNext():
                f = it.next().getPath()
                name = f.getName()
                if not name.startswith(("_", ".")):
                    files.append(f.toString())
        else:
            files.append(st.getPath().toString())
    return sorted(files)


def _split_header(line: str) -> list[str]:
    import csv

    return next(csv.reader([line]))


#: Stands in for a quoted empty field while reading, so it stays distinct from an empty (null) one.
_QUOTED_EMPTY = "\u0000empty\u0000"


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read report CSV files whose headers differ in case, padding and order.

    Files are grouped by header layout; each group is one distributed CSV scan
    whose columns are named from that header, then normalized. Groups are
    combined by name, so a column is never matched by position across files;
    a column missing from a file is NULL. Known report columns get their stored
    types; measures stay text for ``parse_measures``. An empty unquoted field is
    NULL and a quoted empty field (``""``) is empty text. Only header lines are
    read on the driver.
    """
    files = _list_csv_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no CSV files under {path}")
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f, line in _first_lines(spark, files).items():
        groups[tuple(_split_header(line))].append(f)

    typed = {f.name: f.dataType for f in RAW_REPORT_SCHEMA.fields}
    frames: list[DataFrame] = []
    all_names: list[str] = []
    for header, group_files in groups.items():
        raw_schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(header))])
        df = (
            spark.read.option("header", True)
            .option("enforceSchema", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", _QUOTED_EMPTY)
            .schema(raw_schema)
            .csv(group_files)
        )
        df = df.select(
            [F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
        )
        df = normalize_columns(df.toDF(*header))
        frames.append(df)
        for c in df.columns:
            if c not in all_names:
                all_names.append(c)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    ordered = [n for n in typed if n in all_names] + [n for n in all_names if n not in typed]
    return out.select(
        [F.col(n).cast(typed.get(n, StringType())).alias(n) for n in ordered]
    )
