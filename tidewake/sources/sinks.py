"""Writers for feature tables, schema tables, quarantine and CSV exports.

Writers never delete data they did not create: replacing output is allowed
only for folders this run created (see ``tidewake.workspace.claim``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tidewake.workspace import claimed


def _mode(path: str, replace: bool) -> str:
    if replace:
        if not claimed(path):
            raise PermissionError(f"refusing to replace {path}: not created by this run")
        return "overwrite"
    return "errorifexists"


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> str:
    df.write.mode(_mode(path, replace)).parquet(path)
    return path


def append_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("append").parquet(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    by: tuple[str, ...] = ("report_year", "ship_type"),
    replace: bool = False,
) -> str:
    """Write Parquet laid out in one folder per value of ``by`` (nulls in their own folder).

    Adaptive execution sizes the writing tasks: small values share one, and a
    dominant value is split over as many as its data needs. A folder name cannot
    tell an empty text from a null, so a column for each text in ``by`` does.
    """
    texts = [c for c in by if df.schema[c].dataType == StringType()]
    (
        df.withColumns({_blank(c): F.col(c) == "" for c in texts})
        .hint("rebalance", *by)
        .write.mode(_mode(path, replace))
        .partitionBy(*by)
        .parquet(path)
    )
    return path


def _blank(column: str) -> str:
    return f"{column}_is_blank"


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, by: tuple[str, ...] = ("report_year", "ship_type")
) -> DataFrame:
    """Read a partitioned folder with the written schema, so partition columns keep their types.

    Filters on the columns in ``by`` still skip the folders of other values.
    """
    texts = [c for c in by if schema[c].dataType == StringType()]
    stored = StructType([*schema.fields, *(StructField(_blank(c), BooleanType()) for c in texts)])
    rows = spark.read.schema(stored).parquet(path).select(stored.fieldNames())
    for c in texts:
        blank = F.coalesce(F.col(_blank(c)), F.lit(False))
        rows = rows.where(~blank).union(rows.where(blank).withColumn(c, F.lit("")))
    return rows.select(schema.fieldNames())


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """The schema as rows (position from 1, name, lower-case SQL type, nullable)."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), True)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "position INT, name STRING, type STRING, nullable BOOLEAN")


def write_schema_json(spark: SparkSession, schema: StructType, path: str) -> str:
    schema_table(spark, schema).coalesce(1).write.mode(_mode(path, False)).json(path)
    return path


def rules_as_text(rules: DataFrame) -> DataFrame:
    """Rule sides as sorted JSON arrays; measures keep their full double text."""
    return rules.select(
        F.to_json(F.array_sort("antecedent")).alias("antecedent"),
        F.to_json(F.array_sort("consequent")).alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def write_rules_csv(rules: DataFrame, path: str) -> str:
    """Write rules as one CSV file with a header.

    The rule table is bounded by the number of frequent itemsets, so a single
    output file is cheap.
    """
    (
        rules_as_text(rules)
        .coalesce(1)
        .write.mode(_mode(path, False))
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
    return path


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported rules CSV back with every column as text."""
    schema = "antecedent STRING, consequent STRING, confidence STRING, lift STRING, support STRING"
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)
