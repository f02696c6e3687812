"""Reading the named Parquet tables of a data folder, and format-by-suffix scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

#: Columns of the daily weather grid, typed for CSV input where nothing is inferred.
WEATHER_DAILY_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("wind_speed_m_s", DoubleType()),
        StructField("precip_mm_per_h", DoubleType()),
        StructField("wave_height_m", DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def format_for_path(path: str) -> str:
    """Parquet when the path ends in ``.parquet``, CSV otherwise."""
    return "parquet" if path.rstrip("/").lower().endswith(".parquet") else "csv"


def read_by_suffix(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str | None = None,
) -> DataFrame:
    """Read ``path`` as Parquet or CSV (chosen by suffix unless ``fmt`` is given).

    CSV is read with a header and the given schema, so columns are typed exactly
    and an empty field is NULL. Parquet columns are cast to the same schema, so
    both formats produce one typed table.
    """
    fmt = fmt or format_for_path(path)
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_weather(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load the daily weather grid from Parquet or CSV into one typed table."""
    return read_by_suffix(spark, path, WEATHER_DAILY_SCHEMA, fmt)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hp) and fs.getFileStatus(hp).isDirectory()


#: Bytes of files that one micro-batch reads; a larger file makes a batch of its own.
BATCH_BYTES = 4 << 30


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream in micro-batches of about ``BATCH_BYTES``.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file name. The schema is taken from the table once, up front.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
