"""Turn the documents table into training data, stage by stage.

Toxic documents go, near-duplicates shrink to one, secrets are masked, small
languages are repeated towards their target share, and what remains is encoded.
Each stage works on all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.llm import mixing, queries, secret_scan, simhash, toxicity, word_bpe
from tidewake.sources.tables import read_table
from tidewake.workspace import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that score below the toxic threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables, "labels"))
    return toxicity.score_toxicity(docs.select(*COLUMNS), model).where(F.col("score") < queries.TOXIC).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of the smallest id in each SimHash group; rows without an id stay.

    Different texts of one id are documents of their own.
    """
    # A second hash tells apart the few rows of a very large table that share the first.
    rows = [F.xxhash64("doc_id", "text").alias("row"), F.xxhash64(F.lit(1), "doc_id", "text").alias("check")]
    known = docs.where("doc_id is not null").select(*COLUMNS, *rows)
    groups = simhash.near_duplicates(known.select(F.col("row").alias("doc_id"), "text"), shingle=4, bits=4)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(known.select("row", "doc_id").distinct(), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    kept = known.join(first, "row", "left_semi").dropDuplicates(["row", "check"])
    return kept.select(*COLUMNS).union(docs.where("doc_id is null").select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace every secret by its kind in brackets."""
    cleaned = secret_scan.scan_secrets(docs.select(*COLUMNS), clean=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of small languages; every document stays at least once."""
    labelled = queries.labelled_languages(docs, read_table(spark, tables, "labels"))
    known, mix = mixing.document_rates(docs, labelled, keep=tuple(COLUMNS))
    return mixing.resampled(known, mix).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    return word_bpe.encode_and_decode(
        docs, queries.vocabulary("word_bpe_49k.json"), ["doc_id", "lang", "source"], {"ids": word_bpe.IDS_AND_TEXT["ids"], **queries.BPE_DIGESTS}
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
