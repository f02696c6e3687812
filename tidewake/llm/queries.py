"""Corpus jobs over a folder of tables; each returns the full result for one table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm import (
    byte_bpe,
    collocations,
    embedding_links,
    mixing,
    neighbours,
    page_text,
    repeats,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    word_bpe,
)
from tidewake.sources.tables import read_table
from tidewake.workspace import run_dir


#: Score from which a text counts as toxic.
TOXIC = 0.7


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(_listed(_of_kinds(*base)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def token_files_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files in document order and read them back: position, length and checksum."""
    folder = run_dir(spark, "token-files")
    docs = read_table(spark, tables, "documents")
    files = token_files.write_token_files(docs, f"{folder}/ids", vocabulary("byte_bpe_50k.json"))
    files.write.parquet(f"{folder}/files")
    return token_files.read_token_files(spark.read.parquet(f"{folder}/files"), f"{folder}/ids", token_files.CHECKSUM)


_NUMBERS: list[str] = []


def _decimal(ids: list[int]) -> str:
    """Ids as decimal text joined by spaces; the text of each number is made once."""
    if ids and max(ids) >= len(_NUMBERS):
        _NUMBERS.extend(map(str, range(len(_NUMBERS), max(ids) + 1)))
    return " ".join(map(_NUMBERS.__getitem__, ids))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


#: Number of ids of a text, and digests of its ids and of the text decoded from them.
BPE_DIGESTS = {
    "n_tokens": (T.LongType(), lambda ids, decoded: len(ids)),
    "ids_sha256": (T.StringType(), lambda ids, decoded: _sha256(_decimal(ids))),
    "decoded_sha256": (T.StringType(), lambda ids, decoded: _sha256(decoded)),
}


def bpe_round_trip_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document: number of ids and digests of the ids and of the decoded text."""
    return word_bpe.encode_and_decode(
        read_table(spark, tables, "documents"),
        vocabulary("word_bpe_49k.json"),
        ["doc_id"],
        BPE_DIGESTS,
    )


def byte_bpe_round_trip_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document on the level of bytes: number of ids and digests of the ids and of the decoded bytes."""
    digests = BPE_DIGESTS | {"decoded_sha256": (T.StringType(), lambda ids, decoded: hashlib.sha256(decoded).hexdigest())}
    return byte_bpe.encode_and_decode(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.tiktoken"), ["doc_id"], digests)


def collocations_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Phrases of two to five words that stand together more often than chance, for each language."""
    return collocations.collocations(read_table(spark, tables, "documents"), least=100, longest=5, top=2000)


def _held_out() -> Column:
    """A third of all ids, never used to learn labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels outside the held-out third."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, tables, "labels").where(~_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = page_text.extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: four-word shingles, four bits apart at most."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=4, bits=4)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of the embeddings of equal label with cosine 0.93 or more."""
    return embedding_links.link_vectors(read_table(spark, tables, "embeddings"), threshold=0.93)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, tables, "embeddings")
    return neighbours.nearest(rows.where("vec_id % 100 = 0"), rows, k=10)


def repeats_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Remove what an earlier document already says, string by string of 50 bytes: sizes and a digest of the rest."""
    return repeats.remove_repeats(
        read_table(spark, tables, "documents"),
        {
            "n_bytes": (T.LongType(), lambda data, runs: len(data)),
            "n_removed": (T.LongType(), lambda data, runs: sum(b - a for a, b in runs)),
            "n_spans": (T.LongType(), lambda data, runs: len(runs)),
            "kept_sha256": (T.StringType(), lambda data, runs: hashlib.sha256(repeats.without(data, runs)).hexdigest()),
        },
    )


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Examples (doc_id, domain) of each language: documents that the label table calls good."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def mixing_rates_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document should be seen so that small languages gain in tokens.

    The share of each language is softened by the power 0.8. Beside the rate
    come the document's tokens and its posterior for each language.
    """
    docs = read_table(spark, tables, "documents")
    rates, mix = mixing.document_rates(docs, labelled_languages(docs, read_table(spark, tables, "labels")))
    posteriors = [F.col("domains")[k].alias(f"share_{name}") for k, name in enumerate(mix.names)]
    return rates.select("doc_id", "n_tokens", *posteriors, "rate")
