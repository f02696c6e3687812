"""Token ids against the ``tokenizers`` library, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tidewake.llm import token_files
from tidewake.llm.token_files import CHECKSUM, IDS, library_encoder, read_token_files, write_token_files
from tidewake.llm.word_bpe import encode_and_decode, word_bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")

TEXTS = [
    "Hello world, it's a test.", "", None, " ", "\n\n  two\n", "naïve café ΣΑΣ ΟΔΟΣ", "日本語のテキスト。", "a" * 700, "x1y22 333 4.5e6",
    "<|endoftext|> inside <|startoftext|>text <", "I'VE don't they'll\t\ttabs   nbsp   wide　", "é composed ﬁ İstanbul",
    "\x1c\x1d separators \x85 next", "👩‍👩‍👧 emoji 🇫🇷", "ab" * 20_000, "supercalifragilisticexpialidocious " * 50, "​zero‍", "__init__(self):\r\n  pass",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "aeinorst ALE,.'’\n\tßİǅΣςé漢字かな١٢" + "\x1f ­<|>0123"
    return TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(120))) for _ in range(600)]


def test_word_ids_equal_the_library(spark, texts):
    reference = Tokenizer.from_file(WORDS)
    reference.no_truncation()
    reference.no_padding()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as ids")
    got = {r["doc_id"]: r for r in encode_and_decode(docs.repartition(3), WORDS, ["doc_id"]).collect()}
    for i, t in enumerate(texts):
        ids = reference.encode(t or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids, repr(t)[:80]
        assert got[i]["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_long_words_merge_like_short_ones():
    codec = word_bpe(WORDS)
    rng = random.Random(5)
    for _ in range(200):
        word = "".join(rng.choice("theinga") for _ in range(rng.randrange(2, 60)))
        assert codec.merge([word])[0] == codec._merge_long(word.encode())


def test_token_files_round_trip(spark, texts, scratch):
    reference = Tokenizer.from_file(BYTES)
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)] + [(7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{scratch}/ids", BYTES).write.parquet(f"{scratch}/files")
    files = spark.read.parquet(f"{scratch}/files")
    got = read_token_files(files, f"{scratch}/ids", {**IDS, **CHECKSUM}).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted(d for d, _ in rows)
    start = 0
    left = {}
    for d, t in rows:
        left.setdefault(d, []).append([*reference.encode(t or "", add_special_tokens=False).ids, 0])
    for r in got:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"])
        assert r["ids"] in left[r["doc_id"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    some = read_token_files(files, f"{scratch}/ids", only={7, 14}).collect()
    assert sorted(r["doc_id"] for r in some) == [7, 7, 14]


def test_long_white_space_is_encoded_like_other_text():
    text = " " * 1_000_000 + "end\n" + "\t" * 50_000
    assert library_encoder(BYTES).encode(text).tolist() == Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids


def test_addresses_of_object_stores():
    class Store:
        @staticmethod
        def from_uri(uri):
            return uri, ""

    with pytest.MonkeyPatch.context() as m:
        m.setattr(token_files.fs, "FileSystem", Store)
        assert token_files._store("s3a://bucket/ids")[0] == "s3://bucket/ids"
        assert token_files._store("/shared/ids")[0] == "/shared/ids"


def test_any_reader_can_decompress_a_file_and_damage_is_noticed(spark, scratch):
    docs = spark.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string").coalesce(1)
    write_token_files(docs, f"{scratch}/ids", BYTES).write.parquet(f"{scratch}/files")
    path = spark.read.parquet(f"{scratch}/files").first()["path"]
    data = bytearray(open(path, "rb").read())
    plain = zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read()
    ids = Tokenizer.from_file(BYTES)
    assert np.frombuffer(plain, "<u2").tolist() == [*ids.encode("one text").ids, 0, *ids.encode("another text").ids, 0]
    data[10] ^= 1
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        read_token_files(spark.read.parquet(f"{scratch}/files"), f"{scratch}/ids").collect()


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, f"{scratch}/ids", BYTES).write.parquet(f"{scratch}/files")
    assert read_token_files(spark.read.parquet(f"{scratch}/files"), f"{scratch}/ids").collect() == []
    assert encode_and_decode(empty, WORDS, ["doc_id"]).collect() == []
