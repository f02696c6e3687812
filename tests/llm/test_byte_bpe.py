"""Byte-level ids against the ``tiktoken`` library, and exact round trips."""

import os
import random
import time

import pytest
import tiktoken

from tidewake.llm.byte_bpe import PATTERN, byte_bpe, encode_and_decode

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")

TEXTS = [
    "Hello world, it's a test.", "", None, " ", "\n\n  two\n", "naïve café ΣΑΣ", "日本語のテキスト。", "a" * 3000, "x1y22 333 4.5e6",
    "<|endoftext|> is plain text here", "I'VE don't they'll\t\ttabs nbsp   wide　", "\x1c\x1d separators \x85 next",
    "👩‍👩‍👧 emoji 🇫🇷", "ab" * 20_000, "word " * 60_000, "!" * 700, " " * 5_000 + "end",
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe(RANKS).ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "aeinorst ALE,.'’\n\tßİǅΣςé漢字かな١٢" + "\x1f​­<|>0123"
    words = ["".join(rng.choice("theingaorsd") for _ in range(rng.randrange(1, 90))) for _ in range(400)]
    return TEXTS + [" ".join(rng.choices(words, k=20)) for _ in range(200)] + [
        "".join(rng.choice(letters) for _ in range(rng.randrange(120))) for _ in range(600)
    ]


def test_ids_equal_the_library(spark, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as ids", "2 as _text")
    got = {r["doc_id"]: r for r in encode_and_decode(docs.repartition(3), RANKS, ["doc_id", "ids"]).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_pieces_of_every_length_merge_alike(library):
    codec = byte_bpe(RANKS)
    rng = random.Random(5)
    pieces = ["".join(rng.choice("theinga") for _ in range(n)).encode() for n in range(1, 400)]
    assert codec.merge(pieces) == [tuple(library._core_bpe.encode_single_piece(p)) for p in pieces]
    assert [codec._merge_long(p) for p in pieces if p not in codec.ranks] == [
        tuple(library._core_bpe.encode_single_piece(p)) for p in pieces if p not in codec.ranks
    ]


def test_long_runs_take_no_quadratic_time():
    codec = byte_bpe(RANKS)
    begin = time.monotonic()
    (ids,) = codec.encode_many([" " * 1_000_000])
    assert codec.decode(ids) == b" " * 1_000_000
    assert time.monotonic() - begin < 30


def test_no_rows(spark):
    assert encode_and_decode(spark.createDataFrame([], "doc_id int, text string"), RANKS, ["doc_id"]).count() == 0
