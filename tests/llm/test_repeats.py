"""Removal of repeated byte strings against a table of all strings."""

import random

import pytest

from tidewake.llm.repeats import LENGTH, remove_repeats


def expected(rows):
    data = [(float("inf") if d is None else d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, b in data:
        for i in range(len(b) - LENGTH + 1):
            s = b[i : i + LENGTH]
            first[s] = min(first.get(s, d), d)
    out = []
    for d, b in data:
        gone = set()
        for i in range(len(b) - LENGTH + 1):
            if first[b[i : i + LENGTH]] < d:
                gone.update(range(i, i + LENGTH))
        out.append((d, bytes(c for i, c in enumerate(b) if i not in gone)))
    return sorted(out)


def check(spark, rows, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = sorted((float("inf") if r["doc_id"] is None else r["doc_id"], bytes(r["kept"])) for r in remove_repeats(docs).collect())
    assert got == expected(rows)


@pytest.mark.parametrize("seed", range(4))
def test_random_mixtures_of_shared_pieces(spark, seed):
    rng = random.Random(seed)
    letters = "ab" if seed == 0 else "abcdefgh é漢"
    pieces = ["".join(rng.choice(letters) for _ in range(rng.choice([5, 30, 49, 50, 51, 80, 300]))) for _ in range(25)]
    rows = []
    for i in range(80):
        parts = [rng.choice(pieces) if rng.random() < 0.6 else "".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(rng.randrange(8))]
        rows.append((i, "".join(parts)))
    rng.shuffle(rows)
    check(spark, rows)


def test_odd_rows(spark):
    text = "The same long sentence stands in many documents, word for word, again and again."
    rows = [(1, text), (1, text), (2, text[:49]), (3, text[5:55]), (4, "x" + text + "y"), (5, None), (6, ""), (None, text), (None, text), (7, "a" * 500), (8, "a" * 700), (9, "a" * 49)]
    check(spark, rows)
    check(spark, rows, 12)


def test_long_text_and_empty_table(spark):
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefghij ") for _ in range(600_000))
    rows = [(1, long[1000:1100]), (2, long), (3, long[300_000:300_200] + "tail")]
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: long[1000:1100], 2: long[:1000] + long[1100:], 3: "tail"}
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
