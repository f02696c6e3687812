"""Collocations against a plain count over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewake.llm import collocations
from tidewake.llm.collocations import count_tiles


def plain(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for n in range(1, min(longest, len(words) - i) + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["Alpha", "beta", "GAMMA", "délta", "ep-silon", "É", "zeta", "eta", "x", "yy"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + rng.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ","]) for w in rng.choices(words, weights, k=n))
    made = [(rng.choice(["en", "de", None, "und"]), text(rng.randrange(60))) for _ in range(300)]
    made += [("en", "one fixed phrase of many words here")] * 30 + [("fr", None), ("fr", ""), ("de", "x " * 500), ("de", ",. \n\t"), ("fr", "seul")]
    return made


@pytest.mark.parametrize("ranked", [1 << 18, 16, 1])
def test_equals_a_plain_count(spark, rows, ranked):
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as f", "'a' as phrase").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=12, longest=5, top=70, ranked=ranked).collect())
    assert got == plain(rows, 12, 5, 70)


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.3, 200_000), 1 << 17).astype(np.int64)
    ids[::97] = 1 << 62 | 5
    expected = Counter(zip(ids[:-1].tolist(), ids[1:].tolist(), strict=True))
    for dense in (100, 1 << 40):
        left, right, n = count_tiles(ids[:-1], ids[1:], dense=dense)
        assert dict(zip(zip(left.tolist(), right.tolist(), strict=True), n.tolist(), strict=True)) == expected


def test_products_beyond_64_bits(spark):
    rows = [(10**12, 10**13, [10**12 + 7, 10**12], [10**12 + 9, 10**12])]
    df = spark.createDataFrame(rows, "f long, n long, starts array<long>, ends array<long>")
    cut = df.selectExpr(f"{collocations._weakest_cut(2)} as cut").first()["cut"]
    assert cut["score"] == 1000 * 10**25 // ((10**12 + 7) * (10**12 + 9))


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stored_rows_are_short_and_cut_no_phrase():
    rng = np.random.default_rng(3)
    for kind in (np.int32, np.int64):
        ids = rng.integers(-1, 9, 300_000).astype(kind)
        ids[-1] = -1
        rows = collocations._rows_of_ids(ids)
        assert b"".join(rows.to_pylist()) == ids.tobytes()
        words = [np.frombuffer(row, kind) for row in rows.to_pylist()]
        assert all(w[-1] == -1 for w in words) and max(map(len, words)) < 2 * collocations.ROW + 100
