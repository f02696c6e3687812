"""Toxic passages by definition, and accuracy on rows not learnt from."""

import random
import time

from tidewake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, words


def best_runs(weights):
    """All maximal scoring runs: the heaviest run (shortest first), then the same left and right of it."""
    def split(a, b):
        best = None
        for i in range(a, b):
            total = 0.0
            for j in range(i, b):
                total += weights[j]
                if total > 1e-12 and (best is None or total > best[0] + 1e-12 or (abs(total - best[0]) <= 1e-12 and j + 1 - i < best[2] - best[1])):
                    best = (total, i, j + 1)
        return [] if best is None else [*split(a, best[1]), (best[1], best[2], best[0]), *split(best[2], b)]

    return split(0, len(weights))


def test_linear_scan_finds_all_maximal_runs():
    rng = random.Random(2)
    for _ in range(200):
        values = [rng.uniform(-2, 2) for _ in range(rng.randrange(1, 25))]
        tokens = [f"w{chr(97 + i)}" for i in range(len(values))]
        model = ToxicityModel(dict(zip(tokens, values, strict=True)), 0.05, 1.0, 1.0)
        got = model.passages(tokens)
        want = best_runs(values)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want, strict=True))


def test_time_grows_with_length():
    # One heavy word in 26, so that no run takes in an earlier one.
    tokens = ["heavy", *["calm"] * 25] * 16_000
    begin = time.monotonic()
    assert len(ToxicityModel({"heavy": 1.0}, 0.05, 1.0, 1.0).passages(tokens)) == 16_000
    assert time.monotonic() - begin < 5


def corpus(n):
    # Invented words stand for insults; nothing here is real speech.
    rng = random.Random(8)
    calm, rude = [f"calm{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], [f"grob{chr(97 + i)}" for i in range(20)]
    rows, labels = [], []
    for i in range(n):
        text = [rng.choice(calm) for _ in range(rng.randrange(5, 200))]
        toxic = int(rng.random() < 0.25)
        if toxic:
            at = rng.randrange(len(text))
            text[at:at] = [rng.choice(rude) for _ in range(6)]
        elif rng.random() < 0.1:
            text.append(rng.choice(rude))
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = corpus(900)
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], "doc_id long, text string").selectExpr("*", "0 as score")
    table = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, table.where("doc_id % 3 <> 1 or doc_id is null"))
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    held = [(got[i], y) for i, y in labels if i % 3 == 1]
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    assert sum((s >= 0.7) == y for s, y in held) >= 0.95 * len(held)
    assert got[5000] == got[5001] < 0.5


def test_late_passage_counts_though_its_words_stood_earlier(spark):
    rows, labels = corpus(900)
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    calm = " ".join(text for (_, text), (_, toxic) in zip(rows, labels, strict=True) if not toxic and "grob" not in text).split()
    rude = [f"grob{chr(97 + i)}" for i in range(6)]  # invented, as above
    apart = [w for i, word in enumerate(rude) for w in [word, *calm[300 * i : 300 * i + 300]]]
    assert model.score(" ".join(apart)) < 0.5
    assert model.score(" ".join(apart + rude + calm[:100])) >= 0.7
    found = max(model.passages(apart + rude + calm[:100]), key=lambda run: run[2])
    assert found[:2] == (len(apart), len(apart) + len(rude))


def test_without_examples_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "c")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r["score"] for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_words():
    assert words("It's FINE, 2 naïve_words") == ["it", "s", "fine", "naïve", "words"] and words(None) == []
