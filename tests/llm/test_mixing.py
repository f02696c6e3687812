"""Fitted document rates: never negative, and domain tokens that meet their targets."""

import random

import numpy as np
import pytest

from tidewake.llm import mixing
from tidewake.llm.mixing import document_rates, fit_mix, resampled


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    words = {d: [f"{d}{i}" for i in range(80)] for d in ("en", "fr", "de")}
    rows, labels = [], []
    for i in range(400):
        d = rng.choice(["en"] * 6 + ["fr"] * 3 + ["de"])
        rows.append((i, " ".join(rng.choice(words[d]) for _ in range(rng.randrange(5, 80)))))
        if i % 3:
            labels.append((i, d))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "en1 fr2")], "doc_id long, text string").selectExpr("*", "'x' as rate", "1 as n_tokens")
    return docs, spark.createDataFrame(labels + [(None, "en"), (5, None)], "doc_id long, domain string")


def totals(known, names):
    sums = known.selectExpr(*(f"sum(rate * n_tokens * domains[{k}])" for k in range(len(names)))).first()
    return [x / sum(sums) for x in sums]


def test_expected_tokens_meet_the_targets(corpus):
    docs, labels = corpus
    known, mix = document_rates(docs, labels, {"en": 0.3, "fr": 0.3, "de": 0.4})
    assert mix.names == ["de", "en", "fr"] and known.count() == 403
    assert totals(known, mix.names) == pytest.approx([0.4, 0.3, 0.3], abs=1e-6)
    assert known.selectExpr("min(rate)").first()[0] >= 0
    assert known.where("rate is null").count() == 0


def test_rare_domain_is_learnt_though_the_sample_misses_it(corpus, monkeypatch):
    docs, labels = corpus
    rare = docs.sparkSession.createDataFrame([(5000 + i, "is1 is2 is3 is4") for i in range(3)], "doc_id long, text string")
    monkeypatch.setattr(mixing, "SAMPLE", 20)
    known, mix = document_rates(docs.select("doc_id", "text").union(rare), labels.union(rare.selectExpr("doc_id", "'is'")), {"en": 0.5, "fr": 0.2, "de": 0.2, "is": 0.1})
    assert mix.names == ["de", "en", "fr", "is"]
    assert known.where("doc_id >= 5000").selectExpr("min(domains[3])").first()[0] > 0.5


def test_runs_without_python(corpus):
    known, mix = document_rates(*corpus, keep=("doc_id", "text"))
    plan = resampled(known, mix)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_repeating_keeps_every_document(corpus):
    known, mix = document_rates(*corpus, keep=("doc_id", "text"))
    counts = {r["doc_id"]: r["count"] for r in resampled(known, mix).groupBy("doc_id").count().collect()}
    assert len(counts) == 403 and max(counts.values()) > 1


def test_unknown_domain_and_empty_tables(spark, corpus):
    with pytest.raises(ValueError):
        document_rates(*corpus, {"en": 0.5, "xx": 0.5})
    docs, labels = corpus
    assert document_rates(docs.limit(0), labels)[0].collect() == []
    known, mix = document_rates(docs, labels.limit(0))
    assert mix.names == ["all"] and {round(r["rate"], 9) for r in known.collect()} == {1.0}


def closest_rates(tokens, members, wanted):
    """Plain projected gradient on the squared gap, many small steps."""
    weights = tokens[:, None] * members / tokens.sum()
    rates, ahead, t = np.ones(len(tokens)), np.ones(len(tokens)), 1.0
    length = 1 / np.linalg.norm(weights, 2) ** 2
    for _ in range(100_000):
        moved = np.maximum(0, ahead - length * weights @ (weights.T @ ahead - wanted))
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, rates = moved + (before - 1) / t * (moved - rates), moved
    return weights.T @ rates


@pytest.mark.parametrize("targets", [{"a": 0.8, "b": 0.2}, {"a": 0.05, "b": 0.95}, {"a": 1.0}, {"a": 0.3, "b": 0.3, "c": 0.4}, {"c": 1.0}])
def test_closest_mix_where_domains_overlap(spark, targets):
    rng = np.random.default_rng(4)
    members = rng.dirichlet([3.0, 3.0, 0.5], 300)
    tokens = rng.integers(1, 500, 300)
    known = spark.createDataFrame([(int(n), m.tolist()) for n, m in zip(tokens, members, strict=True)], "n_tokens int, domains array<double>").coalesce(2)
    mix = fit_mix(known, ["a", "b", "c"], targets)
    wanted = np.array([targets.get(d, 0.0) for d in "abc"])
    got = np.array(known.agg(*(mixing.F.sum(mixing.F.col("n_tokens") * mix.rate() * mixing.F.col("domains")[k]) for k in range(3))).first()) / tokens.sum()
    assert mix.gap == pytest.approx((got - wanted).tolist(), abs=1e-6)
    best = closest_rates(tokens, members, wanted)
    assert np.linalg.norm(got - wanted) <= np.linalg.norm(best - wanted) + 5e-4
    assert got == pytest.approx(best, abs=1e-3)


def test_repeating_copes_with_targets_out_of_reach(corpus):
    known, mix = document_rates(*corpus, {"de": 1.0}, keep=("doc_id", "text"))
    assert resampled(known, mix).select("doc_id").distinct().count() == 403
