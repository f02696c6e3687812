"""Score texts for toxic passages.

Every word has a weight: its log-odds between toxic and clean labelled texts
under a Dirichlet prior in proportion to the words' overall use. A linear scan
(Ruzzo and Tompa) finds all maximal runs of words whose weights sum highest.
The chance that clean text of the same length holds a run so heavy follows an
extreme-value law; the evidence of all runs together becomes a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches

#: Letters by which rare words are taken together.
STEM = 5
_WORDS = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _WORDS.findall((text or "").lower())


def stem(word: str) -> str:
    """Beginning of a word, for words too rare to have a weight of their own."""
    return word[:STEM] + "-"


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and the constants that turn run scores into a probability."""

    weights: dict[str, float]  # words whose use differs surely; all others weigh -drift
    drift: float
    decay: float  # of the extreme-value law
    scale: float
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, tokens: list[str]) -> list[tuple[int, int, float]]:
        """All maximal scoring runs as (first word, end exclusive, score); a word weighs wherever it stands."""
        weight = self.weights.get
        weights = {t: w for t in set(tokens) if (w := weight(t) or weight(stem(t)))}
        if max(weights.values(), default=0) <= 0:
            return []
        runs: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum through, nearest lower run
        total = 0.0
        for i, token in enumerate(tokens):
            w = weights.get(token, -self.drift)
            before, total = total, total + w
            if w <= 0:
                continue
            start, j = i, len(runs) - 1
            while True:
                # The nearest earlier run that starts lower; each run knows its own, so none between is looked at.
                while j >= 0 and runs[j][2] >= before:
                    j = runs[j][4]
                if j < 0 or runs[j][3] >= total:
                    runs.append((start, i + 1, before, total, j))
                    break
                start, _, before, _, lower = runs[j]
                del runs[j:]
                j = lower
        return [(a, b, r - l) for a, b, l, r, _ in runs]

    def evidence(self, tokens: list[str]) -> float:
        """Evidence of all runs together: minus the log of each one's chance in clean text, summed and put on a log scale."""
        total = 0.0
        for _, _, score in self.passages(tokens):
            expected = self.scale * len(tokens) * math.exp(-self.decay * score)
            total -= math.log(max(-math.expm1(-expected), 1e-300))
        return math.log1p(total)

    def score(self, text: str | None) -> float:
        z = self.slope * self.evidence(words(text)) + self.offset
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, z))))


def word_counts(texts: DataFrame) -> DataFrame:
    """Toxic and clean rows of (text, toxic) that hold each word."""
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("toxic", T.LongType()), T.StructField("clean", T.LongType())])

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        uses: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            found = set(words(text.as_py()))
            uses[toxic].update(found | set(map(stem, found)))
        found = list(uses[0].keys() | uses[1].keys())
        return {"word": found, "toxic": [uses[1][w] for w in found], "clean": [uses[0][w] for w in found]}

    return map_batches(texts, schema, work).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, surely: float = 3.0, drift: float = 0.05
) -> ToxicityModel:
    """Learn from documents whose ``doc_id`` has a 0/1 ``toxic`` label.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id; a document labelled twice counts as toxic if either label says so.
    Copies of a text count once, and so do repeats of a word in a text. A word's
    weight is its log-odds less ``surely`` standard deviations; words with
    nothing left get no weight of their own. Without toxic or without clean examples no word
    does, and every text scores the same.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).cache()
    counts = word_counts(texts).cache()
    n_toxic, n_clean = (int(n or 0) for n in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not n_toxic or not n_clean:
        return ToxicityModel({}, drift, 1.0, 1.0, 1.0, math.log((n_toxic + 1) / (n_clean + 1)))
    prior = float(n_toxic)
    a = prior * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    t, c = F.col("toxic") + a, F.col("clean") + a
    odds = F.log(t / (n_toxic + prior - t)) - F.log(c / (n_clean + prior - c))
    sure = counts.select(
        "word",
        (F.signum(odds) * (F.abs(odds) - surely * F.sqrt(1 / t + 1 / c))).alias("odds"),
        (c / (n_clean + prior)).alias("share"),
    ).where(F.abs(odds) > surely * F.sqrt(1 / t + 1 / c))
    found = sure.collect()  # bounded by the words of the sample
    weights = {r["word"]: r["odds"] for r in found}
    decay, scale = extreme_value_law([(r["odds"], r["share"]) for r in found], drift)
    model = ToxicityModel(weights, drift, decay, scale)
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("toxic", T.IntegerType())])
    points = map_batches(
        texts,
        schema,
        lambda b: {"x": [model.evidence(words(v.as_py())) for v in b.column(0)], "toxic": b.column(1)},
    ).toPandas()  # two numbers for each document of the sample
    texts.unpersist()
    counts.unpersist()
    slope, offset = logistic(points["x"].to_numpy(), points["toxic"].to_numpy())
    return ToxicityModel(weights, drift, decay, scale, slope, offset)


def extreme_value_law(weights: list[tuple[float, float]], drift: float) -> tuple[float, float]:
    """Decay and scale of the law for run scores, from (weight, share of clean words) pairs."""
    w = np.array([x[0] for x in weights] + [-drift])
    p = np.array([x[1] for x in weights])
    p = np.append(p, max(1e-9, 1 - p.sum()))
    if not (w > 0).any():
        return 1.0, 1.0
    low, high = 0.0, 1.0
    while (p * np.exp(high * w)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (p * np.exp(middle * w)).sum() < 1 else (low, middle)
    decay = max(high, 1e-3)
    return decay, float((p * np.exp(decay * w))[w > 0].sum())


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic fit; the slope is never negative."""
    spread = x.std() or 1.0
    rows = np.column_stack([x / spread, np.ones(len(x))])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ b, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), rows.T @ (y - p) - 0.01 * b)
        b += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return max(float(b[0]), 0.0) / spread, float(b[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a reader would call the whole text toxic.

    Null and empty texts get the score of a text without toxic words. Rows and
    other columns are kept; a ``score`` column of the input is replaced.
    """
    keep = [c for c in docs.columns if c != "score"]
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("score", T.DoubleType())])
    at = keep.index("text")
    return map_batches(
        docs.select(*keep),
        schema,
        lambda b: {c: b.column(i) for i, c in enumerate(keep)} | {"score": [model.score(t.as_py()) for t in b.column(at)]},
    )
