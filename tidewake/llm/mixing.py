"""Weigh documents so that domains reach target shares of the tokens.

A document belongs to domains softly: a classifier learnt from labelled examples
gives its posterior for each. Its rate, how often it should be seen, is fitted by
projected-gradient least squares: the expected tokens of each domain, summed over
all documents, come as close to the targets as rates that are never negative
allow. Everything runs as DataFrame operations; each step of the fit sums a few
numbers over all documents, and the rates follow from as many multipliers as
there are domains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewake.workspace import run_dir

#: Labelled examples the classifier learns from, and how many each domain has at least if there are so many.
SAMPLE = 20_000
EACH = 100
#: Partitions that they are dealt to while it learns.
PARTS = 12
#: Features that words are hashed to.
FEATURES = 1 << 12
#: Groups that the ids of one domain are dealt to when examples are chosen, so that no task ranks them all.
DEALT = 64
#: Weight of staying near rate one beside the squared gap; it decides between equally close mixes.
CALM = 1e-9
#: Steps after which a fit that still moves is an error.
STEPS = 200
#: Largest factor by which rates are raised so that no document is left out.
RAISED = 16.0


def with_domains(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add ``n_tokens`` (words) and ``domains`` (one posterior for each domain) to documents.

    ``labelled`` has doc_id and domain. ``SAMPLE`` of its ids, chosen by a hash,
    are used, and further ones of rare domains, so that none is left out; an id
    with several domains counts for the first in order. With one domain or none
    all documents belong to one.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    ids = labelled.where("domain is not null and doc_id is not null").groupBy("doc_id").agg(F.min(F.col("domain").cast("string")).alias("domain")).cache()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    each = ids.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(DEALT)))
    for groups in (["domain", "_part"], ["domain"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        each = each.withColumn("_place", place).where(F.col("_place") <= EACH).drop("_place")
    each = each.drop("_part")
    chosen = ids.orderBy(*order).limit(SAMPLE).union(each).distinct()
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", tokens.alias("_tokens")).repartition(PARTS).cache()
    names = [r["domain"] for r in examples.groupBy("domain").count().orderBy("domain").collect()]
    ids.unpersist()
    counted = docs.drop("n_tokens", "domains").withColumn("_tokens", tokens)
    if len(names) < 2:
        examples.unpersist()
        return counted.select("*", F.size("_tokens").alias("n_tokens"), F.array(F.lit(1.0)).alias("domains")).drop("_tokens"), names or ["all"]
    hashing = HashingTF(numFeatures=FEATURES, inputCol="_tokens", outputCol="_counts")
    share = Normalizer(p=1.0, inputCol="_counts", outputCol="_shares")
    indexer = StringIndexer(inputCol="domain", outputCol="_domain", stringOrderType="alphabetAsc").fit(examples)
    learner = LogisticRegression(featuresCol="_shares", labelCol="_domain", probabilityCol="_posterior", maxIter=50, regParam=1e-4)
    model = Pipeline(stages=[hashing, share, learner]).fit(indexer.transform(examples))
    examples.unpersist()
    known = model.transform(counted)
    return (
        known.select(*[c for c in counted.columns if c != "_tokens"], F.size("_tokens").alias("n_tokens"), vector_to_array("_posterior").alias("domains")),
        list(indexer.labels),
    )


@dataclass(frozen=True)
class Mix:
    """A fitted mixture: the rate of a document falls by the multipliers of its domains.

    ``gap`` is how far each domain's expected share of the tokens lies above its
    target; it is zero where the targets can be reached.
    """

    names: list[str]
    base: float
    multipliers: list[float]
    gap: list[float]

    def rate(self, domains: str = "domains") -> Column:
        pull = sum((F.col(domains)[k] * F.lit(float(m)) for k, m in enumerate(self.multipliers)), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.lit(float(self.base)) - pull)

    def at_least_once(self) -> Mix:
        """The same shares with more tokens, so that no document's rate is below one.

        Rates grow by the factor ``RAISED`` at most; documents of domains that
        would need more stay below one.
        """
        least = max(min((self.base - m for m in self.multipliers), default=1.0), 1 / RAISED)
        return Mix(self.names, self.base / least, [m / least for m in self.multipliers], self.gap)


def softened(totals: np.ndarray, power: float) -> np.ndarray:
    """Target shares in proportion to a power of the present ones: below 1 they favour small domains."""
    shares = totals**power
    return shares / shares.sum()


def fit_mix(known: DataFrame, names: list[str], targets: dict[str, float] | None = None, power: float = 0.8) -> Mix:
    """Fit rates for documents with ``n_tokens`` and ``domains``.

    ``targets`` gives the wanted share of tokens by domain, zero where left out;
    without it the present shares are softened by ``power``. The whole is to keep
    its number of tokens. Targets out of reach give the closest mix, with the gap
    that remains. A target for a domain without tokens is an error.
    """
    k = range(len(names))
    n = F.col("n_tokens")
    member = [F.col("domains")[i] for i in k]
    sums = known.agg(*(F.sum(n * member[i]) for i in k)).first()
    totals = np.array([x or 0.0 for x in sums])
    whole = totals.sum()
    if not whole:
        return Mix(names, 1.0, [0.0 for _ in k], [0.0 for _ in k])
    shares = softened(totals, power) if targets is None else np.array([targets.get(d, 0.0) for d in names])
    if targets is not None and (set(targets) - set(names) or shares.sum() <= 0 or ((shares > 0) & (totals <= 0)).any()):
        raise ValueError(f"targets must be for domains with tokens: {names}")
    wanted = shares / shares.sum()

    def measured(multipliers: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Height, slope and curvature of the convex function that is lowest at the fitted multipliers."""
        rate = Mix(names, 1.0, multipliers.tolist(), []).rate()
        kept = n * (rate > 0).cast("double")
        pairs = [(i, j) for i in k for j in k if i <= j]
        row = known.agg(
            F.sum(n * rate * rate), *(F.sum(n * rate * member[i]) for i in k), *(F.sum(kept * member[i] * member[j]) for i, j in pairs)
        ).first()
        values = np.array(row, dtype=float) / whole
        curve = np.diag(np.full(len(names), CALM))
        for (i, j), value in zip(pairs, values[1 + len(names) :], strict=True):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        height = values[0] / 2 + wanted @ multipliers + CALM / 2 * multipliers @ multipliers
        return height, wanted - values[1 : 1 + len(names)] + CALM * multipliers, curve

    # Rates are one minus the gathered gradients of the squared gap, cut off at zero. Scaling
    # a step by the curvature over the documents not cut off keeps steps from zigzagging.
    multipliers = np.zeros(len(names))
    height, slope, curve = measured(multipliers)
    for _ in range(STEPS):
        if np.abs(slope).max() < 1e-10:
            break
        step, length = -np.linalg.solve(curve, slope), 1.0
        while True:
            moved = multipliers + length * step
            now = measured(moved)
            if now[0] <= height + 1e-4 * length * (slope @ step) or length < 1e-9:
                break
            length /= 4
        if length < 1e-9:
            # Rounding hides any further descent.
            break
        multipliers, (height, slope, curve) = moved, now
    else:
        raise RuntimeError("the rates have not settled")
    return Mix(names, 1.0, multipliers.tolist(), (CALM * multipliers - slope).tolist())


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, keep: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, Mix]:
    """Documents (columns ``keep``) with n_tokens, domains and their fitted ``rate``.

    Null and empty texts have no tokens; they get the rate of their posterior
    and do not move the fit. Targets out of reach give the closest mix; the
    result's ``gap`` says what is missing. Repeated rows count each time. Columns named
    n_tokens, domains or rate are replaced.
    """
    keep = tuple(c for c in keep if c not in ("n_tokens", "domains", "rate"))
    known, names = with_domains(docs.select(*dict.fromkeys((*keep, "doc_id", "text"))), labelled)
    stored = run_dir(docs.sparkSession, "mixing")
    known.select(*keep, "n_tokens", "domains").write.parquet(stored)
    known = docs.sparkSession.read.parquet(stored)
    mix = fit_mix(known, names, targets)
    return known.withColumn("rate", mix.rate()), mix


def resampled(known: DataFrame, mix: Mix, seed: int = 0) -> DataFrame:
    """Repeat documents by their rates, none less than once, whatever its rate.

    The fraction of a rate decides by a hash of the text and id whether one more
    copy is due, so a repeated run gives the same rows.
    """
    rate = mix.at_least_once().rate()
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    # Rounding must not cost a document whose rate is one.
    copies = F.greatest(F.lit(1), F.floor(rate + 1e-9 + chance).cast("int"))
    return known.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy", "n_tokens", "domains", "rate")
