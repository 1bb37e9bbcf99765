"""Mix documents so that domains reach target shares of all tokens.

A classifier fitted on a labelled table gives each document a probability for
every domain, so a document can belong to several.  Non-negative rates, one a
document, are then fitted by least squares with projected gradient steps: the
tokens that the rates are expected to give each domain approach the targets.
A rate is the number of times to use a document; 1.3 means once, and once more
with probability 0.3.

Everything runs as Spark column functions.  The driver sees only the chosen
words of the classifier and a few sums per domain and step.

Defined results for odd input: a NULL text counts as empty and gets the
domains' prior probabilities; labels that are NULL or have no document are
ignored; repeated rows count as often as they came; NULL ids are kept; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.rows import pack, unpack
from runlens.session import shared_dir


@dataclass(frozen=True)
class DomainModel:
    """A logistic model over the presence of chosen words."""

    domains: list[str]
    bias: list[float]
    weights: dict[str, list[float]]


def _features(text: Column) -> Column:
    """The different words of a text, with marks for its shares of symbols and of capitals."""
    text = F.coalesce(text, F.lit(""))

    def mark(name: str, counted: str) -> Column:
        share = 100 * F.regexp_count(text, F.lit(counted)) / (F.length(text) + 1)
        return F.concat(F.lit(name), F.length(F.bin(share.cast("long"))).cast("string"))

    return F.concat(F.array(mark("#symbols ", "[^\\p{L}\\s.,]"), mark("#capitals ", "\\p{Lu}")),
                    F.split(F.lower(text), "[^\\p{L}]+"))


def fit_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, max_words: int = 300,
                penalty: float = 0.0003) -> DomainModel:
    """Fit the classifier on ``labelled`` (doc_id, domain).

    At most ``max_labelled`` labelled documents, chosen by a hash of their
    ids, are read, and the ``max_words`` words that tell the domains apart
    best are kept; both bound what is broadcast or reaches the driver.  Words
    that more than a fifth of the documents hold are left out, as they tell
    languages apart rather than domains, and so are rare words and those that no domain holds
    three times as often as all documents do.
    """
    chosen = (labelled.where("doc_id is not null and domain is not null").dropDuplicates(["doc_id"])
              .select(F.col("doc_id").alias("id"), "domain").orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    shared_dir(docs.sparkSession)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
            .select("domain", F.array_distinct(_features(F.col("text"))).alias("words")).checkpoint())
    sizes = {r["domain"]: r["n"] for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        return DomainModel([], [], {})
    counts = [F.count(F.when(F.col("domain") == d, 1)) for d in domains]
    shares = [(F.col("n")[i] + 0.5) / (sizes[d] + 1.0) for i, d in enumerate(domains)]
    overall = (F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b) + 0.5) / (total + 1.0)
    gain = sum((F.lit(sizes[d] / total) * (s * F.log(s / overall) + (1 - s) * F.log((1 - s) / (1 - overall)))
                for d, s in zip(domains, shares)), F.lit(0.0))
    words = (rows.select("domain", F.explode("words").alias("word")).groupBy("word").agg(F.array(*counts).alias("n"))
             .where(F.col("word").startswith("#") | (overall.between(0.005, 0.2) & (F.greatest(*shares, F.lit(0.0)) > 3 * overall)))
             .orderBy(F.desc(gain), "word").limit(max_words).collect())
    vocabulary = [r["word"] for r in words]
    if len(domains) == 1 or not vocabulary:
        return DomainModel(domains, [math.log(sizes[d] / total) for d in domains], {})
    known = F.array(*map(F.lit, vocabulary))
    places = F.transform(F.array_intersect("words", known), lambda w: F.array_position(known, w))
    held = F.transform(F.sequence(F.lit(1), F.lit(len(vocabulary))), lambda i: F.array_contains(places, i.cast("long")).cast("double"))
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    # At most ``max_labelled`` short rows: few tasks keep the many passes over them quick.
    fitted = LogisticRegression(family="multinomial", regParam=penalty, standardization=False, maxIter=200).fit(
        rows.select(label.cast("double").alias("label"), array_to_vector(held).alias("features")).coalesce(4))
    by_word = fitted.coefficientMatrix.toArray().T.tolist()
    return DomainModel(domains, fitted.interceptVector.toArray().tolist(), dict(zip(vocabulary, by_word)))


def posteriors(text: Column, model: DomainModel) -> Column:
    """Array of the domains' probabilities, in the order of ``model.domains``."""
    if not model.domains:
        return F.array().cast("array<double>")
    vocabulary = F.array(*map(F.lit, model.weights)) if model.weights else F.array().cast("array<string>")
    present = F.array_intersect(_features(text), vocabulary)
    table = F.array(*(F.array(*map(F.lit, w)) for w in model.weights.values()))
    rows = F.transform(present, lambda w: F.element_at(table, F.array_position(vocabulary, w).cast("int")))
    logs = F.aggregate(rows, F.array(*map(F.lit, model.bias)),
                       lambda total, row: F.zip_with(total, row, lambda a, b: a + b))
    # One array element binds the logs to a name, so that they are computed once.
    return F.transform(F.array(logs), lambda x: F.transform(x, lambda a: 1 / F.aggregate(
        x, F.lit(0.0), lambda total, b: total + F.exp(b - a))))[0]


def rate(chances: Column, pull: list[float]) -> Column:
    """A document's rate: one, less the pull of its domains, but never below zero."""
    if not pull:
        return F.lit(1.0)
    return F.greatest(F.lit(0.0), 1 - sum((chances[i] * p for i, p in enumerate(pull)), F.lit(0.0)))


def fit_rates(scored: DataFrame, domains: list[str], targets: dict[str, float], stay: float = 1e-6) -> list[float]:
    """The pull of each domain that brings the expected token shares to ``targets``.

    ``scored`` has (n_tokens, chances).  Minimised are the squared errors of
    the shares, each relative to its target, plus ``stay`` times the mean
    squared distance of the rates from one, which picks the mildest of all
    rates that do equally well.  A projected gradient step from any rates
    gives ``max(0, 1 - chances . pull)``, where the pull follows from the
    errors alone, so the steps need no state per document.  Their direction
    is scaled by how the domains overlap in the documents still used; this
    ends after a few steps at the optimum, also where the targets are out of
    reach.  Each trial is one scan with a fixed number of sums.
    """
    k = range(len(domains))
    total = float(scored.agg(F.sum("n_tokens")).first()[0] or 0)
    if not domains or not total:
        return []
    # Documents with equal probabilities have equal rates.
    groups = scored.where("n_tokens > 0").groupBy("chances").agg((F.sum("n_tokens") / total).alias("n")).checkpoint()
    wanted = np.array([targets.get(d, 0.0) for d in domains]) / sum(targets.values())

    def measure(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected shares, the domains' overlap in documents that are used, and the mean squared rate."""
        c, n, r = F.col("chances"), F.col("n"), F.col("rate")
        row = groups.withColumn("rate", rate(c, pull.tolist())).agg(
            F.sum(n * r * r), *(F.sum(n * r * c[i]) for i in k),
            *(F.sum(F.when(r > 0, n * c[i] * c[j]).otherwise(0.0)) for i in k for j in k)).first()
        return np.array(row[1:len(k) + 1]), np.array(row[len(k) + 1:]).reshape(len(k), len(k)), row[0]

    pull = np.zeros(len(k))
    shares, overlap, square = measure(pull)
    slack = stay * np.where(wanted > 0, wanted, shares) ** 2 + 1e-15
    height = square / 2
    while True:
        slope = wanted - shares + slack * pull
        step = np.linalg.solve(overlap + np.diag(slack), slope)
        gain, length = slope @ step, 1.0
        while gain * length > 1e-12 * (1 + abs(height)):
            tried = pull - length * step
            shares, overlap, square = measure(tried)
            now = square / 2 + tried @ wanted + slack @ tried**2 / 2
            if now <= height - length * gain / 10:
                break
            length /= 4
        else:
            return pull.tolist()
        pull, height = tried, now


def _tokens(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> tuple[DataFrame, DomainModel, list[float]]:
    """Rates of all documents, with the model and the domains' pull behind them.

    The table has (doc_id, n_tokens, chances, rate); tokens are words here.
    """
    model = fit_domains(docs, labelled)
    scored = docs.select("doc_id", _tokens(F.col("text")).alias("n_tokens"),
                         posteriors(F.col("text"), model).alias("chances")).checkpoint()
    pull = fit_rates(scored, model.domains, targets)
    return scored.withColumn("rate", rate(F.col("chances"), pull)), model, pull


def resample(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with each row repeated, kept or left out by its rate.

    The part of a rate beyond its whole number is decided by a hash of the
    id, so a run can be repeated.
    """
    _, model, pull = mix(docs, labelled, targets)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(rate(posteriors(F.col("text"), model), pull) + chance).cast("int")
    return unpack(docs.select(F.explode(F.array_repeat(pack(docs), copies)).alias("row")), docs)
