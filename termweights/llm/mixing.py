"""Mix documents so that their domains reach target shares of the tokens.

A classifier learned from a labelled table gives every document a probability
for each domain. Each document then gets a rate, the number of times it is
expected in the mixture, so that the expected tokens of every domain match
the targets. The rates come from projected gradient steps on the squared
misses; a step needs only sums over the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored


#: Every word has one of these columns by its hash, so none is left out and the model's size is fixed.
COLUMNS = 1 << 18


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _columns(words: list[bytes]) -> np.ndarray:
    return np.unique(np.fromiter(map(zlib.crc32, set(words)), np.int64) % COLUMNS)


@dataclass
class DomainClassifier:
    """Softmax regression on which words a text holds."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, words: list[bytes]) -> np.ndarray:
        return _softmax(self.bias + self.weights[_columns(words)].sum(0))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True, initial=-np.inf))
    return e / e.sum(-1, keepdims=True)


def _regress(row: np.ndarray, word: np.ndarray, domain: np.ndarray, n_words: int, n_domains: int, steps: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by full-batch Adam; (row, word) lists which texts hold which words."""
    n, theta = len(domain), np.zeros((n_words + 1, n_domains))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    truth = np.eye(n_domains)[domain]
    # Rare domains weigh as much as their share; the bias starts there.
    theta[-1] = np.log(np.maximum(truth.mean(0), 1e-6))
    for step in range(1, steps + 1):
        score = np.stack([np.bincount(row, theta[word, k], n) for k in range(n_domains)], 1) + theta[-1]
        miss = (_softmax(score) - truth) / n
        slope = np.vstack([np.stack([np.bincount(word, miss[row, k], n_words) for k in range(n_domains)], 1), miss.sum(0)])
        slope[:-1] += decay * theta[:-1] / n_domains
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], theta[-1]


def fit_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = 6000) -> DomainClassifier:
    """Learn from `docs (doc_id, text)` and `labelled (doc_id, domain)`.

    At most `max_labelled` labelled documents, picked by a hash of their id,
    are used. Nulls are left out; a document with several domains takes the
    first by name.
    """
    bound_batches(docs.sparkSession)
    chosen = (
        labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("_domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = stored(docs.where("doc_id is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "labelled-texts")
    columns = F.pandas_udf(lambda texts: texts.map(lambda text: _columns(_words(text)).astype("<i4").tobytes(), na_action=None), "binary")
    rows = texts.select("doc_id", "_domain", columns("text").alias("columns")).orderBy("doc_id").collect()
    domains = sorted({row["_domain"] for row in rows})
    if not domains:
        return DomainClassifier([], np.zeros((COLUMNS, 0)), np.zeros(0))
    column = [np.frombuffer(row.columns, "<i4") for row in rows]
    own = np.repeat(np.arange(len(rows)), [len(x) for x in column])
    domain = np.array([domains.index(row["_domain"]) for row in rows])
    used, place = np.unique(np.concatenate(column), return_inverse=True)
    weights, bias = _regress(own, place, domain, len(used), len(domains))
    spread = np.zeros((COLUMNS, len(domains)))
    spread[used] = weights
    return DomainClassifier(domains, spread, bias)


def with_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add `n_tokens`, the words of `text`, and `domains`, the probability of each of the classifier's domains."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def predict(texts: pd.Series) -> pd.DataFrame:
        words = texts.map(_words, na_action=None)
        return pd.DataFrame({"n_tokens": words.map(len), "domains": words.map(shared.value.probabilities)})

    read = F.pandas_udf(predict, "n_tokens long, domains array<double>")
    return docs.withColumn("_read", read("text")).withColumns({"n_tokens": F.col("_read.n_tokens"), "domains": F.col("_read.domains")}).drop("_read")


def _descend(documents: DataFrame, p: list[Column], rate: Column, free: Column, wanted: np.ndarray, whole: int, tolerance: float, max_steps: int) -> tuple[Column, float]:
    """Move the rates of `free` documents until the expected tokens of all domains are `wanted`; also by how much a document surely of domain `whole` moved."""
    moved, n = 0.0, F.col("n_tokens")
    products = [(i, j) for i in range(len(p)) for j in range(i, len(p))]
    for _ in range(max_steps):
        at = documents.select("n_tokens", "domains", rate.alias("_rate"), free.alias("_free"))
        moves = F.when(F.col("_free") & (F.col("_rate") > 0), n).otherwise(0)
        sums = at.agg(*(F.sum(n * F.col("_rate") * x) for x in p), *(F.sum(moves * p[i] * p[j]) for i, j in products)).first()
        miss = wanted - np.array(sums[: len(p)])
        if np.abs(miss).max() <= tolerance * wanted.sum():
            break
        curve = np.zeros((len(p), len(p)))
        for (i, j), value in zip(products, sums[len(p) :]):
            curve[i, j] = curve[j, i] = value
        # The gradient in the scale where all domains' misses shrink alike.
        step = np.linalg.lstsq(curve, miss, rcond=1e-10)[0]
        change = reduce(Column.__add__, (x * F.lit(float(s)) for x, s in zip(p, step)))
        rate = F.greatest(F.lit(0.0), rate + F.when(free, change).otherwise(0.0))
        moved += float(step[whole])
    return rate, moved


def fit_rates(
    documents: DataFrame, domains: list[str], targets: Mapping[str, float], whole: str, near: float = 0.2, tolerance: float = 1e-4, max_steps: int = 40
) -> Callable[[DataFrame], DataFrame]:
    """A function that adds each document's `rate`, such that domains reach `targets`.

    `documents` has `n_tokens` and `domains`. `targets` are shares of the
    mixture. Its size is such that a document that is surely of the domain
    `whole` is taken once. Rates within `near` of one are then set to one, so
    that doubts about documents of the main domain neither lose nor repeat any,
    and the others are fitted again to make up the difference. Domains that
    hold no tokens are left out and the other targets rescaled. If no rates
    reach the targets, the last, closest ones are used.
    """
    p = [F.col("domains")[k] for k in range(len(domains))]
    held = documents.agg(*(F.sum(F.col("n_tokens") * x) for x in p)).first() if domains else ()
    used = [k for k, name in enumerate(domains) if targets.get(name, 0) > 0 and (held[k] or 0) > 1e-6]
    if whole not in [domains[k] for k in used]:
        return lambda df: df.withColumn("rate", F.lit(1.0))
    share = np.array([targets[domains[k]] if k in used else 0.0 for k in range(len(domains))])
    k = domains.index(whole)
    wanted = share / share[k] * held[k]
    first, moved = _descend(documents, p, F.lit(1.0), F.lit(True), wanted, k, tolerance, max_steps)
    scale = max(0.0, 1 + moved) or 1.0
    settled = F.abs(F.col("_first") - 1) <= near
    start = F.when(settled, 1.0).otherwise(F.col("_first"))
    last, _ = _descend(documents.withColumn("_first", first / scale), p, start, ~settled, wanted / scale, k, tolerance, max_steps)
    return lambda df: df.withColumn("_first", first / scale).withColumn("rate", last).drop("_first")


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], whole: str) -> DataFrame:
    """Every row of `docs` with `n_tokens`, `domains` (probabilities by name) and its `rate` in the mixture.

    Null and empty texts have no tokens and get the rate of a text that holds
    no known word. Without labelled documents every rate is 1. Same-named
    columns are replaced.
    """
    classifier = fit_domains(docs, labelled)
    read = stored(with_domains(docs, classifier), "document-domains")
    with_rates = fit_rates(read, classifier.domains, targets, whole)
    named = F.map_from_arrays(F.array(*map(F.lit, classifier.domains)).cast("array<string>"), F.col("domains"))
    return with_rates(read).withColumn("domains", named)


def draw(mixed: DataFrame) -> DataFrame:
    """Take each row of a mixture as often as its `rate` says; a hash of the row settles the fraction, so reruns agree."""
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")
