"""Toxic documents found by a chain of linear classifiers.

The categories (for example low quality, then toxic) are predicted one after the other; each classifier also sees the
probabilities that the earlier ones gave.  In training these come from models that have not seen the document
(out-of-fold predictions), so that a later classifier does not trust them more than they deserve.

Features are the words of a text, their first letters (so that inflected and compound forms share one) and runs of
punctuation.  Counts over the labelled sample keep those that go with a category more than chance explains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
PREFIXES = (3, 4, 5, 6)


def features_of(token: str) -> list[str]:
    """The token and its longer first parts, marked by ``*``."""
    return [token, *(token[:n] + "*" for n in PREFIXES if len(token) > n)]


def tokens_of(text: str | None) -> set[str]:
    return set(TOKEN.findall((text or "").lower()))


@dataclass(frozen=True)
class ChainSettings:
    """``sample_docs`` bounds the labelled documents that are learned from, ``max_features`` the model's size."""

    sample_docs: int = 10_000
    max_features: int = 5_000
    least_docs: int = 5
    least_deviation: float = 6.0
    folds: int = 3
    steps: int = 300
    penalty: float = 2e-5


@dataclass
class Chain:
    """Linear models in their order: ``weights[k]`` for the features, then the earlier categories, then a constant."""

    categories: tuple[str, ...]
    features: dict[str, int]
    weights: list[np.ndarray]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def present(self, text: str | None) -> list[int]:
        """Numbers of the features that the text has."""
        found: set[int] = set()
        for token in tokens_of(text):
            ids = self.known.get(token)
            if ids is None:
                ids = tuple(self.features[f] for f in features_of(token) if f in self.features)
                if len(self.known) < 500_000 and len(token) <= 40:
                    self.known[token] = ids
            found.update(ids)
        return sorted(found)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities, one column per category."""
        rows = Rows([self.present(text) for text in texts])
        given = np.zeros((len(texts), 0))
        for weights in self.weights:
            given = np.column_stack([given, rows.probability(weights, given)])
        return given


class Rows:
    """Documents as lists of feature numbers, with products for a linear model."""

    def __init__(self, lists: list[list[int]]) -> None:
        self.size = len(lists)
        self.lists = lists
        self.ids = np.fromiter((i for row in lists for i in row), np.int64)
        self.of = np.repeat(np.arange(self.size), [len(row) for row in lists])

    def probability(self, weights: np.ndarray, given: np.ndarray) -> np.ndarray:
        more = given.shape[1]
        n = len(weights) - more - 1
        score = np.bincount(self.of, weights[self.ids], self.size) + given @ weights[n:n + more] + weights[-1]
        return 1 / (1 + np.exp(-np.clip(score, -500, 500)))

    def fit(self, labels: np.ndarray, given: np.ndarray, features: int, settings: ChainSettings) -> np.ndarray:
        """Penalised logistic regression by gradient steps with running moments."""
        weights = np.zeros(features + given.shape[1] + 1)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, settings.steps + 1):
            error = (self.probability(weights, given) - labels) / max(self.size, 1)
            slope = np.concatenate([np.bincount(self.ids, error[self.of], features), given.T @ error, [error.sum()]])
            slope[:-1] += settings.penalty * weights[:-1]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
        return weights

    def subset(self, chosen: np.ndarray) -> Rows:
        return Rows([self.lists[i] for i in np.flatnonzero(chosen)])


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], size: int) -> DataFrame:
    """At most ``size`` documents with all labels, drawn by a hash of their ids."""
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(f"label_{c}") for c in categories)).dropna()
    drawn = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(size)
    # at most `size` rows of a few numbers: safe to send to every task, whatever the corpus holds
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def telling_features(sample: DataFrame, categories: tuple[str, ...], settings: ChainSettings) -> list[str]:
    """Features whose presence deviates from a category's share by more than chance, most telling first."""
    columns = [f"label_{c}" for c in categories]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 + len(columns)))
        for batch in batches:
            for text, row in zip(batch["text"], batch[columns].to_numpy(float)):
                one = np.concatenate([[1.0], row])
                for feature in {f for token in tokens_of(text) for f in features_of(token)}:
                    seen[feature] += one
        if seen:
            yield pd.DataFrame(np.array([*seen.values()]), columns=["n", *columns]).assign(feature=[*seen])

    kinds = ", ".join(f"{c} double" for c in ["n", *columns])
    counts = sample.mapInPandas(count, f"{kinds}, feature string").groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ["n", *columns]))
    total = sample.agg(F.count("*").alias("n"), *(F.avg(c).alias(c) for c in columns)).first()

    def deviation(column: str) -> Column:
        share = total[column]
        spread = F.col("n") * share * (1 - share) * (1 - F.col("n") / (total["n"] + 1))
        return F.abs(F.col(column) - F.col("n") * share) / F.sqrt(spread + 1e-9)

    if not total["n"]:
        return []
    strength = F.greatest(*(deviation(c) for c in columns), F.lit(0.0))
    kept = (counts.where(F.col("n") >= settings.least_docs).withColumn("strength", strength)
            .where(F.col("strength") >= settings.least_deviation)
            .orderBy(F.desc("strength"), "feature").limit(settings.max_features))
    return [row["feature"] for row in kept.select("feature").collect()]


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"),
                settings: ChainSettings = ChainSettings()) -> Chain | None:
    """Fit the chain on a bounded sample of labelled documents; None if no document has all labels."""
    sample = labelled_sample(docs, labels, categories, settings.sample_docs)
    features = {f: i for i, f in enumerate(telling_features(sample, categories, settings))}
    empty = Chain(categories, features, [])

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([empty.present(text) for text in texts])

    columns = [f"label_{c}" for c in categories]
    data = sample.select("doc_id", present("text").alias("ids"), *columns).toPandas()
    if data.empty:
        return None
    data = data.sort_values(["doc_id", *columns], ignore_index=True)
    rows = Rows([list(ids) for ids in data["ids"]])
    fold = np.arange(rows.size) % settings.folds
    given, weights = np.zeros((rows.size, 0)), []
    for category, column in zip(categories, columns):
        truth = data[column].to_numpy()
        weights.append(rows.fit(truth, given, len(features), settings))
        if category == categories[-1]:
            break
        unseen = np.zeros(rows.size)
        for k in range(settings.folds):
            model = rows.subset(fold != k).fit(truth[fold != k], given[fold != k], len(features), settings)
            unseen[fold == k] = rows.subset(fold == k).probability(model, given[fold == k])
        given = np.column_stack([given, unseen])
    return Chain(categories, features, weights)


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"),
                   threshold: float = 0.5, settings: ChainSettings = ChainSettings()) -> DataFrame:
    """``docs`` with ``category_scores`` (a probability per category) and ``rejected``.

    A document is rejected when the last category of the chain has at least ``threshold``.  Null and empty texts have
    no features and are never rejected.  If nothing is labelled, scores are null and nothing is rejected.  Repeated
    rows are scored alike, and other columns of ``docs`` stay as they are.
    """
    kind = "struct<" + ", ".join(f"{c}: double" for c in categories) + ">"
    chain = train_chain(docs, labels, categories, settings)
    if chain is None:
        return docs.withColumns({"category_scores": F.lit(None).cast(kind), "rejected": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(kind)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(list(texts)), columns=list(categories))

    filled = F.length(F.coalesce("text", F.lit(""))) > 0
    scored = docs.withColumn("category_scores", predict("text"))
    return scored.withColumn("rejected", filled & (F.col("category_scores")[categories[-1]] >= threshold))


