"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: each weight has a learning rate of its
own and an L1 penalty keeps weights of no use at exactly zero, so what is sent
to the executors is a short list of features and weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.samples import sample_documents
from pickwise.llm.words import hash_words, mix, text_chunks

FEATURE_BITS = 20


def features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and pairs with one word between: feature numbers and the text each is from."""
    words, starts = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    shift = np.uint64(64 - FEATURE_BITS)
    yield (words >> shift).astype(np.int32), owner
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        pairs = mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
        yield (pairs >> shift).astype(np.int32)[together], owner[gap:][together]


@dataclass(frozen=True)
class Weights:
    """The non-zero weights of a fitted model."""

    bias: float
    feature: np.ndarray
    weight: np.ndarray

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic. A feature counts once per text; a text without words gets the bias alone."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.feature] = self.weight
        scores = np.zeros(len(texts))
        for part in text_chunks(texts):
            seen = []
            for feature, owner in features(texts[part]):
                used = np.flatnonzero(table[feature])
                seen.append(owner[used].astype(np.int64) << FEATURE_BITS | feature[used])
            once = np.unique(np.concatenate(seen))
            weight = table[once & ((1 << FEATURE_BITS) - 1)]
            scores[part] = np.bincount(once >> FEATURE_BITS, weight, part.stop - part.start)
        return 1 / (1 + np.exp(-np.clip(scores + self.bias, -500, 500)))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1, epochs: int = 3) -> Weights:
    """FTRL-proximal over examples given as arrays of distinct feature numbers. The bias has no penalty."""
    bias_at = 1 << FEATURE_BITS
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)
    penalty = np.full(bias_at + 1, l1)
    penalty[bias_at] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], bias_at)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -500, 500))) - labels[k]
            squares = n[at]
            z[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / alpha * w
            n[at] = squares + gradient**2
    final = weights(slice(None))
    used = np.flatnonzero(final[:bias_at])
    return Weights(float(final[bias_at]), used.astype(np.int32), final[used].astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 16_000) -> Weights:
    """Fits the model to documents whose ``toxic`` label is 0 or 1.

    At most about ``most`` documents are used; this bounds the fit, which runs
    in one task. Toxic ones keep their share among them, so scores do not rise
    with the size of the table. Without labelled documents the model has no
    weights and scores every text 0.5.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples, truth = [], []
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_chunks(texts):
                found = [owner.astype(np.int64) << FEATURE_BITS | feature for feature, owner in features(texts[part])]
                once = np.unique(np.concatenate(found))
                ends = np.searchsorted(once >> FEATURE_BITS, np.arange(1, part.stop - part.start))
                examples += np.split((once & ((1 << FEATURE_BITS) - 1)).astype(np.int32), ends)
            truth += batch["label"].tolist()
        model = fit_ftrl(examples, np.array(truth, float))
        yield pd.DataFrame({"bias": [model.bias], "feature": [model.feature], "weight": [model.weight]})

    sample = docs.select("doc_id", "text").join(F.broadcast(sample_documents(labels, "toxic", most)), "doc_id")
    row = sample.select("text", "label").repartition(1).mapInPandas(fit, "bias double, feature array<int>, weight array<float>").first()
    if row is None:
        return Weights(0.0, np.empty(0, np.int32), np.empty(0, np.float32))
    return Weights(row["bias"], np.array(row["feature"], np.int32), np.array(row["weight"], np.float32))


def toxicity(text: Column, model: Weights) -> Column:
    """The score of each text, 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
