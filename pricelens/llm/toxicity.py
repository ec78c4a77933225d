"""Toxicity classifier learned from confirmed toxic and unlabelled texts.

Labelled clean text is scarce and biased, so the classifier never uses any: it
sees documents confirmed as toxic and a sample of all documents, some of them
toxic too.  The non-negative positive-unlabelled risk subtracts the share of
toxic documents (the class prior) from the loss on the unlabelled ones and
never lets that difference fall below zero, which would be overfitting.

Features are words and the beginnings of words, those far more frequent in
toxic documents than elsewhere.  A text is scored by how much more often they
occur than the length of the text lets expect.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.sampling import sample

PREFIXES = (3, 5, 7)
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a dash."""
    word = word.strip(PUNCTUATION)
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)] if word else []


class FeatureIndex(dict):
    """Word to the numbers of its features; remembers the words it has seen."""

    def __init__(self, numbers: dict[str, int], remembered: int = 300_000):
        super().__init__()
        self.numbers, self.remembered = numbers, remembered

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.remembered:
            self.clear()
        found = self[word] = tuple(self.numbers[f] for f in word_features(word) if f in self.numbers)
        return found

    def values_of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and values of the features that occur in ``text``."""
        words = text.lower().split()
        counts = Counter(f for found in map(self.__getitem__, words) if found for f in found)
        n = np.fromiter(counts.values(), np.float64, len(counts))
        return np.fromiter(counts.keys(), np.int64, len(counts)), np.log1p(n * 10 / np.sqrt(len(words) + 20))


@dataclass(frozen=True)
class ToxicityModel:
    numbers: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Column of scores from 0 to 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity(text: pd.Series) -> pd.Series:
            index = FeatureIndex(model.numbers)
            sums = [model.bias + float(model.weights[at] @ values) for at, values in (index.values_of(t or "") for t in text)]
            return pd.Series(1 / (1 + np.exp(-np.clip(sums, -50, 50))), dtype="float64")

        return toxicity(text)


def _matrix(index: FeatureIndex, texts: list[str]) -> np.ndarray:
    table = np.zeros((len(texts), len(index.numbers)), np.float32)
    for row, text in enumerate(texts):
        at, values = index.values_of(text)
        table[row, at] = values
    return table


def fit(positive: list[str], unlabelled: list[str], prior: float, n_features: int = 600, steps: int = 400) -> ToxicityModel:
    """Learn from texts known to be toxic and texts of which a share of ``prior``
    is.  Without any toxic text, every score is near 0."""
    in_positive = Counter(f for t in positive for f in {f for w in set(t.lower().split()) for f in word_features(w)})
    least = max(3, len(positive) // 100)
    wanted = {f for f, n in in_positive.items() if n >= least}
    in_all = Counter(f for t in unlabelled for f in {f for w in set(t.lower().split()) for f in word_features(w) if f in wanted})
    # Toxic documents among the unlabelled hold a share of ``prior``; what is more
    # frequent than that explains is no mark of toxicity.
    lift = {f: (in_positive[f] / len(positive)) / ((in_all[f] + 1) / (len(unlabelled) + 1)) for f in wanted}
    best = sorted((f for f in wanted if lift[f] > 2), key=lambda f: (-lift[f] * in_positive[f] ** 0.5, f))[:n_features]
    index = FeatureIndex({f: i for i, f in enumerate(best)})
    weights, bias = np.zeros(len(best)), -5.0
    if not best or not unlabelled:
        return ToxicityModel(index.numbers, weights, bias)

    p, u = _matrix(index, positive), _matrix(index, unlabelled)
    prior = min(max(prior, 1e-3), 0.9)
    state = np.zeros((2, len(best) + 1))
    for step in range(1, steps + 1):
        # Logistic loss: its slope is the score less the label.
        sp, su = 1 / (1 + np.exp(-(p @ weights + bias))), 1 / (1 + np.exp(-(u @ weights + bias)))
        as_clean = -np.log1p(-np.clip(su, 0, 1 - 1e-7)).mean() + prior * np.log1p(-np.clip(sp, 0, 1 - 1e-7)).mean()
        clean_slope = lambda x, y: su @ y / len(u) - prior * (sp @ x) / len(p)
        toxic_slope = lambda x: prior * ((sp - 1) @ x) / len(p)
        ones_p, ones_u = np.ones(len(p)), np.ones(len(u))
        if as_clean >= 0:
            slope = np.append(toxic_slope(p) + clean_slope(p, u), toxic_slope(ones_p) + clean_slope(ones_p, ones_u))
        else:  # overfitting: undo what made the difference negative
            slope = -np.append(clean_slope(p, u), clean_slope(ones_p, ones_u))
        slope[:-1] += 1e-4 * weights
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        change = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(index.numbers, weights, float(bias))


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column, n_positive: int = 2000, n_unlabelled: int = 4000) -> ToxicityModel:
    """Fit on a bounded sample: at most ``n_positive`` documents that ``labels``
    (doc_id, toxic) confirms as toxic and ``n_unlabelled`` of all, out of the
    rows of ``docs`` (doc_id, text) where ``may_learn`` holds.  The class prior is
    the share of toxic labels there."""
    known = labels.filter(may_learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    ids = docs.filter(may_learn & F.col("doc_id").isNotNull()).select("doc_id")
    toxic = sample(known.filter("toxic = 1").select("doc_id").distinct(), n_positive).withColumn("toxic", F.lit(True))
    chosen = toxic.unionByName(sample(ids, n_unlabelled).withColumn("toxic", F.lit(False)))
    # At most n_positive + n_unlabelled ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").limit(2 * (n_positive + n_unlabelled)).toPandas()
    group = lambda toxic: texts.text[texts.toxic == toxic].fillna("").tolist()
    return fit(group(True), group(False), float(prior))
