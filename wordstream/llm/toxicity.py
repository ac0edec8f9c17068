"""Toxicity by a factorization machine over hashed terms.

A text's terms are its distinct lower-case words and their first letters, as
32-bit hashes.  The score adds a weight for every term and, for every pair of
terms, the product of their factor vectors, so that two terms that are harmless
alone can count together.  Every term that a few texts of the sample share takes
part, whatever its own share of toxic texts; regularisation keeps the weights of
terms that tell nothing small.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

FACTORS = 4
PREFIXES = (4, 5)
#: a term counts if this many texts of the sample have it
MIN_TEXTS = 4
LETTERS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Distinct hashes of a text's terms, ascending."""
    words = set(LETTERS.findall((text or "").lower()))
    every = words.union(*({word[:n] + "-" for word in words if len(word) > n} for n in PREFIXES))
    return np.unique(np.fromiter((zlib.crc32(term.encode()) for term in every), np.int64, len(every)))


@dataclass
class FactorMachine:
    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that the vocabulary holds."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return at[self.vocabulary[at] == hashes] if len(self.vocabulary) else at[:0]

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability for each row of slots."""
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        slots = np.concatenate([np.zeros(0, np.int64), *rows])
        starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        v = self.factors[slots]
        some = counts > 0
        linear, sums, squares = np.zeros(len(rows)), np.zeros((len(rows), v.shape[1])), np.zeros((len(rows), v.shape[1]))
        if some.any():
            at = starts[some]
            linear[some] = np.add.reduceat(self.weights[slots], at)
            sums[some] = np.add.reduceat(v, at, axis=0)
            squares[some] = np.add.reduceat(v**2, at, axis=0)
        z = self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def shared_terms(texts: list[np.ndarray]) -> np.ndarray:
    """Hashes of the terms that enough texts have."""
    hashes, seen = np.unique(np.concatenate([np.zeros(0, np.int64), *texts]), return_counts=True)
    return hashes[seen >= MIN_TEXTS]


def pulled(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Values moved towards zero, not beyond."""
    return np.sign(values) * np.maximum(np.abs(values) - by, 0)


def doubt(rows: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """How strongly to hold each term's own weight at zero: 1, or less the further its toxic share is off the common one."""
    slots = np.concatenate([np.zeros(0, np.int64), *rows])
    seen = np.bincount(slots, minlength=size)
    toxic = np.bincount(slots, np.repeat(labels, np.fromiter(map(len, rows), np.int64, len(rows))), size)
    share = labels.mean() if len(labels) else 0.0
    return 1 / np.maximum((toxic - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9), 1.0)


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    *,
    epochs: int = 20,
    rate: float = 0.1,
    decay: float = 1e-4,
    sparse: float = 0.03,
    sparse_factors: float = 1e-3,
    seed: int = 5,
) -> FactorMachine:
    """Minimise the logistic loss by AdaGrad over batches of 64 texts; the same texts give the same model.

    Absolute penalties pull weights and factors to zero: factors all alike, a
    term's own weight by its ``doubt``.
    """
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    vocabulary = shared_terms(texts)
    size = len(vocabulary)
    model = FactorMachine(vocabulary, float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, FACTORS)))
    rows = [model.slots(text) for text in texts]
    penalty = sparse * doubt(rows, labels, size)
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, FACTORS), 1e-2), 1.0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            some = [rows[i] for i in batch]
            error = model.score(some) - labels[batch]
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
            counts = np.fromiter(map(len, some), np.int64, len(some))
            if not counts.sum():
                continue
            slots, row = np.concatenate(some), np.repeat(np.arange(len(some)), counts)
            v = model.factors[slots]
            sums = np.column_stack([np.bincount(row, v[:, k], len(some)) for k in range(FACTORS)])
            unique, place = np.unique(slots, return_inverse=True)
            scale = error[row] / np.sqrt(np.maximum(counts, 1))[row]
            gw = np.bincount(place, scale, len(unique)) + decay * model.weights[unique]
            gv = np.column_stack([np.bincount(place, scale * (sums[row, k] - v[:, k]), len(unique)) for k in range(FACTORS)])
            gv += decay * model.factors[unique]
            seen_w[unique] += gw**2
            seen_v[unique] += gv**2
            step_w, step_v = rate / np.sqrt(seen_w[unique]), 0.5 * rate / np.sqrt(seen_v[unique])
            model.weights[unique] = pulled(model.weights[unique] - step_w * gw, step_w * penalty[unique])
            model.factors[unique] = pulled(model.factors[unique] - step_v * gv, step_v * sparse_factors)
    return model


def fit_sample(sample: DataFrame) -> FactorMachine:
    """Fit on a bounded table of (id, text, label); only the hashes of the texts' terms reach the driver."""

    @F.pandas_udf(BinaryType())
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: terms(text).astype("<u4").tobytes())

    rows = sample.select("id", "label", hashes("text").alias("terms")).toPandas().sort_values(["id", "label"], kind="stable")
    texts = [np.frombuffer(r, "<u4").astype(np.int64) for r in rows["terms"]]
    return fit(texts, rows["label"].to_numpy(float))


def toxicity_score(model: FactorMachine, text: Column) -> Column:
    """Probability that a text is toxic; a null text scores as an empty one, by the bias alone."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        rows = [model.slots(terms(text)) for text in texts]
        return pd.Series(model.score(rows) if rows else [], dtype=float)

    return score(text)
