"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad.  Its own features and those of the lines beside it
score it, and the chain adds a score for each pair of neighbouring states.
Forward-backward sums give each line's probability of being good; a document's
quality is their mean, weighted by line length.

Lines take their document's label in training.  Features come from counts of
byte classes, computed for many texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wordstream.llm.words import CONTINUATION

#: characters of text whose lines are scored together
CHUNK = 2_000_000


def _classes() -> np.ndarray:
    table = np.zeros((256, 7), np.uint8)
    table[[*range(65, 91), *range(97, 123), *range(0xC0, 256)], 0] = 1  # letters
    table[range(65, 91), 1] = 1  # capitals
    table[range(48, 58), 2] = 1  # digits
    table[[9, 11, 12, 13, 32], 3] = 1  # space inside a line
    table[list(b".,;:?'\"()-"), 4] = 1  # punctuation of prose
    table[list(b"#*$%&|<>{}[]=_~^\\/@+`"), 5] = 1  # marks of code, tables and junk
    table[list(b"!"), 6] = 1
    return table


CLASSES = _classes()
OWN = 12
FEATURES = 3 * OWN + 1


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the number of lines of each text (an empty text has one)."""
    parts = [(text or "").encode().translate(None, CONTINUATION) for text in texts]
    counts = np.array([part.count(b"\n") + 1 for part in parts], np.int64)
    joined = b"\n".join(parts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = ends - starts
    shares = np.empty((len(ends), 7), np.float32)
    size = np.maximum(length, 1)
    for k in range(7):
        shares[:, k] = np.add.reduceat(CLASSES[:, k][data], starts, dtype=np.int64) / size
    words = [line.split() for line in joined.split(b"\n")[:-1]]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(words))
    own = np.column_stack(
        [
            shares,
            np.log1p(length) / 5,
            np.minimum(length / np.maximum(n_words, 1), 30) / 10,
            1 - distinct / np.maximum(n_words, 1),
            np.maximum(0, 1 - distinct * 3 / np.maximum(n_words, 1)),
            length == 0,
        ]
    ).astype(np.float32)
    first = np.concatenate(([0], np.cumsum(counts)[:-1]))
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own), np.float32)]), length, counts


@dataclass
class LineModel:
    """Weights of the good state's features, and scores of neighbouring states (bad, good) x (bad, good)."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
        """Probability of the good state of each line; adds the expected state pairs to ``expected``."""
        scores = features @ self.weights
        first = np.concatenate(([0], np.cumsum(counts)[:-1]))
        good = np.empty(len(scores))
        step = np.exp(self.pairs - self.pairs.max())
        order = np.argsort(counts, kind="stable")
        sizes = counts[order]
        at = 0
        while at < len(order):  # documents of like length go through the chain together
            stop = np.searchsorted(sizes, max(8, 2 * sizes[at]), side="right")
            docs, longest = order[at:stop], int(sizes[stop - 1])
            at = stop
            index = first[docs][:, None] + np.arange(longest)
            inside = np.arange(longest) < counts[docs][:, None]
            s = np.where(inside, np.clip(scores[np.minimum(index, len(scores) - 1)], -30, 30), 0)
            local = np.stack([1 / (1 + np.exp(s)), 1 / (1 + np.exp(-s))], axis=2)
            forward, backward = np.empty_like(local), np.ones_like(local)
            forward[:, 0] = local[:, 0]
            for t in range(1, longest):
                f = (forward[:, t - 1] @ step) * local[:, t]
                forward[:, t] = f / f.sum(axis=1, keepdims=True)
            for t in range(longest - 2, -1, -1):
                b = (backward[:, t + 1] * local[:, t + 1]) @ step.T
                backward[:, t] = np.where(inside[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
            both = forward * backward
            good[index[inside]] = (both[..., 1] / both.sum(axis=2))[inside]
            if expected is not None and longest > 1:
                joint = forward[:, :-1, :, None] * step * (backward * local)[:, 1:, None, :]
                joint /= joint.sum(axis=(2, 3), keepdims=True)
                expected += joint[inside[:, 1:]].sum(axis=0)
        return good

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of each text: mean probability of its lines, weighted by length."""
        features, length, counts = line_features(texts)
        good = self.marginals(features, counts)
        first = np.concatenate(([0], np.cumsum(counts)[:-1]))
        weight = length + 1.0
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def fit(texts: list[str], labels: np.ndarray, *, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the labels, each document counting once, by Adam on all texts at each step."""
    features, _, counts = line_features(texts)
    state = np.repeat(labels, counts)
    share = np.repeat(1 / counts, counts)
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    stay = np.array([[(counts - 1)[labels == 0].sum(), 0], [0, (counts - 1)[labels == 1].sum()]], float)
    parameters = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, steps + 1):
        model.weights, model.pairs = parameters[:FEATURES], parameters[FEATURES:].reshape(2, 2)
        expected = np.zeros((2, 2))
        good = model.marginals(features, counts, expected)
        gradient = np.concatenate(
            [((state - good) * share) @ features / len(labels), ((stay - expected) / max(1, stay.sum())).ravel()]
        )
        gradient -= decay * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters = parameters + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return LineModel(parameters[:FEATURES], parameters[FEATURES:].reshape(2, 2))


def fit_sample(sample: DataFrame) -> LineModel:
    """Fit on a bounded table of (id, text, label); without rows every line scores one half."""
    rows = sample.orderBy("id", "text").toPandas()
    if rows.empty:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    return fit(rows["text"].tolist(), rows["label"].to_numpy(float))


def quality_score(model: LineModel, text: Column) -> Column:
    """Quality between 0 and 1; a null text scores as an empty one, which has a single empty line."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        out, start, held = [], 0, 0
        for i, value in enumerate(values, 1):
            held += len(value or "")
            if held >= CHUNK or i == len(values):
                out.append(model.score(values[start:i]))
                start, held = i, 0
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return score(text)
