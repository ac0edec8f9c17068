"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Words become 64-bit ids and a rolling hash extends the n-grams of one length to
those of the next, so that every length costs one multiplication and one sort
over the text's words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wordstream.llm.words import CONTINUATION

SYMBOLS = b"#*$%&|<>"
STEP = np.uint64(0x9E3779B97F4A7C15)

#: largest share of a text's word characters that repeated n-grams of this many words may cover
NGRAM_LIMITS = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
#: largest share of characters in lines that repeat an earlier line
LINE_LIMIT = 0.30
WINDOW = 3
MIN_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("dup_line_share", *(f"repeat_share_{n}" for n in NGRAM_LIMITS))
MEASURES = StructType([*(StructField(name, LongType()) for name in COUNTS), *(StructField(name, DoubleType()) for name in SHARES)])


def repeated_words(grams: np.ndarray, n: int) -> np.ndarray:
    """For each word, whether it lies in an ``n``-gram that occurs twice or more; ``grams`` has one hash per start."""
    order = np.argsort(grams)
    ordered = grams[order]
    equal = ordered[1:] == ordered[:-1]
    steps = np.zeros(len(grams) + n, np.int64)
    if equal.any():
        hit = order[np.concatenate(([False], equal)) | np.concatenate((equal, [False]))]
        steps[: len(grams)] = np.bincount(hit, minlength=len(grams))
        steps[n:] -= steps[: len(grams)].copy()
    return np.cumsum(steps)[: len(grams) + n - 1] > 0


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text; all 0 for a null text or one without words."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    if not n:
        return (0, 0, symbols, 0, 0, *[0.0] * len(SHARES))
    chars = np.fromiter(map(len, data.translate(None, CONTINUATION).split()), np.int64, n)
    total = int(chars.sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    repeated = 0
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                repeated += sum(map(len, line.translate(None, CONTINUATION).split()))
            seen.add(line)
        again = len(lines) - len(seen)
    else:
        again = 0
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    grams, shares, window_words = ids, [], 0
    for length in range(2, max(NGRAM_LIMITS) + 1):
        if length > n:
            shares += [0.0] * (len(NGRAM_LIMITS) - len(shares))
            break
        grams = grams[:-1] * STEP + ids[length - 1 :]
        if length == WINDOW or length in NGRAM_LIMITS:
            covered = repeated_words(grams, length)
            if length == WINDOW:
                window_words = int(covered.sum())
                if not window_words:  # no longer n-gram can repeat either
                    shares = [0.0] * len(NGRAM_LIMITS)
                    break
            else:
                shares.append(float(chars[covered].sum() / total))
    return (n, total, symbols, again, window_words, repeated / total, *shares)


@F.pandas_udf(MEASURES)
def repetition_measures(texts: pd.Series) -> pd.DataFrame:
    """Repetition measures of each text as a struct; see ``measure``."""
    return pd.DataFrame([measure(text) for text in texts], columns=MEASURES.names)


def fails_base_rule(measures: Column) -> Column:
    """Too short, or over half of the words in repeated three-word windows."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def repeats_too_much(measures: Column) -> Column:
    """Whether repeated lines or n-grams of any length cover more of the text than allowed."""
    over = measures["dup_line_share"] > LINE_LIMIT
    for n, limit in NGRAM_LIMITS.items():
        over = over | (measures[f"repeat_share_{n}"] > limit)
    return over
