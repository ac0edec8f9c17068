"""Maximum-likelihood fit of a Zipf exponent to word frequencies.

With words ranked ``r = 1..V`` by count, the log-likelihood of exponent ``s`` is
``-s * A - N * ln Z(s)`` where ``A = sum(cnt * ln r)``, ``N`` the total count and
``Z(s) = sum(r^-s)``.  It is concave, so the maximum is where
``N * E_s[ln r] = A`` (``E_s`` the mean under weights ``r^-s``), or ``s = 0``.

Spark does all the counting.  Ranks are never materialised per word: words
sharing a count ``c`` occupy a run of consecutive ranks ``a .. a+m-1``, so
``A`` is a sum over distinct counts of ``c * (lgamma(a+m) - lgamma(a))``.  The
frequency-of-frequency table is small (at most about ``sqrt(2N)`` rows per
group), and only it reaches the per-group solve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RESULT_SCHEMA = "n_words long, n_distinct long, s double"


#: leading ranks that are summed one by one
HEAD_RANKS = 1_000


def rank_sums(s: float, v: int) -> np.ndarray:
    """``sum(r^-s * ln(r)^j)`` over ranks ``1..v`` for ``j`` = 0, 1, 2.

    Leading ranks are added up.  The others follow from the integral over them
    and its end corrections (Euler-Maclaurin), so the work does not grow with ``v``.
    """
    powers = np.arange(3)[:, None]
    log_r = np.log(np.arange(1, min(v, HEAD_RANKS) + 1, dtype=np.float64))
    sums = (np.exp(-s * log_r) * log_r**powers).sum(axis=1)
    if v <= HEAD_RANKS:
        return sums
    low, high = np.log(HEAD_RANKS), np.log(v)
    nodes, weights = np.polynomial.legendre.leggauss(48)
    u = low + (high - low) * (nodes + 1) / 2  # over the logarithm of the rank the integrand is smooth
    integral = (np.exp((1 - s) * u) * u**powers) @ weights * (high - low) / 2

    def value(log_rank: float) -> np.ndarray:
        return np.exp(-s * log_rank) * log_rank ** powers[:, 0]

    def slope(log_rank: float) -> np.ndarray:
        falling = np.array([0.0, 1.0, 2 * log_rank])
        return np.exp(-(s + 1) * log_rank) * (falling - s * log_rank ** powers[:, 0])

    return sums + integral + (value(high) - value(low)) / 2 + (slope(high) - slope(low)) / 12


def solve_exponent(a_sum: float, n: int, v: int, rel_tol: float = 1e-12) -> float:
    """The ``s >= 0`` maximising ``-s*A - N*ln(sum_{r<=V} r^-s)``."""
    target = a_sum / n

    def mean_log_r(s: float) -> tuple[float, float]:
        z, s1, s2 = rank_sums(s, v)
        return s1 / z, s2 / z - (s1 / z) ** 2

    m0, _ = mean_log_r(0.0)
    if m0 <= target:
        return 0.0
    lo, hi = 0.0, 1.0
    while mean_log_r(hi)[0] > target:
        lo, hi = hi, hi * 2
        if hi > 1e6:
            break
    s = 0.5 * (lo + hi)
    for _ in range(200):
        m, var = mean_log_r(s)
        if m > target:
            lo = s
        else:
            hi = s
        step = (m - target) / var if var > 0 else 0.0
        nxt = s + step
        if not (lo < nxt < hi):
            nxt = 0.5 * (lo + hi)
        if abs(nxt - s) <= rel_tol * max(abs(nxt), 1e-300) or hi - lo <= rel_tol * max(hi, 1e-300):
            s = nxt
            break
        s = nxt
    return float(s)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    # one group: rows of (cnt, m, first_rank); counts descend with rank
    cnt = pdf["cnt"].to_numpy(dtype=np.float64)
    m = pdf["m"].to_numpy(dtype=np.int64)
    a = pdf["first_rank"].to_numpy(dtype=np.int64)
    log_run = np.array([math.lgamma(x + y) - math.lgamma(x) for x, y in zip(a, m)], dtype=np.float64)
    a_sum = float((cnt * log_run).sum())
    n = int((cnt * m).sum())
    v = int(m.sum())
    keys = {c: pdf[c].iloc[0] for c in pdf.columns if c not in ("cnt", "m", "first_rank")}
    if v < 2:
        return pd.DataFrame(columns=[*keys, "n_words", "n_distinct", "s"])
    s = solve_exponent(a_sum, n, v)
    return pd.DataFrame([{**keys, "n_words": n, "n_distinct": v, "s": s}])


def zipf_fit(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, n_words, n_distinct, s)`` for every group with at least two distinct words.

    ``counts`` holds ``(*by, word, cnt)`` with one row per distinct word.
    """
    freq = counts.groupBy(*by, "cnt").agg(F.count(F.lit(1)).alias("m"))
    w = Window.partitionBy(*by).orderBy(F.col("cnt").desc()).rowsBetween(Window.unboundedPreceding, -1)
    freq = freq.withColumn("first_rank", F.coalesce(F.sum("m").over(w), F.lit(0)) + 1)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema if f.name in by)
    schema = f"{key_schema}, {RESULT_SCHEMA}" if key_schema else RESULT_SCHEMA
    return freq.groupBy(*by).applyInPandas(_fit_group, schema)
