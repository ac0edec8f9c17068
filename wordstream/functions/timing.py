"""Time arithmetic on epoch milliseconds.

Batches and windows are named by their *end* in epoch milliseconds, aligned to
epoch multiples of the interval so that reruns and restarts agree.  All of it
is integer arithmetic on ``unix_millis`` and therefore independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond part truncated."""
    return F.unix_millis(_col(ts))


def floor_to(ms: Column, step_ms: int) -> Column:
    """Greatest multiple of ``step_ms`` at or below ``ms`` (exact for negatives)."""
    return ms - F.pmod(ms, F.lit(step_ms).cast("long"))


def batch_end_ms(ts: Column | str, interval_ms: int) -> Column:
    """End of the batch holding ``ts``: ``(floor(ms / I) + 1) * I``."""
    if interval_ms <= 0:
        raise ValueError("interval must be positive")
    return floor_to(to_ms(ts), interval_ms) + F.lit(interval_ms).cast("long")


def seconds_to_ms(seconds: float) -> int:
    ms = int(round(seconds * 1000))
    if ms <= 0:
        raise ValueError("interval must be positive")
    return ms


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)
