"""Tumbling and sliding time windows and event-time lateness.

Windows are aligned to the epoch and half-open, ``[start, start + size)``.
Times are integers in one unit (milliseconds or microseconds); starts are
computed with integer arithmetic so that boundaries are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import Agg, running


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def window_start(t: Column, size: int) -> Column:
    """Start of the tumbling window of width ``size`` holding ``t``."""
    return t - F.pmod(t, F.lit(size))


def sliding_starts(t: Column, size: int, slide: int) -> Column:
    """Array of the starts of every ``size``-wide window, sliding by ``slide``, holding ``t``."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(t, slide)
    return F.array(*[last - F.lit(k * slide) for k in range(size // slide)])


def tumbling(df: DataFrame, keys: Sequence[str], t: Column, size: int,
             aggs: Sequence[Column]) -> DataFrame:
    """``groupBy(keys, window)``: one row per non-empty window with ``aggs``."""
    return (df.withColumn("window_start", window_start(t, size))
            .groupBy(*keys, "window_start").agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def sliding(df: DataFrame, keys: Sequence[str], t: Column, size: int, slide: int,
            aggs: Sequence[Column]) -> DataFrame:
    """Each row counts in all ``size // slide`` windows that hold it."""
    return (df.withColumn("window_start", F.explode(sliding_starts(t, size, slide)))
            .groupBy(*keys, "window_start").agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def with_max_seen(df: DataFrame, order: Sequence[str], t: Column, name: str = "max_seen",
                  keys: Sequence[str] = (), **scan_opts) -> DataFrame:
    """Largest ``t`` among rows before each row in ``order`` (null for the first).

    This is the event-time watermark of a job that tracks the largest time it
    has seen; the scan is blocked, so a whole unkeyed stream stays parallel.
    """
    return running(df, keys, order, [Agg(name, "max", t)], exclusive=True, **scan_opts)


def to_timestamp_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def to_timestamp_us(us: Column) -> Column:
    return F.timestamp_micros(us)
