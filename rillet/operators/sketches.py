"""Bounded-memory summaries for frequent items.

:func:`heavy_hitters` runs the Misra-Gries summary in every task over Arrow
batches and merges the per-task summaries with a ``groupBy``. Each task keeps
at most ``capacity`` counters and undercounts an item by at most
``rows_in_task / (capacity + 1)``, so the merged estimate is never above the
true count and at most ``N / (capacity + 1)`` below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(column: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({column: counters.index.astype(object), "est_count": counters.to_numpy(dtype="int64")})
    return summarize


def frequent_item_counts(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Merged Misra-Gries counters: ``column`` and ``est_count`` (a lower bound of the true count)."""
    schema = f"{column} string, est_count bigint"
    summaries = df.select(column).mapInPandas(_misra_gries(column, capacity), schema)
    return summaries.groupBy(column).agg(F.sum("est_count").alias("est_count"))


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items making up at least ``support`` of the rows of ``df``, with counts off by at most ``error * N``.

    Every item at or above ``support`` is reported and none below
    ``support - error``; estimates are within ``error * N`` of the truth.
    """
    if not 0 < error < support < 1:
        raise ValueError("need 0 < error < support < 1")
    capacity = int(1 / error)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = frequent_item_counts(df, column, capacity)
    return counts.filter(F.col("est_count") >= F.lit(support - error) * total)
