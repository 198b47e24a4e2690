"""Count batches: cut each key's rows, in order, into consecutive groups of n.

A batch closes on its n-th row and the key starts afresh; rows after the last
complete batch stay pending. The row position comes from the skew-safe scan,
so a hot key is numbered in parallel, and the batch aggregation groups by
``(key, batch_no)``, whose groups hold at most n rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import row_number

BATCH_NO = "batch_no"
_POS = "_batch_pos"
_SIZE = "_batch_size"


def number_batches(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
                   **scan_opts) -> DataFrame:
    """Add ``batch_no`` (1-based) to every row: position ``p`` falls in batch ``(p-1) div n + 1``."""
    if n < 1:
        raise ValueError("batch size must be positive")
    numbered = row_number(df, keys, order, _POS, **scan_opts)
    return numbered.withColumn(BATCH_NO, F.floor((F.col(_POS) - 1) / F.lit(n)).cast("bigint") + 1)


def count_batches(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
                  aggs: Sequence[Column], *, complete: bool = True, **scan_opts) -> DataFrame:
    """One row per batch of ``n`` rows with ``aggs`` over it.

    ``complete=True`` keeps only batches that reached ``n`` rows, as a job that
    emits on the n-th row would; ``complete=False`` keeps only the pending tail.
    """
    batched = number_batches(df, keys, order, n, **scan_opts)
    grouped = batched.groupBy(*keys, BATCH_NO).agg(F.count(F.lit(1)).alias(_SIZE), *aggs)
    kept = grouped.filter(F.col(_SIZE) == n) if complete else grouped.filter(F.col(_SIZE) < n)
    return kept.drop(_SIZE) if complete else kept.withColumnRenamed(_SIZE, "pending_count")


def ordered_values(order_col: str, value: Column) -> Column:
    """Aggregate: values of a bounded group in ``order_col`` order, nulls kept in place."""
    collected = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), value.alias("v"))))
    return F.transform(collected, lambda s: s["v"])
