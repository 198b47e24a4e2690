"""Record hygiene: redelivered copies and latest-record-per-key tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` of a feed whose rows sharing ``key`` are exact copies.

    Because copies are equal in every column, a whole-row ``distinct`` removes
    exactly the redelivered copies; it is a map-side combined aggregate like
    ``dropDuplicates(key)``, and unlike the latter it composes with later
    window and set operators in Spark 4.1 without plan-resolution errors.
    """
    del key
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, order: str, payload: Sequence[str],
                   count_name: str | None = None) -> DataFrame:
    """One row per ``key``: the payload of its row with the largest ``order``.

    Rows of a key sharing ``order`` must be copies. One ``groupBy`` combined
    map-side, so a key with many revisions costs one partial aggregate per task;
    payloads of fixed width are combined by hashing, without a sort.
    """
    aggs = [F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in payload]]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(key).agg(*aggs)


def upsert_latest(table: DataFrame, batch: DataFrame, key: str, order: str,
                  payload: Sequence[str], count_name: str) -> DataFrame:
    """Merge ``batch`` into a latest-per-key ``table`` (same columns as :func:`latest_per_key`).

    Batches are applied in ``order``: a batch row whose ``order`` is not newer
    than the stored row's never replaces it and is not counted again, so
    re-applying a batch leaves the table unchanged.
    """
    stored = table.select(key, F.col(order).alias("_stored"))
    fresh = (batch.join(stored, key, "left")
             .filter(F.col("_stored").isNull() | (F.col(order) > F.col("_stored")))
             .drop("_stored"))
    fresh_latest = latest_per_key(fresh, key, order, payload, count_name)
    both = table.unionByName(fresh_latest)
    return both.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in payload],
                                 F.sum(count_name).alias(count_name))
