"""Keyed tables kept current by a stream in update mode.

Every micro-batch writes the rows it changed under ``<path>/batch_id=<id>/``.
A micro-batch that is replayed after a failure overwrites its own folder, so
applying it again changes nothing, and the table's current row for a key is
the one written by the latest micro-batch. Only changed rows are written per
micro-batch; :func:`compact_upserts` folds the history into one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.records import latest_per_key

BATCH_COLUMN = "batch_id"


def stream_upserts_to(df: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Run ``df`` in update mode, upserting each micro-batch's changed rows into ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(**(trigger or {"availableNow": True})).start())


def read_upserts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The current row per ``key``: the one from the latest micro-batch that wrote it."""
    versions = spark.read.parquet(path)
    payload = [c for c in versions.columns if c not in (key, BATCH_COLUMN)]
    current = latest_per_key(versions, key, BATCH_COLUMN, payload)
    return current.select(key, *payload)


def compact_upserts(spark: SparkSession, path: str, key: str, out_path: str,
                    columns: Sequence[str] | None = None) -> None:
    """Write the current rows of an upserted table to ``out_path`` as one plain table."""
    current = read_upserts(spark, path, key)
    current.select(*(columns or current.columns)).write.mode("overwrite").parquet(out_path)
