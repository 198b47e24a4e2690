"""A keyed table that batches are merged into; every batch writes the keys it changed.

Applying batch ``n`` merges it with the current rows of its keys and writes
``<path>/batch_id=<n>/``. The current rows of a key are those of the latest batch that wrote
it. A version counts once it was written to its end: a half-written one is never
read, and the batch that left it writes it anew. Applying a finished batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .upserts import BATCH_COLUMN

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches whose version was written to its end, as the committer's ``_SUCCESS`` file shows."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_COLUMN}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])


def read_latest(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The table after its latest finished batch, or None before the first."""
    versions = finished_versions(spark, path)
    if not versions:
        return None
    rows = spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH_COLUMN}={n}" for n in versions])
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).filter(F.col(BATCH_COLUMN) == F.col("_newest")).drop(BATCH_COLUMN, "_newest")


def apply_batch(path: str, batch_id: int, batch: DataFrame, merge: Merge, key: str) -> None:
    """Write what ``merge(current rows of the batch's keys, batch)`` returns as version ``batch_id``.

    Batches come in ascending order. ``merge`` must treat every ``key`` by itself; it may change a key's rows and add
    some, but not remove the last one. It gets None before the first batch.
    """
    spark = batch.sparkSession
    if batch_id in finished_versions(spark, path):
        return
    table = read_latest(spark, path, key)
    if table is not None:
        table = table.join(batch.select(key).distinct(), key, "left_semi")
    merge(table, batch).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def stream_merges_to(df: DataFrame, path: str, checkpoint: str, merge: Merge, key: str, *,
                     trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of ``df`` into the table at ``path``."""
    return (df.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(path, batch_id, batch, merge, key))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
