"""Window sums of a stream whose late rows go to a table of their own; no row is in both or lost.

Every micro-batch carries the open windows on from the one before. It adds its rows, emits the
windows that end at or before the largest time of all earlier micro-batches, and
closes them. A row whose window an earlier micro-batch closed is late. All four tables
are written per micro-batch and overwritten when it is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.windows import window_start

_TOTALS = "window_start BIGINT, sum_value BIGINT, row_count BIGINT"


def _clock(spark: SparkSession, path: str, batch_id: int) -> tuple[int | None, int | None]:
    """Largest time of all micro-batches before ``batch_id``, and of all before the last of those."""
    if not batch_id:
        return None, None
    return tuple(spark.read.parquet(f"{path}/clock/batch_id={batch_id - 1}").select("seen", "seen_before").first())


def start_window_sums(stream: DataFrame, path: str, checkpoint: str, *, time_col: str, value: str, size: int,
                      counted: Column | None = None, key: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Sum ``value`` per tumbling window of ``time_col`` (an integer time, ``size`` in its unit).

    ``path/windows`` gets each window once, when it closes; ``path/late`` the late rows; ``path/open`` the windows still
    open after each micro-batch, of which only the last counts. Rows that are not ``counted`` (by default those without a
    value) only move the clock. ``key`` drops copies; its state holds every key seen.
    """
    rows = stream.dropDuplicates([key]) if key else stream
    counted = F.col(value).isNotNull() if counted is None else counted

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, seen_before = _clock(spark, path, batch_id)
        batch = batch.withColumn("window_start", window_start(F.col(time_col), size)).persist()

        def save(table: DataFrame, name: str) -> None:
            table.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")

        def ended(by: int | None) -> Column:
            return F.lit(False) if by is None else F.col("window_start") + size <= by

        try:
            save(batch.filter(counted & ended(seen_before)), "late")
            totals = (batch.filter(counted & ~ended(seen_before)).groupBy("window_start")
                      .agg(F.sum(F.col(value).cast("bigint")).alias("sum_value"), F.count(F.lit(1)).alias("row_count")))
            if batch_id:
                carried = spark.read.schema(_TOTALS).parquet(f"{path}/open/batch_id={batch_id - 1}")
                totals = (totals.unionByName(carried).groupBy("window_start")
                          .agg(F.sum("sum_value").alias("sum_value"), F.sum("row_count").alias("row_count")))
            totals = totals.persist()
            save(totals.filter(ended(seen)), "windows")
            save(totals.filter(~ended(seen)), "open")
            totals.unpersist()
            earlier = F.lit(seen).cast("bigint")
            save(batch.agg(F.greatest(F.max(time_col).cast("bigint"), earlier).alias("seen"), earlier.alias("seen_before")), "clock")
        finally:
            batch.unpersist()

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
