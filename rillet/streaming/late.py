"""Late rows of a stream written to a side table while the stream runs.

Spark's event-time watermark moves only between micro-batches and drops late
rows without a trace. These jobs flag each row against the largest event time
of every row before it in arrival order, the rule the batch lateness jobs use,
and write the on-time and late rows of each micro-batch in one pass, under
``<path>/batch_id=<id>/is_late=<flag>/``.

The largest event time seen is carried between micro-batches in a table with
one row per micro-batch. A micro-batch replayed after a failure reads the same
carry and overwrites its own output, so the result does not depend on where a
run stopped. Rows must arrive in ascending ``order`` across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from ..operators.scan import scan_layout
from ..operators.windows import window_start, with_max_seen

BATCH_COLUMN = "batch_id"
LateRule = Callable[[Column, Column], Column]


def behind_watermark(delay: int) -> LateRule:
    """Late when the event time is more than ``delay`` (in its own unit) behind the largest seen."""
    return lambda t, max_seen: t < max_seen - F.lit(delay)


def window_closed(size: int) -> LateRule:
    """Late when the row's tumbling window of ``size`` ended at or before the largest time seen."""
    return lambda t, max_seen: window_start(t, size) + F.lit(size) <= max_seen


def carried_max(spark: SparkSession, carry_path: str, batch_id: int) -> int | None:
    """Largest event time seen in micro-batches before ``batch_id`` (None before the first).

    Each micro-batch's carry row already includes every earlier one, so the
    previous micro-batch's row is read; only if it is missing are all earlier
    rows read.
    """
    try:
        return spark.read.parquet(f"{carry_path}/{BATCH_COLUMN}={batch_id - 1}").agg(F.max("max_seen")).first()[0]
    except AnalysisException:
        pass
    try:
        carry = spark.read.parquet(carry_path)
    except AnalysisException:
        return None
    return carry.filter(F.col(BATCH_COLUMN) < batch_id).agg(F.max("max_seen")).first()[0]


def split_late(batch: DataFrame, order: str, time_col: str, rule: LateRule, carried: int | None) -> DataFrame:
    """``batch`` with ``max_seen`` (largest earlier time, carry included) and ``is_late``.

    ``time_col`` holds integer times; ``max_seen`` is in the same unit.
    """
    seen = with_max_seen(batch, [order], F.col(time_col), name="_in_batch", **scan_layout(batch, order))
    max_seen = F.greatest(F.col("_in_batch"), F.lit(carried).cast("long"))
    return (seen.withColumn("max_seen", max_seen).drop("_in_batch")
            .withColumn("is_late", F.coalesce(rule(F.col(time_col), F.col("max_seen")), F.lit(False))))


def read_late_split(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by :func:`start_late_split`, with ``is_late`` back as a boolean.

    Partition discovery reads folder values such as ``is_late=true`` as text.
    """
    return spark.read.parquet(path).withColumn("is_late", F.col("is_late").cast("boolean"))


def start_late_split(stream: DataFrame, path: str, carry_path: str, checkpoint: str, *, order: str,
                     time_col: str, rule: LateRule, key: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write every row of ``stream`` with its lateness flag; late rows land in ``is_late=true``.

    ``key`` drops redelivered copies (rows sharing it) across the whole stream
    before flagging; its state holds every key seen.
    """
    rows = stream.dropDuplicates([key]) if key else stream

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            carried = carried_max(spark, carry_path, batch_id)
            flagged = split_late(batch, order, time_col, rule, carried)
            flagged.write.mode("overwrite").partitionBy("is_late").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
            here = batch.agg(F.max(time_col).cast("long").alias("max_seen"))
            (here.select(F.greatest("max_seen", F.lit(carried).cast("long")).alias("max_seen"))
             .write.mode("overwrite").parquet(f"{carry_path}/{BATCH_COLUMN}={batch_id}"))
        finally:
            batch.unpersist()

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
