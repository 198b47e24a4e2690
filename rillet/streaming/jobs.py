"""Streaming jobs: recoverable count batches, watermarked windows, arrival-clock
windows, as-of exclusion with keyed state, redelivery removal and the relay.

Every job takes its checkpoint folder as an argument; it should live under the
shared ``spark.checkpoint.dir`` (see :func:`rillet.session.checkpoint_root`).
Checkpoints are never removed by these functions, so a cancelled job keeps
them and resumes from the last committed micro-batch when started again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import StreamingQueryException

from ..functions.labels import band
from ..functions.render import tuple_text
from ..sinks.text import print_rows
from ..sources.tables import stream_table
from .keyed import clock_session_stream
from .state import count_batch_stream

CHECKPOINT_INTERVAL = "1 second"
MAX_ATTEMPTS = 3


def run_with_retries(start: Callable[[], StreamingQuery], attempts: int = MAX_ATTEMPTS,
                     timeout_s: float | None = None) -> StreamingQuery:
    """Start a query and wait for it; on failure start it again from its checkpoint.

    ``start`` must build the query with the same checkpoint location each time,
    so a retry resumes from the last committed micro-batch. Gives up when
    ``attempts`` restarts have failed too and re-raises the last error.
    """
    last: Exception | None = None
    for _ in range(attempts + 1):
        query = start()
        try:
            finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
            if not finished and query.isActive:
                query.stop()
            return query
        except StreamingQueryException as error:
            last = error
            time.sleep(1)
    raise last if last else RuntimeError("query did not start")


# --- recoverable count batches ------------------------------------------------

def count_batch_sum_stream(readings: DataFrame, n: int = 10) -> DataFrame:
    """Per key, the sum of each completed batch of ``n`` readings, as a stream."""
    batches = count_batch_stream(readings, ["key_id"], "reading_id", "value", n)
    return batches.select("key_id", "batch_no", "sum_value", F.col("last_order").alias("last_reading_id"))


def start_count_batch_job(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
                          n: int = 10, interval: str | None = CHECKPOINT_INTERVAL,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the recoverable batch-sum job over a folder of reading files.

    Progress and per-key pending rows are checkpointed every ``interval``
    (``None`` processes what is available and stops). The Parquet file sink
    commits each micro-batch through its own log, so output already committed
    is never written twice after a restart.
    """
    readings = stream_table(spark, source_dir, "keyed_values", max_files_per_trigger)
    writer = (count_batch_sum_stream(readings, n).writeStream.format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def run_count_batch_job(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
                        n: int = 10, interval: str | None = CHECKPOINT_INTERVAL, attempts: int = MAX_ATTEMPTS,
                        timeout_s: float | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the recoverable batch-sum job, retrying a failed run up to ``attempts`` times."""
    return run_with_retries(
        lambda: start_count_batch_job(spark, source_dir, sink_dir, checkpoint_dir, n=n, interval=interval,
                                      max_files_per_trigger=max_files_per_trigger),
        attempts, timeout_s)


# --- event-time windows with a watermark ----------------------------------------

def tick_event_time(ticks: DataFrame) -> DataFrame:
    """Ticks with ``event_time`` taken from ``epoch_ms``."""
    return ticks.withColumn("event_time", F.timestamp_millis("epoch_ms"))


def _closed_windows(rows: DataFrame, window: str) -> DataFrame:
    """Sum and count of ``value`` per closed ``window``, with the window's bounds."""
    return (rows.groupBy(window)
            .agg(F.sum(F.col("value").cast("bigint")).alias("sum_value"), F.count(F.lit(1)).alias("row_count"))
            .select(F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end"),
                    "sum_value", "row_count"))


def _data_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter((F.col("kind") == "data") & F.col("value").isNotNull())


def watermarked_sliding_sums(ticks: DataFrame, size: str = "4 seconds", slide: str = "2 seconds",
                             delay: str = "0 seconds") -> DataFrame:
    """Sums of data ticks per window, emitted once per window when the watermark passes its end.

    The watermark trails the largest event time seen by ``delay`` and moves
    between micro-batches; rows of windows that it has closed are dropped as they
    come. Copies sharing a ``tick_id`` fall into the same windows and are merged
    there, so no row of an open window is lost and the state holds open windows
    only. Use append mode; a window still open when the input ends is not emitted.
    """
    rows = _data_ticks(tick_event_time(ticks).withWatermark("event_time", delay))
    once = (rows.groupBy(F.window("event_time", size, slide).alias("tick_window"), "tick_id")
            .agg(F.max("value").alias("value")))
    return _closed_windows(once, "tick_window")


def watermarked_tumbling_sums(ticks: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """:func:`watermarked_sliding_sums` over windows that do not overlap."""
    return watermarked_sliding_sums(ticks, size, size, delay)


def watermarked_session_sums(ticks: DataFrame, gap: str = "1 second", delay: str = "0 seconds") -> DataFrame:
    """Sums of data ticks per session, emitted when the watermark passes ``gap`` after its last tick.

    A tick exactly ``gap`` after the last one still joins. Copies are removed by
    ``tick_id`` before the watermark is set, so late ticks of an open session count;
    that state keeps every ``tick_id``. Use append mode.
    """
    rows = _data_ticks(tick_event_time(ticks.dropDuplicates(["tick_id"])).withWatermark("event_time", delay))
    # A session on a stream needs a key, and all of these rows are of one kind.
    sessions = rows.groupBy(F.session_window("event_time", gap).alias("session"), "kind").agg(
        F.sum(F.col("value").cast("bigint")).alias("sum_value"), F.count(F.lit(1)).alias("row_count"))
    return sessions.select(F.col("session.start").alias("window_start"), F.col("session.end").alias("window_end"),
                           "sum_value", "row_count")


def all_rows_window_sums(ticks: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Tumbling sums of data ticks where a late row still updates its window.

    No watermark is set, so no window ever closes: run in update mode, and each
    micro-batch emits the windows it changed with their new totals (for example
    into :func:`rillet.sinks.upserts.stream_upserts_to`). Copies sharing a
    ``tick_id`` count once; the state holds every window and every ``tick_id``
    seen, spread over the shuffle partitions of the state store.
    """
    rows = tick_event_time(ticks).dropDuplicates(["tick_id"])
    data = rows.filter((F.col("kind") == "data") & F.col("value").isNotNull())
    return (data.groupBy(F.window("event_time", size).alias("w"))
            .agg(F.sum(F.col("value").cast("bigint")).alias("sum_value"), F.count(F.lit(1)).alias("row_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sum_value", "row_count"))


def drop_redelivered(stream: DataFrame, key: str, time_col: str, delay: str) -> DataFrame:
    """Drop copies of a row, whenever they arrive; later steps see a watermark of ``delay``.

    Copies are removed before the watermark is set, so no late original is lost;
    the state keeps every ``key``.
    """
    return stream.dropDuplicates([key]).withWatermark(time_col, delay)


# --- processing-time windows -----------------------------------------------------

def band_wallclock_windows(feed: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Average salary and count per band in windows of the clock at processing time.

    The clock is read once per micro-batch. Emit in update mode: a window's row
    is re-emitted whenever a micro-batch adds rows to it.
    """
    rows = (feed.filter(F.col("age").isNotNull() & F.col("salary").isNotNull())
            .withColumn("band", band("age")).withColumn("processed_at", F.current_timestamp()))
    return (rows.groupBy("band", F.window("processed_at", size).alias("w"))
            .agg((F.sum(F.col("salary").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("avg_salary"),
                 F.count(F.lit(1)).alias("row_count"))
            .select("band", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_salary", "row_count"))


def band_wallclock_sessions(feed: DataFrame, gap_ms: int = 1000) -> DataFrame:
    """Average salary and count per band and session of the clock at processing time.

    A session ends after ``gap_ms`` without records of its band. A timer closes it,
    so no further record is needed; use append mode with a processing-time trigger.
    """
    rows = (feed.filter(F.col("age").isNotNull() & F.col("salary").isNotNull())
            .select(band("age").alias("band"), "salary"))
    sessions = clock_session_stream(rows, ["band"], gap_ms, [("total", "sum", "salary"), ("row_count", "count", "salary")])
    return sessions.select("band", "window_start", "window_end", (F.col("total") / F.col("row_count")).alias("avg_salary"), "row_count")


def band_wallclock_lines(windows: DataFrame) -> DataFrame:
    """``(band,average,count)`` text lines for the window sinks."""
    return windows.select(tuple_text("band", "avg_salary", "row_count").alias("value"))


# --- as-of exclusion with keyed state ---------------------------------------------

_LISTED_STATE = StructType([StructField("listed_from", LongType())])


def _as_of_fold(key_col: str, columns: Sequence[str]):
    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(frames), ignore_index=True)
        # Listings sort before feed rows of the same instant: a tie drops the row.
        pdf = pdf.sort_values(["_t", "_is_row"], kind="stable").reset_index(drop=True)
        listed = pdf["_is_row"].to_numpy() == 0
        times = pdf["_t"].to_numpy(dtype="int64")
        since = state.get[0] if state.exists else None
        first_here = np.where(listed, times, np.iinfo(np.int64).max)
        earliest = np.minimum.accumulate(first_here) if len(first_here) else first_here
        if since is not None:
            earliest = np.minimum(earliest, since)
        blocked = earliest <= times
        keep = (~listed) & ~blocked
        if listed.any():
            new_since = int(times[listed].min())
            state.update((new_since if since is None else min(since, new_since),))
        yield pdf.loc[keep, list(columns)]

    return fold


def exclude_as_of_stream(feed: DataFrame, listings: DataFrame, key: str, feed_time: str,
                         listed_time: str) -> DataFrame:
    """Drop feed rows whose ``key`` was listed at or before the row's time; listings never expire.

    Both streams are merged and keyed by ``key``; the earliest listing time of
    each key is kept as state that survives restarts. A listing must reach the
    job no later than the feed rows it should block; rows emitted before a
    late listing arrives are not withdrawn.
    """
    columns = feed.columns
    rows = feed.select("*", F.unix_micros(F.col(feed_time)).alias("_t"), F.lit(1).alias("_is_row"))
    marks = listings.select(F.col(key), F.unix_micros(F.col(listed_time)).alias("_t"), F.lit(0).alias("_is_row"))
    merged = rows.unionByName(marks, allowMissingColumns=True)
    return (merged.groupBy(key)
            .applyInPandasWithState(_as_of_fold(key, columns), feed.schema, _LISTED_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


# --- relay ----------------------------------------------------------------------

def relay_batch(batch: DataFrame, min_chars: int = 5) -> tuple[DataFrame, DataFrame]:
    """Kept messages before upper-casing, and the upper-cased values to publish."""
    kept = batch.filter(F.col("value").isNotNull() & (F.length("value") > min_chars))
    return kept, kept.select(F.upper("value").alias("value"))


def start_relay(spark: SparkSession, servers: str, in_topic: str, out_topic: str, checkpoint_dir: str, *,
                min_chars: int = 5) -> StreamingQuery:
    """Consume ``in_topic``, print kept messages, publish them upper-cased and keyless to ``out_topic``.

    Delivery to the output topic is at least once: a micro-batch replayed after
    a failure may publish its messages again. Needs the Kafka connector.
    """
    from ..sources.text import kafka_options

    source = spark.readStream.format("kafka").options(**kafka_options(servers, in_topic)).load()
    values = source.select(F.col("value").cast("string").alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept, upper = relay_batch(batch, min_chars)
        print_rows(kept)
        upper.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", out_topic).save()

    return (values.writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir).start())
