"""Windows and late rows of the stream that read the ticks in its recorded batches.

A stream learns how far event time has come only between batches. Whether a tick is late for
its window therefore depends on where the batches were cut, which the stream recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import maybe_broadcast
from ..operators.scan import Agg, running, scan_layout
from ..operators.windows import to_timestamp_ms, window_start
from ..session import cut_lineage
from ..sinks.text import write_table
from ..sources.tables import read_table
from .ticks import TUMBLE_MS, tick_arrivals

_IS_DATA = "kind = 'data' AND value IS NOT NULL"


def batched_ticks(ticks: DataFrame, batches: DataFrame, width: int | None = None) -> DataFrame:
    """``ticks`` with ``batch_no``, the number of the batch that read them, and their ``window_ms``.

    A batch ends at its ``last_tick_id``; ticks above the last one are in one more batch.
    """
    # Ticks and batch ends in one order, a tick before the end that carries its id.
    ends = batches.select((F.col("last_tick_id") * 2 + 1).alias("_place"))
    both = ticks.withColumn("_place", F.col("tick_id") * 2).unionByName(ends, allowMissingColumns=True)
    is_end = F.col("tick_id").isNull().cast("bigint")
    width = width or scan_layout(ticks, "tick_id")["width"]
    counted = running(both, [], ["_place"], [Agg("_ended", "sum", is_end)], width=2 * width)
    return counted.filter("tick_id IS NOT NULL").select(
        *ticks.columns, (F.col("_ended") + 1).alias("batch_no"), window_start(F.col("epoch_ms"), TUMBLE_MS).alias("window_ms"))


def window_closings(shares: DataFrame, batches: DataFrame) -> DataFrame:
    """``window_ms, closed_in_batch`` from the windows and batches that ticks fell into.

    A window is closed by the batch after the first one that read a time at or past its end; it stays open if there is none.
    """
    last = shares.select(F.max("batch_no")).scalar()
    total = F.greatest(last, batches.select(F.count(F.lit(1))).scalar())
    windows = (shares.groupBy("window_ms").agg(F.min("batch_no").alias("_read_in"))
               .withColumn("_back", -F.col("window_ms") / TUMBLE_MS))
    # In falling order of time, all rows before a window lie at or past its end.
    passed = running(windows.withColumn("_back", F.col("_back").cast("bigint")), [], ["_back"],
                     [Agg("_passed_in", "min", F.col("_read_in"))], exclusive=True)
    closing = F.when(F.col("_passed_in") < total, F.col("_passed_in") + 1)
    return passed.select("window_ms", closing.alias("closed_in_batch"))


def _read(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ticks with their batch, totals per window and batch, and when each window closed."""
    batches = read_table(spark, base_dir, "tick_batches")
    width = scan_layout(read_table(spark, base_dir, "ticks"), "tick_id")["width"]
    ticks = batched_ticks(tick_arrivals(spark, base_dir), batches, width)
    shares = cut_lineage(ticks.groupBy("window_ms", "batch_no").agg(
        F.count_if(F.expr(_IS_DATA)).alias("rows"), F.sum(F.when(F.expr(_IS_DATA), F.col("value").cast("bigint"))).alias("total")))
    return ticks, shares, cut_lineage(window_closings(shares, batches))


def _windows(shares: DataFrame, closings: DataFrame) -> DataFrame:
    late = F.coalesce(F.col("batch_no") > F.col("closed_in_batch"), F.lit(False))
    return (shares.filter("rows > 0").join(closings, "window_ms").groupBy("window_ms")
            .agg(F.coalesce(F.sum(F.when(~late, F.col("rows"))), F.lit(0)).alias("row_count"),
                 F.sum(F.when(~late, F.col("total"))).alias("sum_value"),
                 F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_count"),
                 F.min("closed_in_batch").alias("closed_in_batch"))
            .select(to_timestamp_ms(F.col("window_ms")).alias("window_start"), "row_count", "sum_value", "late_count", "closed_in_batch"))


def tick_sum_5s_recorded_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick sums per 5-second window and how many ticks came too late for it, given the recorded batches."""
    _, shares, closings = _read(spark, base_dir)
    return _windows(shares, closings)


def write_recorded_windows(spark: SparkSession, base_dir: str, windows_path: str, late_path: str) -> None:
    """Write the window sums and, to a table of their own, the late ticks; each data tick is in exactly one of them."""
    ticks, shares, closings = _read(spark, base_dir)
    write_table(_windows(shares, closings), windows_path, "overwrite")
    late = (ticks.filter(_IS_DATA).join(maybe_broadcast(closings), "window_ms").filter("batch_no > closed_in_batch")
            .select("tick_id", "epoch_ms", "value", to_timestamp_ms(F.col("window_ms")).alias("window_start"), "batch_no", "closed_in_batch"))
    write_table(late, late_path, "overwrite")


TICK_SUM_5S_RECORDED_BATCHES_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks),
r AS (SELECT t.*, 1 + (SELECT COUNT(*) FROM tick_batches b WHERE b.last_tick_id < t.tick_id) AS batch_no,
        epoch_ms - epoch_ms % 5000 AS w FROM t),
m AS (SELECT batch_no, MAX(epoch_ms) AS top FROM r GROUP BY batch_no),
n AS (SELECT unnest(range(1, 1 + greatest((SELECT MAX(batch_no) FROM r), (SELECT COUNT(*) FROM tick_batches)))) AS b),
s AS (SELECT n.b, MAX(m.top) AS seen FROM n JOIN m ON m.batch_no < n.b GROUP BY n.b),
d AS (SELECT * FROM r WHERE kind = 'data' AND value IS NOT NULL),
c AS (SELECT w, MIN(s.b) AS closed FROM (SELECT DISTINCT w FROM d) LEFT JOIN s ON s.seen >= w + 5000 GROUP BY w)
SELECT make_timestamp(d.w * 1000) AS window_start, COUNT(*) FILTER (closed IS NULL OR batch_no <= closed) AS row_count,
  CAST(SUM(value) FILTER (closed IS NULL OR batch_no <= closed) AS BIGINT) AS sum_value,
  COUNT(*) FILTER (batch_no > closed) AS late_count, MIN(closed) AS closed_in_batch
FROM d JOIN c USING (w) GROUP BY d.w
"""
