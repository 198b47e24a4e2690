"""Jobs over keyed readings: running totals, count batches, sessions and key reports.

``reading_id`` is the arrival order and ``sent_at`` the sender's clock; one key
carries a large share of all rows, so every per-key scan uses the blocked scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.batches import count_batches, ordered_values
from ..operators.records import latest_per_key
from ..operators.scan import Agg, scan_layout, running
from ..operators.sessions import Partial, gap_sessions, idle_reset_sum
from ..operators.windows import micros, to_timestamp_us, tumbling
from ..sources.tables import read_table

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "keyed_values")


def reading_layout(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Block layout of ``reading_id`` for the ordered scans, measured on the raw table."""
    return scan_layout(readings(spark, base_dir), "reading_id")


# --- running totals -----------------------------------------------------------

def key_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, running count of readings and running sum of their values, one row per reading."""
    rows = readings(spark, base_dir).select("reading_id", "key_id", "value")
    scanned = running(rows, ["key_id"], ["reading_id"],
                      [Agg("running_count", "sum", F.lit(1).cast("bigint")), Agg("_sum", "sum", F.col("value"))],
                      **reading_layout(spark, base_dir))
    return scanned.select("reading_id", "key_id", "running_count",
                          F.coalesce(F.col("_sum"), F.lit(0).cast("bigint")).alias("running_sum"))


KEY_RUNNING_SUM_SQL = """
SELECT reading_id, key_id, COUNT(*) OVER w AS running_count, COALESCE(SUM(value) OVER w, 0) AS running_sum
FROM keyed_values
WINDOW w AS (PARTITION BY key_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def key_running_sum_idle_reset(spark: SparkSession, base_dir: str, idle_us: int = 10 * MINUTE_US) -> DataFrame:
    """Per key, a running total that restarts after ``idle_us`` without readings.

    A reading opens a segment when it is more than the idle time after the
    previous reading of its key in arrival order (see
    :func:`rillet.operators.sessions.idle_reset_sum`).
    """
    rows = readings(spark, base_dir).select("reading_id", "key_id", "value", "sent_at")
    totals = idle_reset_sum(rows, ["key_id"], "reading_id", micros("sent_at"), "value", idle_us)
    return totals.select("reading_id", "key_id", "segment_no", "running_sum")


KEY_RUNNING_SUM_IDLE_RESET_SQL = """
WITH r AS (SELECT *, LAG(sent_at) OVER (PARTITION BY key_id ORDER BY reading_id) AS prev FROM keyed_values),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(sent_at) > epoch_us(prev) + 600000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY key_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_no FROM r)
SELECT reading_id, key_id, segment_no,
  COALESCE(SUM(value) OVER (PARTITION BY key_id, segment_no ORDER BY reading_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_sum
FROM s
"""


# --- sessions and windows ------------------------------------------------------

# Inactivity gap of a reading: long after a high value, short otherwise.
HIGH_VALUE = 5
HIGH_GAP_US = 10 * SECOND_US
LOW_GAP_US = 2 * SECOND_US


def key_session_dynamic_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, sessions whose inactivity gap depends on each reading's value."""
    rows = readings(spark, base_dir)
    t = micros("sent_at")
    gap = F.when(F.col("value") >= HIGH_VALUE, F.lit(HIGH_GAP_US)).otherwise(F.lit(LOW_GAP_US))
    sessions = gap_sessions(rows, ["key_id"], t, t + gap, min(HIGH_GAP_US, LOW_GAP_US),
                            [Partial("row_count", "sum", F.lit(1).cast("bigint")),
                             Partial("sum_value", "sum", F.col("value"))])
    return sessions.select("key_id", to_timestamp_us(F.col("session_start")).alias("session_start"),
                           to_timestamp_us(F.col("session_reach")).alias("session_end"),
                           "row_count", "sum_value")


KEY_SESSION_DYNAMIC_GAP_SQL = """
WITH r AS (SELECT *, epoch_us(sent_at) AS t,
             epoch_us(sent_at) + CASE WHEN value >= 5 THEN 10000000 ELSE 2000000 END AS reach FROM keyed_values),
p AS (SELECT *, MAX(reach) OVER (PARTITION BY key_id ORDER BY t, reading_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
s AS (SELECT *, SUM(CASE WHEN prev_end IS NULL OR t > prev_end THEN 1 ELSE 0 END)
        OVER (PARTITION BY key_id ORDER BY t, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT key_id, make_timestamp(MIN(t)) AS session_start, make_timestamp(MAX(reach)) AS session_end,
  COUNT(*) AS row_count, SUM(value) AS sum_value
FROM s GROUP BY key_id, sid
"""


def key_tumbling_stats_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and one-minute window of send time: count, sum, min and max of readings."""
    rows = readings(spark, base_dir)
    out = tumbling(rows, ["key_id"], micros("sent_at"), MINUTE_US,
                   [F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("sum_value"),
                    F.min("value").alias("min_value"), F.max("value").alias("max_value")])
    return out.select("key_id", to_timestamp_us(F.col("window_start")).alias("window_start"),
                      to_timestamp_us(F.col("window_end")).alias("window_end"),
                      "row_count", "sum_value", "min_value", "max_value")


KEY_TUMBLING_STATS_1M_SQL = """
WITH w AS (SELECT key_id, value, epoch_us(sent_at) - (((epoch_us(sent_at) % 60000000) + 60000000) % 60000000) AS ws
           FROM keyed_values)
SELECT key_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
  COUNT(*) AS row_count, SUM(value) AS sum_value, MIN(value) AS min_value, MAX(value) AS max_value
FROM w GROUP BY key_id, ws
"""


def key_distinct_per_hour_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct keys per hour of send time (HyperLogLog++ sketch)."""
    rows = readings(spark, base_dir)
    out = tumbling(rows, [], micros("sent_at"), HOUR_US,
                   [F.count(F.lit(1)).alias("row_count"),
                    F.approx_count_distinct("key_id", rsd).alias("approx_keys")])
    return out.select(to_timestamp_us(F.col("window_start")).alias("hour_start"), "row_count", "approx_keys")


# --- count batches -----------------------------------------------------------

BATCH_SIZE = 10
LIST_BATCH_SIZE = 20


def key_batch10_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the sum of each complete batch of ten readings in arrival order."""
    out = count_batches(readings(spark, base_dir), ["key_id"], ["reading_id"], BATCH_SIZE,
                        [F.sum("value").alias("sum_value"), F.min("reading_id").alias("first_reading_id"),
                         F.max("reading_id").alias("last_reading_id")],
                        **reading_layout(spark, base_dir))
    return out.select("key_id", "batch_no", "sum_value", "first_reading_id", "last_reading_id")


_BATCH_CTE = """
WITH b AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY key_id ORDER BY reading_id) - 1) // {n} + 1 AS batch_no
           FROM keyed_values)
"""

KEY_BATCH10_SUM_SQL = _BATCH_CTE.format(n=10) + """
SELECT key_id, batch_no, SUM(value) AS sum_value, MIN(reading_id) AS first_reading_id,
  MAX(reading_id) AS last_reading_id
FROM b GROUP BY key_id, batch_no HAVING COUNT(*) = 10
"""


def key_batch10_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, each complete batch of ten readings reduced to sum, min, max and value count."""
    out = count_batches(readings(spark, base_dir), ["key_id"], ["reading_id"], BATCH_SIZE,
                        [F.sum("value").alias("sum_value"), F.min("value").alias("min_value"),
                         F.max("value").alias("max_value"), F.count("value").alias("value_count")],
                        **reading_layout(spark, base_dir))
    return out.select("key_id", "batch_no", "sum_value", "min_value", "max_value", "value_count")


KEY_BATCH10_REDUCE_SQL = _BATCH_CTE.format(n=10) + """
SELECT key_id, batch_no, SUM(value) AS sum_value, MIN(value) AS min_value, MAX(value) AS max_value,
  COUNT(value) AS value_count
FROM b GROUP BY key_id, batch_no HAVING COUNT(*) = 10
"""


def key_batch20_value_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, each complete batch of twenty readings as a list in arrival order, with its sum."""
    out = count_batches(readings(spark, base_dir), ["key_id"], ["reading_id"], LIST_BATCH_SIZE,
                        [ordered_values("reading_id", F.col("value")).alias("readings"),
                         F.sum("value").alias("sum_value")], **reading_layout(spark, base_dir))
    return out.select("key_id", "batch_no", "readings", "sum_value")


KEY_BATCH20_VALUE_LIST_SQL = _BATCH_CTE.format(n=20) + """
SELECT key_id, batch_no, LIST(value ORDER BY reading_id) AS readings, SUM(value) AS sum_value
FROM b GROUP BY key_id, batch_no HAVING COUNT(*) = 20
"""


def key_batch10_open_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the readings of an incomplete last batch of ten, as a batch job would hold them."""
    out = count_batches(readings(spark, base_dir), ["key_id"], ["reading_id"], BATCH_SIZE,
                        [F.sum("value").alias("pending_sum"),
                         F.min("reading_id").alias("first_pending_reading_id")], complete=False,
                        **reading_layout(spark, base_dir))
    return out.select("key_id", "pending_count", "pending_sum", "first_pending_reading_id")


KEY_BATCH10_OPEN_TAIL_SQL = _BATCH_CTE.format(n=10) + """
SELECT key_id, COUNT(*) AS pending_count, SUM(value) AS pending_sum, MIN(reading_id) AS first_pending_reading_id
FROM b GROUP BY key_id, batch_no HAVING COUNT(*) < 10
"""


def key_batch10_sum_restartable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sums of ten readings per key; the table a restartable stream job must end with.

    The recoverable streaming job is :func:`rillet.streaming.jobs.run_count_batch_job`.
    """
    out = count_batches(readings(spark, base_dir), ["key_id"], ["reading_id"], BATCH_SIZE,
                        [F.sum("value").alias("sum_value"), F.max("reading_id").alias("last_reading_id")],
                        **reading_layout(spark, base_dir))
    return out.select("key_id", "batch_no", "sum_value", "last_reading_id")


KEY_BATCH10_SUM_RESTARTABLE_SQL = _BATCH_CTE.format(n=10) + """
SELECT key_id, batch_no, SUM(value) AS sum_value, MAX(reading_id) AS last_reading_id
FROM b GROUP BY key_id, batch_no HAVING COUNT(*) = 10
"""


# --- latest value and key reports -------------------------------------------

def key_latest_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the reading with the largest ``reading_id`` and the key's reading count."""
    return latest_per_key(readings(spark, base_dir), "key_id", "reading_id", ["value", "sent_at"], "readings")


KEY_LATEST_VALUE_SQL = """
SELECT key_id, reading_id, value, make_timestamp(epoch_us(sent_at)) AS sent_at,
  COUNT(*) OVER (PARTITION BY key_id) AS readings
FROM keyed_values QUALIFY ROW_NUMBER() OVER (PARTITION BY key_id ORDER BY reading_id DESC) = 1
"""

TOP_KEYS = 10


def key_top10_by_readings(spark: SparkSession, base_dir: str, k: int = TOP_KEYS) -> DataFrame:
    """The ``k`` keys with the most readings, ties to the smaller key, with their share of all rows."""
    rows = readings(spark, base_dir)
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("key_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("key_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("key_id").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "key_id", "readings",
                      (F.col("readings") / total).cast("double").alias("share"))


KEY_TOP10_BY_READINGS_SQL = """
WITH c AS (SELECT key_id, COUNT(*) AS readings FROM keyed_values GROUP BY key_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY readings DESC, key_id) AS INTEGER) AS rank_no, key_id, readings,
  CAST(readings AS DOUBLE) / (SELECT COUNT(*) FROM keyed_values) AS share
FROM c ORDER BY readings DESC, key_id LIMIT 10
"""


# --- alerts ------------------------------------------------------------------------

SPIKE_MIN_COUNT = 30
SPIKE_DEVIATIONS = 3


def key_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than three standard deviations from the mean of what their key sent before.

    A key is judged once it has sent 30 values. Sums and squares are whole numbers
    taken around the nearest whole mean, so a small spread of large values is exact.
    """
    whole = "decimal(19,0)"
    rows = readings(spark, base_dir).filter(F.col("value").isNotNull()).select("reading_id", "key_id", "value")
    square = F.col("value").cast(whole) * F.col("value").cast(whole)
    scanned = running(rows, ["key_id"], ["reading_id"],
                      [Agg("earlier_count", "sum", F.lit(1).cast("bigint")), Agg("_sum", "sum", F.col("value")),
                       Agg("_squares", "sum", square)], exclusive=True, **reading_layout(spark, base_dir))
    centred = (scanned.filter(F.col("earlier_count") >= SPIKE_MIN_COUNT)
               .withColumn("_centre", F.expr("_sum div earlier_count"))
               .withColumn("_rest", F.expr("_sum % earlier_count")))
    # Sum of (v - centre)^2 = squares - centre * (sum + rest), as sum = centre * count + rest.
    spread = (F.col("_squares") - F.col("_centre").cast(whole) * (F.col("_sum") + F.col("_rest")).cast(whole)).cast("double")
    n, rest = F.col("earlier_count"), F.col("_rest").cast("double")
    judged = centred.select("reading_id", "key_id", "value", "earlier_count",
                            (F.col("_sum").cast("double") / n).alias("earlier_mean"),
                            F.sqrt(F.greatest(spread - rest * rest / n, F.lit(0.0)) / n).alias("earlier_sd"))
    return judged.filter(F.abs(F.col("value") - F.col("earlier_mean")) > SPIKE_DEVIATIONS * F.col("earlier_sd"))


KEY_SPIKE_ALERTS_SQL = """
WITH r AS (SELECT reading_id, key_id, value, COUNT(*) OVER w AS earlier_count, SUM(value) OVER w AS s,
             SUM(CAST(value AS HUGEINT) * value) OVER w AS q FROM keyed_values WHERE value IS NOT NULL
           WINDOW w AS (PARTITION BY key_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT reading_id, key_id, value, earlier_count, CAST(s AS DOUBLE) / earlier_count AS earlier_mean,
        sqrt(CAST(earlier_count * CAST(q AS HUGEINT) - CAST(s AS HUGEINT) * CAST(s AS HUGEINT) AS DOUBLE)) / earlier_count
          AS earlier_sd FROM r WHERE earlier_count >= 30)
SELECT * FROM m WHERE abs(value - earlier_mean) > 3 * earlier_sd
"""
