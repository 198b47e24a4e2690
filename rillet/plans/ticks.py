"""Jobs over the event-tick feed: redelivery, lateness, event-time windows and sessions.

Ticks arrive in ``tick_id`` order with event time ``epoch_ms``; heartbeat rows
carry no value. A job that tracks the largest event time seen so far treats a
row as late for a window when the window has ended at or before that time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.batches import count_batches, ordered_values
from ..operators.records import drop_copies
from ..operators.scan import TARGET_BLOCK_ROWS, Agg, scan_layout, row_number, running
from ..operators.sessions import Partial, gap_sessions, gaps_between
from ..operators.windows import sliding_starts, to_timestamp_ms, window_start, with_max_seen
from ..session import checkpoint_root
from ..sources.tables import read_table, replay_table
from ..streaming.jobs import watermarked_tumbling_sums

TUMBLE_MS = 5_000
SLIDE_SIZE_MS = 4_000
SLIDE_MS = 2_000
SESSION_GAP_MS = 1_000
LATE_DELAY_MS = 2_000
SILENCE_MS = 60_000
VALUE_MIN, VALUE_MAX = 0, 99


def tick_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tick feed with redelivered copies removed."""
    return drop_copies(read_table(spark, base_dir, "ticks"), "tick_id")


def tick_layout(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Block layout of ``tick_id`` for the ordered scans, measured on the raw feed."""
    return scan_layout(read_table(spark, base_dir, "ticks"), "tick_id")


def _is_data_value() -> F.Column:
    return (F.col("kind") == "data") & F.col("value").isNotNull()


def tick_redelivery_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tick once: copies sharing a ``tick_id`` collapse to one row, nothing else changes."""
    return tick_arrivals(spark, base_dir).select("tick_id", "epoch_ms", "value", "kind")


TICK_REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT tick_id, epoch_ms, value, kind FROM ticks"


def tick_feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality report: copies, heartbeats, missing and out-of-range values, disorder."""
    raw = read_table(spark, base_dir, "ticks")
    total = raw.select(F.count(F.lit(1))).scalar()
    seen = with_max_seen(tick_arrivals(spark, base_dir), ["tick_id"], F.col("epoch_ms"),
                         **tick_layout(spark, base_dir))
    data = F.col("kind") == "data"

    def count_if(cond):
        return F.count_if(cond)

    report = seen.agg(
        F.count(F.lit(1)).alias("distinct_ticks"),
        count_if(F.col("kind") == "heartbeat").alias("heartbeat_rows"),
        count_if(data & F.col("value").isNull()).alias("null_values"),
        count_if(data & ((F.col("value") < VALUE_MIN) | (F.col("value") > VALUE_MAX))).alias("out_of_range"),
        count_if(F.col("epoch_ms") < F.col("max_seen")).alias("out_of_order"))
    return report.select(total.alias("total_rows"), "distinct_ticks",
                         (total - F.col("distinct_ticks")).alias("redelivered_copies"),
                         "heartbeat_rows", "null_values", "out_of_range", "out_of_order")


TICK_FEED_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks),
s AS (SELECT *, MAX(epoch_ms) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ms FROM d)
SELECT (SELECT COUNT(*) FROM ticks) AS total_rows, COUNT(*) AS distinct_ticks,
  (SELECT COUNT(*) FROM ticks) - COUNT(*) AS redelivered_copies,
  COUNT(*) FILTER (WHERE kind = 'heartbeat') AS heartbeat_rows,
  COUNT(*) FILTER (WHERE kind = 'data' AND value IS NULL) AS null_values,
  COUNT(*) FILTER (WHERE kind = 'data' AND (value < 0 OR value > 99)) AS out_of_range,
  COUNT(*) FILTER (WHERE epoch_ms < ms) AS out_of_order
FROM s
"""


# --- lateness ------------------------------------------------------------------

def tick_late_flags(spark: SparkSession, base_dir: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Flag ticks behind a watermark trailing the largest event time seen so far by ``delay_ms``."""
    seen = with_max_seen(tick_arrivals(spark, base_dir), ["tick_id"], F.col("epoch_ms"),
                         **tick_layout(spark, base_dir))
    watermark = F.col("max_seen") - F.lit(delay_ms)
    return seen.select("tick_id", "epoch_ms", watermark.alias("watermark_ms"),
                       F.coalesce(F.col("epoch_ms") < watermark, F.lit(False)).alias("is_late"))


TICK_LATE_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks),
s AS (SELECT *, MAX(epoch_ms) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
      FROM d)
SELECT tick_id, epoch_ms, wm AS watermark_ms, COALESCE(epoch_ms < wm, false) AS is_late FROM s
"""


def tick_late_by_heartbeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag data ticks behind a watermark that only heartbeat marker rows advance."""
    marks = F.when(F.col("kind") == "heartbeat", F.col("epoch_ms"))
    seen = with_max_seen(tick_arrivals(spark, base_dir), ["tick_id"], marks, name="watermark_ms",
                         **tick_layout(spark, base_dir))
    return (seen.filter(F.col("kind") == "data")
            .select("tick_id", "epoch_ms", "watermark_ms",
                    F.coalesce(F.col("epoch_ms") < F.col("watermark_ms"), F.lit(False)).alias("is_late")))


TICK_LATE_BY_HEARTBEAT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks),
s AS (SELECT *, MAX(CASE WHEN kind = 'heartbeat' THEN epoch_ms END)
        OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM d)
SELECT tick_id, epoch_ms, wm AS watermark_ms, COALESCE(epoch_ms < wm, false) AS is_late FROM s WHERE kind = 'data'
"""


# --- event-time windows that ignore late rows --------------------------------

def _seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_max_seen(tick_arrivals(spark, base_dir), ["tick_id"], F.col("epoch_ms"),
                         **tick_layout(spark, base_dir))


def _window_sums(df: DataFrame, size: int) -> DataFrame:
    return (df.groupBy("window_start").agg(F.sum(F.col("value").cast("bigint")).alias("sum_value"),
                                           F.count(F.lit(1)).alias("row_count"))
            .select(to_timestamp_ms(F.col("window_start")).alias("window_start"),
                    to_timestamp_ms(F.col("window_start") + F.lit(size)).alias("window_end"),
                    "sum_value", "row_count"))


def _closed(window_end: F.Column) -> F.Column:
    return F.col("max_seen").isNotNull() & (window_end <= F.col("max_seen"))


def tick_tumbling_sum_5s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of tick values per 5-second event-time window, ignoring rows whose window had closed."""
    rows = _seen(spark, base_dir).withColumn("window_start", window_start(F.col("epoch_ms"), TUMBLE_MS))
    counted = rows.filter(~_closed(F.col("window_start") + F.lit(TUMBLE_MS)) & _is_data_value())
    return _window_sums(counted, TUMBLE_MS)


_SEEN_CTE = """
WITH d AS (SELECT DISTINCT * FROM ticks),
s AS (SELECT *, MAX(epoch_ms) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ms FROM d)
"""

TICK_TUMBLING_SUM_5S_SQL = _SEEN_CTE + """,
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM s)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
  SUM(value) AS sum_value, COUNT(*) AS row_count
FROM w WHERE kind = 'data' AND value IS NOT NULL AND NOT (ms IS NOT NULL AND ws + 5000 <= ms)
GROUP BY ws
"""


def tick_tumbling_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: data ticks that the 5-second window job ignores because their window had closed."""
    rows = _seen(spark, base_dir).withColumn("window_start", window_start(F.col("epoch_ms"), TUMBLE_MS))
    late = rows.filter(_closed(F.col("window_start") + F.lit(TUMBLE_MS)) & _is_data_value())
    return late.select("tick_id", "epoch_ms", "value", to_timestamp_ms(F.col("window_start")).alias("window_start"),
                       F.col("max_seen").alias("max_seen_ms"))


TICK_TUMBLING_LATE_ROWS_SQL = _SEEN_CTE + """,
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM s)
SELECT tick_id, epoch_ms, value, make_timestamp(ws * 1000) AS window_start, ms AS max_seen_ms
FROM w WHERE kind = 'data' AND value IS NOT NULL AND ms IS NOT NULL AND ws + 5000 <= ms
"""


def tick_sliding_sum_4s_2s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick sums in 4-second windows sliding every 2 seconds; a row skips only windows already closed."""
    rows = _seen(spark, base_dir).filter(_is_data_value())
    exploded = rows.withColumn("window_start", F.explode(sliding_starts(F.col("epoch_ms"), SLIDE_SIZE_MS, SLIDE_MS)))
    counted = exploded.filter(~_closed(F.col("window_start") + F.lit(SLIDE_SIZE_MS)))
    return _window_sums(counted, SLIDE_SIZE_MS)


TICK_SLIDING_SUM_4S_2S_SQL = _SEEN_CTE + """,
w AS (SELECT *, epoch_ms - (((epoch_ms % 2000) + 2000) % 2000) - k * 2000 AS ws FROM s, (VALUES (0), (1)) AS t(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
  SUM(value) AS sum_value, COUNT(*) AS row_count
FROM w WHERE kind = 'data' AND value IS NOT NULL AND NOT (ms IS NOT NULL AND ws + 4000 <= ms)
GROUP BY ws
"""


def tick_tumbling_sum_5s_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final 5-second window sums when late rows still update their windows."""
    rows = tick_arrivals(spark, base_dir).filter(_is_data_value())
    return _window_sums(rows.withColumn("window_start", window_start(F.col("epoch_ms"), TUMBLE_MS)), TUMBLE_MS)


TICK_TUMBLING_SUM_5S_ALL_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
  SUM(value) AS sum_value, COUNT(*) AS row_count
FROM w GROUP BY ws
"""


# --- sessions and silences -----------------------------------------------------

def _sessions(rows: DataFrame, extra: list[Partial]) -> DataFrame:
    t = F.col("epoch_ms")
    return gap_sessions(rows, [], t, t + F.lit(SESSION_GAP_MS), SESSION_GAP_MS,
                        [Partial("sum_value", "sum", F.col("value").cast("bigint")),
                         Partial("row_count", "sum", F.lit(1).cast("bigint")), *extra])


def tick_session_sum_1s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick sums per event-time session closed by one second without data; late rows ignored."""
    seen = _seen(spark, base_dir)
    on_time = seen.filter(~(F.col("max_seen").isNotNull()
                            & (F.col("epoch_ms") + F.lit(SESSION_GAP_MS) <= F.col("max_seen"))))
    sessions = _sessions(on_time.filter(_is_data_value()), [])
    return sessions.select(to_timestamp_ms(F.col("session_start")).alias("window_start"),
                           to_timestamp_ms(F.col("session_reach")).alias("window_end"), "sum_value", "row_count")


TICK_SESSION_SUM_1S_SQL = _SEEN_CTE + """,
k AS (SELECT * FROM s WHERE kind = 'data' AND value IS NOT NULL AND NOT (ms IS NOT NULL AND epoch_ms + 1000 <= ms)),
g AS (SELECT *, CASE WHEN epoch_ms - LAG(epoch_ms) OVER (ORDER BY epoch_ms, tick_id) <= 1000 THEN 0 ELSE 1 END AS st FROM k),
q AS (SELECT *, SUM(st) OVER (ORDER BY epoch_ms, tick_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT make_timestamp(MIN(epoch_ms) * 1000) AS window_start, make_timestamp((MAX(epoch_ms) + 1000) * 1000) AS window_end,
  SUM(value) AS sum_value, COUNT(*) AS row_count
FROM q GROUP BY sid
"""


def tick_session_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, sum, value range and duration of each burst of data ticks, late rows included."""
    rows = tick_arrivals(spark, base_dir).filter(_is_data_value())
    sessions = _sessions(rows, [Partial("min_value", "min", F.col("value")),
                                Partial("max_value", "max", F.col("value"))])
    return sessions.select(to_timestamp_ms(F.col("session_start")).alias("window_start"),
                           to_timestamp_ms(F.col("session_reach")).alias("window_end"),
                           (F.col("session_last") - F.col("session_start")).alias("duration_ms"),
                           "row_count", "sum_value", "min_value", "max_value")


TICK_SESSION_PROFILE_SQL = """
WITH k AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_ms - LAG(epoch_ms) OVER (ORDER BY epoch_ms, tick_id) <= 1000 THEN 0 ELSE 1 END AS st FROM k),
q AS (SELECT *, SUM(st) OVER (ORDER BY epoch_ms, tick_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT make_timestamp(MIN(epoch_ms) * 1000) AS window_start, make_timestamp((MAX(epoch_ms) + 1000) * 1000) AS window_end,
  MAX(epoch_ms) - MIN(epoch_ms) AS duration_ms, COUNT(*) AS row_count, SUM(value) AS sum_value,
  MIN(value) AS min_value, MAX(value) AS max_value
FROM q GROUP BY sid
"""


def tick_feed_gaps(spark: SparkSession, base_dir: str, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Silences longer than ``silence_ms`` of event time with no tick of any kind."""
    gaps = gaps_between(read_table(spark, base_dir, "ticks"), [], F.col("epoch_ms"), silence_ms)
    return gaps.select(to_timestamp_ms(F.col("gap_start")).alias("gap_start"),
                       to_timestamp_ms(F.col("gap_end")).alias("gap_end"),
                       (F.col("gap_end") - F.col("gap_start")).alias("gap_ms"))


TICK_FEED_GAPS_SQL = """
WITH d AS (SELECT DISTINCT epoch_ms FROM ticks),
g AS (SELECT LAG(epoch_ms) OVER (ORDER BY epoch_ms) AS prev, epoch_ms FROM d)
SELECT make_timestamp(prev * 1000) AS gap_start, make_timestamp(epoch_ms * 1000) AS gap_end, epoch_ms - prev AS gap_ms
FROM g WHERE epoch_ms - prev > 60000
"""


# --- whole-window folds over 5-second windows ----------------------------------
# These see every data tick of a window, late or not, in arrival (tick_id) order.

def _window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tick_arrivals(spark, base_dir).filter(_is_data_value())
    return rows.select("tick_id", "epoch_ms", "value",
                       window_start(F.col("epoch_ms"), TUMBLE_MS).alias("window_start"))


def _window_bounds(df: DataFrame) -> list:
    return [to_timestamp_ms(F.col("window_start")).alias("window_start"),
            to_timestamp_ms(F.col("window_start") + F.lit(TUMBLE_MS)).alias("window_end")]


def tick_window_value_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values of each 5-second window as one list in arrival (``tick_id``) order.

    A window's list grows with the feed's rate, not with the length of the
    feed, so the list is built with a partial ``collect_list`` per task and
    sorted once per window. ``tick_window_value_rows`` gives the same content
    in long form for windows too dense to hold as one value.
    """
    rows = _window_rows(spark, base_dir)
    out = rows.groupBy("window_start").agg(ordered_values("tick_id", F.col("value")).alias("tick_values"))
    return out.select(*_window_bounds(out), "tick_values")


TICK_WINDOW_VALUE_LIST_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
  LIST(value ORDER BY tick_id) AS tick_values
FROM w GROUP BY ws
"""


def tick_window_value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values of each 5-second window in arrival order, one row per list position.

    Numbered with the blocked scan, so a window of any density is spread over
    many tasks; a sink can fold the rows of a window into one line.
    """
    rows = _window_rows(spark, base_dir)
    numbered = row_number(rows, ["window_start"], ["tick_id"], "position", **tick_layout(spark, base_dir))
    return numbered.select(*_window_bounds(numbered), "position", "tick_id", "value")


TICK_WINDOW_VALUE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
  ROW_NUMBER() OVER (PARTITION BY ws ORDER BY tick_id) AS position, tick_id, value
FROM w
"""


def tick_window_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median tick value per 5-second window, from every row of the window.

    Values are counted per ``(window, value)`` first, so the ordered scan runs
    over distinct values instead of rows; the median is the mean of the values
    at positions ``floor((n+1)/2)`` and ``ceil((n+1)/2)``.
    """
    rows = _window_rows(spark, base_dir)
    hist = rows.groupBy("window_start", "value").agg(F.count(F.lit(1)).alias("_n"))
    cum = running(hist, ["window_start"], ["value"], [Agg("_upto", "sum", F.col("_n"))],
                  width=TARGET_BLOCK_ROWS)
    totals = hist.groupBy("window_start").agg(F.sum("_n").alias("row_count"))
    ranked = cum.join(totals, "window_start")
    lo = F.floor((F.col("row_count") + 1) / 2)
    hi = F.ceil((F.col("row_count") + 1) / 2)
    before = F.col("_upto") - F.col("_n")
    picked = ranked.select(
        "window_start", "row_count",
        F.when((before < lo) & (F.col("_upto") >= lo), F.col("value")).alias("_lo"),
        F.when((before < hi) & (F.col("_upto") >= hi), F.col("value")).alias("_hi"))
    med = picked.groupBy("window_start", "row_count").agg(F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return med.select(*_window_bounds(med), "row_count",
                      ((F.col("_lo").cast("double") + F.col("_hi")) / 2.0).alias("median_value"))


TICK_WINDOW_MEDIAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
  COUNT(*) AS row_count, CAST(MEDIAN(value) AS DOUBLE) AS median_value
FROM w GROUP BY ws
"""

FIRE_EVERY = 3


def tick_window_count_3_purge(spark: SparkSession, base_dir: str, n: int = FIRE_EVERY) -> DataFrame:
    """Within each 5-second window, fire on every ``n``-th tick with the sum since the last firing.

    Firing purges the window's contents, so each firing covers a batch of ``n``
    ticks; ticks after the last firing of a window never fire.
    """
    rows = _window_rows(spark, base_dir)
    fired = count_batches(rows, ["window_start"], ["tick_id"], n,
                          [F.sum(F.col("value").cast("bigint")).alias("sum_value"),
                           F.max("tick_id").alias("last_tick_id")], **tick_layout(spark, base_dir))
    return fired.select(to_timestamp_ms(F.col("window_start")).alias("window_start"),
                        F.col("batch_no").alias("fire_no"), "sum_value", "last_tick_id")


TICK_WINDOW_COUNT_3_PURGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d),
b AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY ws ORDER BY tick_id) - 1) // 3 + 1 AS fire_no FROM w)
SELECT make_timestamp(ws * 1000) AS window_start,
  fire_no, SUM(value) AS sum_value, MAX(tick_id) AS last_tick_id
FROM b GROUP BY ws, fire_no HAVING COUNT(*) = 3
"""

KEEP_LAST = 5


def tick_window_last_5_sum(spark: SparkSession, base_dir: str, keep: int = KEEP_LAST) -> DataFrame:
    """Per window, the sum of the ``keep`` ticks that arrived last; earlier ticks are evicted.

    Top-``keep`` is taken in two rounds: within each ``(window, tick_id block)``
    and then among those candidates, so no task sorts a whole hot window.
    """
    rows = _window_rows(spark, base_dir).withColumn("_blk", F.floor(F.col("tick_id") / F.lit(1 << 16)))
    local = Window.partitionBy("window_start", "_blk").orderBy(F.col("tick_id").desc())
    candidates = rows.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= keep)
    final = Window.partitionBy("window_start").orderBy(F.col("tick_id").desc())
    kept = candidates.withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= keep)
    out = kept.groupBy("window_start").agg(F.count(F.lit(1)).alias("kept_count"),
                                           F.sum(F.col("value").cast("bigint")).alias("sum_value"))
    return out.select(*_window_bounds(out), "kept_count", "sum_value")


TICK_WINDOW_LAST_5_SUM_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ws ORDER BY tick_id DESC) AS rn FROM w)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
  COUNT(*) AS kept_count, SUM(value) AS sum_value
FROM r WHERE rn <= 5 GROUP BY ws
"""

NEAR_THRESHOLD = 10


def tick_window_near_last_sum(spark: SparkSession, base_dir: str, threshold: int = NEAR_THRESHOLD) -> DataFrame:
    """Per window, the sum of ticks whose value is less than ``threshold`` away from the last-arrived value.

    The last-arrived value comes from one aggregate row per window, joined back
    to the rows on the window; a difference of exactly ``threshold`` is evicted.
    """
    rows = _window_rows(spark, base_dir)
    last = rows.groupBy("window_start").agg(F.max_by("value", "tick_id").alias("last_value"))
    near = rows.join(last, "window_start").filter(F.abs(F.col("value").cast("bigint") - F.col("last_value")) < threshold)
    out = near.groupBy("window_start", "last_value").agg(F.count(F.lit(1)).alias("kept_count"),
                                                         F.sum(F.col("value").cast("bigint")).alias("sum_value"))
    return out.select(*_window_bounds(out), "last_value", "kept_count", "sum_value")


TICK_WINDOW_NEAR_LAST_SUM_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d),
l AS (SELECT ws, arg_max(value, tick_id) AS last_value FROM w GROUP BY ws)
SELECT make_timestamp(w.ws * 1000) AS window_start, make_timestamp((w.ws + 5000) * 1000) AS window_end,
  last_value, COUNT(*) AS kept_count, SUM(value) AS sum_value
FROM w JOIN l ON w.ws = l.ws WHERE abs(value - last_value) < 10 GROUP BY w.ws, last_value
"""

RECENT_MS = 1_000


def tick_window_recent_sum(spark: SparkSession, base_dir: str, recent_ms: int = RECENT_MS) -> DataFrame:
    """Per window, the sum of ticks at most ``recent_ms`` older than the window's newest tick."""
    rows = _window_rows(spark, base_dir)
    newest = rows.groupBy("window_start").agg(F.max("epoch_ms").alias("_newest"))
    recent = rows.join(newest, "window_start").filter(F.col("epoch_ms") >= F.col("_newest") - recent_ms)
    out = recent.groupBy("window_start").agg(F.count(F.lit(1)).alias("kept_count"),
                                             F.sum(F.col("value").cast("bigint")).alias("sum_value"))
    return out.select(*_window_bounds(out), "kept_count", "sum_value")


TICK_WINDOW_RECENT_SUM_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticks WHERE kind = 'data' AND value IS NOT NULL),
w AS (SELECT *, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS ws FROM d),
n AS (SELECT ws, MAX(epoch_ms) AS newest FROM w GROUP BY ws)
SELECT make_timestamp(w.ws * 1000) AS window_start, make_timestamp((w.ws + 5000) * 1000) AS window_end,
  COUNT(*) AS kept_count, SUM(value) AS sum_value
FROM w JOIN n ON w.ws = n.ws WHERE epoch_ms >= newest - 1000 GROUP BY w.ws
"""


def tick_tumbling_watermark_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-second tick sums as a stream writes them once the watermark has closed each window.

    The table is read as a stream and the windows go to a new folder under
    ``spark.checkpoint.dir``. Windows that end after the last event time stay open
    and are missing from the result.
    """
    folder = f"{checkpoint_root(spark)}/tick-windows-{uuid.uuid4().hex}"
    windows = watermarked_tumbling_sums(replay_table(spark, base_dir, "ticks"))
    (windows.writeStream.format("parquet").option("path", f"{folder}/windows")
     .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(windows.schema).parquet(f"{folder}/windows")
