"""Monitoring over all live feeds together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.scan import Agg, running
from ..operators.windows import micros, to_timestamp_us, window_start
from ..sources.tables import read_table

HOUR_US = 3_600_000_000
# Sequence number and time in microseconds of each feed's records.
FEEDS = {
    "ticks": ("tick_id", lambda: F.col("epoch_ms") * 1000),
    "keyed_values": ("reading_id", lambda: micros("sent_at")),
    "salary_feed": ("seq", lambda: micros("arrived_at")),
    "messages": ("msg_id", lambda: micros("sent_at")),
}


def feed_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and hour: records, redelivered copies, out-of-order records and silent hours before it.

    A record is out of order when an earlier record of its feed has a later time.
    """
    rows = reduce(DataFrame.unionByName, [
        read_table(spark, base_dir, name).select(F.lit(name).alias("feed"), F.col(number).alias("_id"), time().alias("_t"))
        for name, (number, time) in FEEDS.items()])
    records = rows.groupBy("feed", "_id").agg(F.min("_t").alias("_t"), F.count(F.lit(1)).alias("_rows"))
    seen = running(records, ["feed"], ["_id"], [Agg("_latest", "max", F.col("_t"))], exclusive=True)
    hours = seen.groupBy("feed", window_start(F.col("_t"), HOUR_US).alias("_hour")).agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(F.col("_rows") - 1).alias("copies"),
        F.count_if(F.col("_t") < F.col("_latest")).alias("out_of_order"))
    # One row per feed and hour is left, so a plain window is enough.
    before = F.lag("_hour").over(Window.partitionBy("feed").orderBy("_hour"))
    return hours.select("feed", to_timestamp_us(F.col("_hour")).alias("hour_start"), "record_count", "copies",
                        "out_of_order", (F.floor((F.col("_hour") - before) / HOUR_US) - 1).alias("silent_hours"))


FEED_HOURLY_VOLUME_SQL = """
WITH r AS (SELECT 'ticks' AS feed, tick_id AS id, make_timestamp(epoch_ms * 1000) AS t FROM ticks
  UNION ALL SELECT 'keyed_values', reading_id, make_timestamp(epoch_us(sent_at)) FROM keyed_values
  UNION ALL SELECT 'salary_feed', seq, make_timestamp(epoch_us(arrived_at)) FROM salary_feed
  UNION ALL SELECT 'messages', msg_id, make_timestamp(epoch_us(sent_at)) FROM messages),
d AS (SELECT feed, id, MIN(t) AS t, COUNT(*) - 1 AS extra FROM r GROUP BY ALL),
o AS (SELECT *, t < MAX(t) OVER (PARTITION BY feed ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
      FROM d),
h AS (SELECT feed, date_trunc('hour', t) AS hour_start, COUNT(*) AS record_count, CAST(SUM(extra) AS BIGINT) AS copies,
        COUNT(*) FILTER (late) AS out_of_order FROM o GROUP BY ALL)
SELECT *, date_diff('hour', LAG(hour_start) OVER (PARTITION BY feed ORDER BY hour_start), hour_start) - 1 AS silent_hours
FROM h
"""
