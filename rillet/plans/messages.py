"""Jobs over free-text message lines: prefix counts, relays and frequent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.records import drop_copies
from ..operators.scan import Agg, scan_layout, running
from ..operators.sketches import heavy_hitters
from ..operators.windows import micros, to_timestamp_us, window_start
from ..sources.tables import read_table

PREFIX = "R"
MIN_RELAY_CHARS = 5


def message_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``msg_id`` and ``text`` of each message once (copies share ``msg_id``), null text dropped."""
    lines = read_table(spark, base_dir, "messages").select("msg_id", "text")
    return drop_copies(lines, "msg_id").filter(F.col("text").isNotNull())


def _prefixed(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_lines(spark, base_dir).filter(F.col("text").startswith(PREFIX))


def line_count_r_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each whole line starting with capital R, after every such line.

    The whole line is the key; a line repeated in a large share of messages is
    counted with the blocked scan, so it does not pin one task.
    """
    rows = _prefixed(spark, base_dir).select("msg_id", "text")
    layout = scan_layout(read_table(spark, base_dir, "messages"), "msg_id")
    return running(rows, ["text"], ["msg_id"], [Agg("running_count", "sum", F.lit(1).cast("bigint"))], **layout)


LINE_COUNT_R_PREFIX_SQL = """
WITH m AS (SELECT DISTINCT msg_id, text FROM messages WHERE text IS NOT NULL AND starts_with(text, 'R'))
SELECT msg_id, text, COUNT(*) OVER (PARTITION BY text ORDER BY msg_id ROWS UNBOUNDED PRECEDING) AS running_count FROM m
"""


def line_count_r_prefix_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total occurrences of each whole line starting with capital R, with first and last message."""
    return _prefixed(spark, base_dir).groupBy("text").agg(
        F.count(F.lit(1)).alias("total_count"), F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"))


LINE_COUNT_R_PREFIX_TOTALS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, text FROM messages WHERE text IS NOT NULL AND starts_with(text, 'R'))
SELECT text, COUNT(*) AS total_count, MIN(msg_id) AS first_msg_id, MAX(msg_id) AS last_msg_id FROM m GROUP BY text
"""


def relay_upper(df: DataFrame, column: str = "text", min_chars: int = MIN_RELAY_CHARS) -> DataFrame:
    """Keep texts longer than ``min_chars`` code points and upper-case them (full case mapping)."""
    return df.filter(F.length(column) > min_chars).withColumn(f"{column}_upper", F.upper(column))


def message_relay_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages longer than five characters, upper-cased, as relayed to the output topic."""
    return relay_upper(message_lines(spark, base_dir)).select("msg_id", "text_upper")


# The SQL engine maps the sharp s to a capital sharp s; the relay follows the
# full default case mapping, where it becomes "SS".
MESSAGE_RELAY_UPPER_SQL = """
SELECT DISTINCT msg_id, upper(replace(text, 'ß', 'SS')) AS text_upper FROM messages
WHERE text IS NOT NULL AND length(text) > 5
"""

HEAVY_SUPPORT = 0.01
HEAVY_ERROR = 0.0005


def line_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines making up at least 1% of messages, with counts within 0.05% of all messages."""
    return heavy_hitters(message_lines(spark, base_dir).select("text"), "text", HEAVY_SUPPORT, HEAVY_ERROR)


HOUR_US = 3_600_000_000
TRENDING_WORDS = 10


def word_trending_hourly(spark: SparkSession, base_dir: str, k: int = TRENDING_WORDS) -> DataFrame:
    """The ``k`` most used words of each hour with their counts in the hour before; ties by code points.

    Words are counted before they are ranked, and each task keeps only its first
    ``k`` per hour, so neither a frequent word nor a busy hour gathers in one task.
    """
    sent = read_table(spark, base_dir, "messages").filter(F.col("text").isNotNull()).distinct()
    words = sent.select(window_start(micros("sent_at"), HOUR_US).alias("_hour"),
                        F.explode(F.split("text", r"[ \t\n\r]+")).alias("word")).filter(F.col("word") != "")
    counts = words.groupBy("_hour", "word").agg(F.count(F.lit(1)).alias("word_count"))
    rank = F.row_number().over(Window.partitionBy("_hour").orderBy(F.desc("word_count"), "word"))
    top = counts.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)
    before = counts.select((F.col("_hour") + HOUR_US).alias("_hour"), "word", F.col("word_count").alias("_before"))
    return top.join(before, ["_hour", "word"], "left").select(
        to_timestamp_us(F.col("_hour")).alias("hour_start"), "rank_no", "word", "word_count",
        F.coalesce("_before", F.lit(0).cast("bigint")).alias("previous_count"))


WORD_TRENDING_HOURLY_SQL = r"""
WITH m AS (SELECT DISTINCT msg_id, sent_at, text FROM messages WHERE text IS NOT NULL),
w AS (SELECT date_trunc('hour', sent_at) AS hour_start, unnest(regexp_extract_all(text, '[^ \t\n\r]+')) AS word FROM m),
c AS (SELECT hour_start, word, COUNT(*) AS word_count FROM w GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY hour_start ORDER BY word_count DESC, word) AS INTEGER) AS rank_no FROM c)
SELECT r.hour_start, r.rank_no, r.word, r.word_count, COALESCE(b.word_count, 0) AS previous_count
FROM r LEFT JOIN c b ON b.word = r.word AND b.hour_start = r.hour_start - INTERVAL 1 HOUR WHERE r.rank_no <= 10
"""
