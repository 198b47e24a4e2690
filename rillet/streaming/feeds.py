"""Streaming forms of the feed jobs: the same results as the batch jobs, built
incrementally from micro-batches with keyed state.

Redelivered copies are dropped whenever they arrive, and late originals are kept;
the deduplication state holds every sequence number. Rows of one key must arrive
in ascending order of the order column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import band, route
from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS, maybe_broadcast
from .state import running_stats_stream


def _band_stats(feed: DataFrame) -> DataFrame:
    rows = (feed.dropDuplicates(["seq"])
            .filter(F.col("age").isNotNull() & F.col("salary").isNotNull())
            .select("seq", band("age").alias("band"), "salary"))
    average = F.col("running_sum").cast("double") / F.col("value_count")
    return running_stats_stream(rows, ["band"], "seq", "salary").withColumn("average", average)


def band_running_avg_stream(feed: DataFrame) -> DataFrame:
    """``seq``, ``band`` and the band's running average salary after every arrival."""
    return _band_stats(feed).select("seq", "band", F.col("average").alias("running_avg"))


def band_every_nth_avg_stream(feed: DataFrame, n: int = 5) -> DataFrame:
    """A band's average salary so far each time its row count reaches a multiple of ``n``."""
    return _band_stats(feed).filter(F.col("running_count") % n == 0).select(
        "band", F.col("running_count").alias("row_count"), F.col("average").alias("avg_salary"),
        F.col("seq").alias("last_seq"))


def gender_salary_stats_stream(feed: DataFrame) -> DataFrame:
    """Per-gender running sum, min, max, min-by and max-by after every arrival."""
    rows = (feed.dropDuplicates(["seq"])
            .filter(F.col("gender").isNotNull() & F.col("salary").isNotNull())
            .select("seq", "gender", "age", "salary"))
    stats = running_stats_stream(rows, ["gender"], "seq", "salary", ["age"])
    return stats.select(
        "seq", "gender", F.col("first_age").cast("int").alias("first_age"), F.col("running_sum").alias("sum_salary"),
        F.col("running_min").cast("int").alias("min_salary"), F.col("running_max").cast("int").alias("max_salary"),
        "min_by_seq", F.col("min_by_age").cast("int").alias("min_by_age"),
        F.col("min_by_value").cast("int").alias("min_by_salary"), "max_by_seq",
        F.col("max_by_age").cast("int").alias("max_by_age"), F.col("max_by_value").cast("int").alias("max_by_salary"))


def prefix_line_counts_stream(messages: DataFrame, prefix: str = "R") -> DataFrame:
    """Running count of each whole line starting with ``prefix``, after every such line."""
    lines = (messages.dropDuplicates(["msg_id"])
             .filter(F.col("text").isNotNull() & F.col("text").startswith(prefix)).select("msg_id", "text"))
    counts = running_stats_stream(lines, ["text"], "msg_id")
    return counts.select("msg_id", "text", "running_count")


def routed_marks_stream(marks: DataFrame) -> DataFrame:
    """Every marksheet entry once, with its route; write with ``partitionBy("route")`` for one folder
    per route in one pass.

    Marksheets carry no clock to bound a watermark, so copies are dropped with
    keyed state that holds one entry per ``entry_id`` seen.
    """
    entries = marks.dropDuplicates(["entry_id"])
    return entries.select("entry_id", "name", "roll_no", "marks", route("marks").alias("route"))


def exclude_and_number_stream(feed: DataFrame, blocked: DataFrame,
                              max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Drop arrivals of listed employees (a static list, broadcast when small), then number
    survivors per gender in arrival order; null gender is one group."""
    listed = maybe_broadcast(blocked.select("emp_id").distinct(), max_broadcast_rows)
    kept = feed.dropDuplicates(["seq"]).join(listed, "emp_id", "left_anti")
    numbered = running_stats_stream(kept.select("seq", "emp_id", "gender", "age", "salary"), ["gender"], "seq",
                                    carry=["emp_id", "age", "salary"])
    return numbered.select("seq", "emp_id", "gender", "age", "salary", F.col("running_count").alias("n"))
