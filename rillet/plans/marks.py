"""Jobs over marksheets: routing entries to distinction, pass or fail, and per-student tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import route
from ..operators.records import drop_copies, latest_per_key
from ..sources.tables import read_table


def mark_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marksheet entries with repeated deliveries (same ``entry_id``) once, routed by marks."""
    return drop_copies(read_table(spark, base_dir, "marksheets"), "entry_id").withColumn("route", route("marks"))


def marks_route_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry with its route; the routes partition the entries."""
    return mark_entries(spark, base_dir).select("entry_id", "name", "roll_no", "marks", "route")


_ROUTE_SQL = "CASE WHEN marks >= 75 THEN 'distinction' WHEN marks >= 33 THEN 'pass' ELSE 'fail' END"

MARKS_ROUTE_SPLIT_SQL = f"""
SELECT DISTINCT entry_id, name, roll_no, marks, {_ROUTE_SQL} AS route FROM marksheets
"""


def marks_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries, distinct students and marks range per route."""
    entries = mark_entries(spark, base_dir)
    return entries.groupBy("route").agg(
        F.count(F.lit(1)).alias("entry_count"), F.countDistinct("roll_no").alias("roll_count"),
        F.min("marks").alias("min_marks"), F.max("marks").alias("max_marks"))


MARKS_ROUTE_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT entry_id, roll_no, marks, {_ROUTE_SQL} AS route FROM marksheets)
SELECT route, COUNT(*) AS entry_count, COUNT(DISTINCT roll_no) AS roll_count,
  MIN(marks) AS min_marks, MAX(marks) AS max_marks
FROM e GROUP BY route
"""


def marks_latest_per_roll(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current entry per student (largest ``entry_id``) with its route and entry count."""
    entries = drop_copies(read_table(spark, base_dir, "marksheets"), "entry_id")
    latest = latest_per_key(entries, "roll_no", "entry_id", ["name", "marks"], "entries")
    return latest.select("roll_no", "entry_id", "name", "marks", route("marks").alias("route"), "entries")


MARKS_LATEST_PER_ROLL_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM marksheets)
SELECT roll_no, entry_id, name, marks, {_ROUTE_SQL} AS route, COUNT(*) OVER (PARTITION BY roll_no) AS entries
FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY roll_no ORDER BY entry_id DESC) = 1
"""
