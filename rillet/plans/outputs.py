"""Writers that turn job results into the files downstream readers expect.

Text outputs are folders of part files with one line per row. Where a job has
several outputs of one shape (five statistics, three routes) they are written
in a single pass with ``partitionBy``, so the job runs once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.render import delimited_text, list_text, tuple_text
from ..operators.records import latest_per_key, upsert_latest
from ..sinks.text import write_lines, write_routes, write_table
from .landing import LAYOUTS, parse_kind, quarantine
from .salary import quarantine_reason

# How each job's rows print as text lines.
TEXT_LINES: dict[str, Callable[[], Column]] = {
    "band_salary_running_avg": lambda: tuple_text("band", "running_avg"),
    "landing_salary_band_running_avg": lambda: tuple_text("band", "running_avg"),
    "band_every_5th_cumulative_avg": lambda: tuple_text("band", "avg_salary", "row_count"),
    "band_arrival_tumbling_2s": lambda: tuple_text("band", "avg_salary", "row_count"),
    "band_arrival_sliding_2s_1s": lambda: tuple_text("band", "avg_salary", "row_count"),
    "band_arrival_session_1s": lambda: tuple_text("band", "avg_salary", "row_count"),
    "band_wallclock_tumbling_2s": lambda: tuple_text("band", "avg_salary", "row_count"),
    "salary_exclude_number_by_gender": lambda: tuple_text("emp_id", "gender", "age", "salary", "n"),
    "salary_exclude_as_of_number_by_gender": lambda: tuple_text(
        tuple_text("emp_id", "gender", "age", "salary"), "n"),
    "key_batch10_sum": lambda: tuple_text("key_id", "batch_no", "sum_value"),
    "key_batch10_reduce": lambda: tuple_text("key_id", "batch_no", "sum_value", "min_value", "max_value",
                                             "value_count"),
    "key_batch20_value_list": lambda: list_text(F.col("readings"), F.col("sum_value")),
    "tick_tumbling_sum_5s": lambda: tuple_text("window_start", "window_end", "sum_value", "row_count"),
    "tick_sliding_sum_4s_2s": lambda: tuple_text("window_start", "window_end", "sum_value", "row_count"),
    "tick_session_sum_1s": lambda: tuple_text("window_start", "window_end", "sum_value", "row_count"),
    "line_count_r_prefix": lambda: tuple_text("text", "running_count"),
    "site_zone_code_inner": lambda: delimited_text("site_id", "timezone", "code"),
    "site_zone_code_left": lambda: delimited_text("site_id", "timezone", "code"),
    "site_zone_code_right": lambda: delimited_text("site_id", "timezone", "code"),
    "site_zone_code_full": lambda: delimited_text("site_id", "timezone", "code"),
    "landing_site_join_full": lambda: delimited_text("site_id", "timezone", "code"),
}


def text_line(job: str) -> Column:
    """The text rendering of one row of ``job``'s result."""
    return TEXT_LINES[job]()


def write_job_lines(df: DataFrame, job: str, path: str, mode: str = "overwrite") -> None:
    """Write ``job``'s result as text lines."""
    write_lines(df, text_line(job), path, mode)


# Each statistic of the per-gender running job prints as (gender,age,salary).
GENDER_STAT_LINES = {
    "sum": ("first_age", "sum_salary"),
    "min": ("first_age", "min_salary"),
    "max": ("first_age", "max_salary"),
    "minby": ("min_by_age", "min_by_salary"),
    "maxby": ("max_by_age", "max_by_salary"),
}


def gender_stat_lines(stats: DataFrame) -> DataFrame:
    """Five ``(stat, line)`` rows per row of the per-gender running statistics."""
    options = F.array(*[F.struct(F.lit(name).alias("stat"), tuple_text("gender", age, salary).alias("line"))
                        for name, (age, salary) in GENDER_STAT_LINES.items()])
    return stats.select(F.explode(options).alias("o")).select("o.stat", "o.line")


def write_gender_stat_folders(stats: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write sum, min, max, min-by and max-by lines to ``path/stat=<name>/`` in one pass."""
    write_routes(gender_stat_lines(stats), "stat", F.col("line"), path, mode)


def stream_gender_stat_folders(stats: DataFrame, path: str, checkpoint: str, *,
                               trigger: dict | None = None) -> StreamingQuery:
    """The streaming form: append each statistic's lines to ``path/stat=<name>/`` as rows arrive.

    ``stats`` is a stream such as
    :func:`rillet.streaming.feeds.gender_salary_stats_stream`; the file sink
    commits each micro-batch once, so a restart never repeats lines.
    """
    lines = gender_stat_lines(stats).select("stat", F.col("line").alias("value"))
    return (lines.writeStream.format("text").partitionBy("stat").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


def write_route_folders(routed: DataFrame, path: str, line: Column | None = None, mode: str = "overwrite") -> None:
    """Write each route's rows to ``path/route=<route>/`` in one pass over the input."""
    default = tuple_text(*[c for c in routed.columns if c != "route"])
    write_routes(routed, "route", line if line is not None else default, path, mode)


def write_parsed(lines: DataFrame, kind: str, typed_path: str, quarantine_path: str,
                 mode: str = "append") -> None:
    """Append good parsed rows to the typed table and bad raw lines to the quarantine table."""
    parsed = parse_kind(lines, kind)
    fields = [name for name, _ in LAYOUTS[kind]]
    write_table(parsed.filter("good").select("file_name", "line_no", *fields), typed_path, mode)
    write_table(quarantine(lines, kind), quarantine_path, mode)


def write_salary_quarantine(arrivals: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write failing arrivals to ``path/table=quarantine/`` (with their reason) and passing
    arrivals to ``path/table=clean/``, in one pass over the feed."""
    flagged = arrivals.withColumn("reason", quarantine_reason())
    routed = flagged.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    routed.write.mode(mode).partitionBy("table").parquet(path)


def merge_latest(table: DataFrame | None, batch: DataFrame, key: str, order: str,
                 payload: list[str], count_name: str) -> DataFrame:
    """The latest-record table after applying ``batch``; re-applying a batch changes nothing."""
    if table is None:
        return latest_per_key(batch, key, order, payload, count_name)
    return upsert_latest(table, batch, key, order, payload, count_name)
