"""Fixed schemas of the raw feeds and readers for their Parquet tables.

Every feed is read with an explicit schema so that a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "keyed_values": "reading_id BIGINT, key_id BIGINT, value BIGINT, sent_at TIMESTAMP",
    "salary_feed": "seq BIGINT, emp_id STRING, gender STRING, age INT, salary INT, arrived_at TIMESTAMP",
    "salary_faults": "fault_id BIGINT, emp_id STRING, gender STRING, age INT, salary INT, listed_at TIMESTAMP",
    "marksheets": "entry_id BIGINT, name STRING, roll_no BIGINT, marks INT",
    "zone_sites": "site_id BIGINT, timezone STRING",
    "site_codes": "site_id BIGINT, code STRING",
    "ticks": "tick_id BIGINT, epoch_ms BIGINT, value INT, kind STRING",
    "messages": "msg_id BIGINT, sent_at TIMESTAMP, text STRING",
    "landing_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "tick_batches": "last_tick_id BIGINT",
    "relay_reads": "read_id BIGINT, msg_id BIGINT, partition_no BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed as a batch DataFrame with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def replay_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed's table as a stream; what it holds at the start comes as one micro-batch.

    The path is a glob because a stream takes no plain path of a table that is a single file.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(base_dir, f"{{{name}}}"))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one feed as a stream of new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
