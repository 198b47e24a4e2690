"""Write small hand-made feeds as Parquet tables for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string(),
          "TIMESTAMP": pa.timestamp("us", tz="UTC")}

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

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after a fixed start."""
    return EPOCH + dt.timedelta(seconds=seconds)


def write_table(folder: str, name: str, rows: list[tuple], file_name: str | None = None) -> None:
    fields = [f.strip().split(" ") for f in SCHEMAS[name].split(",")]
    schema = pa.schema([(n, _TYPES[t]) for n, t in fields])
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table({n: pa.array(list(c), type=schema.field(n).type) for (n, _), c in zip(fields, columns)},
                     schema=schema)
    pq.write_table(table, os.path.join(folder, file_name or f"{name}.parquet"))


def empty_tables(folder: str, names) -> None:
    for name in names:
        write_table(folder, name, [])
