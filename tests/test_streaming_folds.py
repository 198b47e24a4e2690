"""Streaming folds equal plain Python over rows with nulls, text keys and very large integers."""

import random

import pytest

from rillet.api import number_survivors
from rillet.streaming.state import running_sums, count_batch_stream, running_stats_stream
from tests.streams import land_in_order

SCHEMA = "id BIGINT, name STRING, value BIGINT, place BIGINT"


def _rows(n: int = 400) -> list[tuple]:
    """Made-up rows: null and repeated values, null keys, and integers that doubles would round."""
    rng = random.Random(5)
    big = 1 << 60
    values = [None, None, 0, -7, 3, 3, (1 << 53) + 1, 1 << 53]
    rows = [(big + i, rng.choice(["a", "b", "c", None]), rng.choice(values), rng.choice([None, big + 2 * i + 1]))
            for i in range(n)]
    return [(big - 3, "d", 5, 1), (big - 2, "d", None, 2), (big - 1, "d", 7, 3), *rows]


def _run(spark, folder, transform):
    land_in_order(spark.createDataFrame(_rows(), SCHEMA), "id", f"{folder}/src", [1, 2, 57, 58, 301])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/src")
    (transform(stream).writeStream.format("parquet").option("path", f"{folder}/out")
     .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start().awaitTermination(600))
    return spark.read.parquet(f"{folder}/out").collect()


def test_running_stats_ignore_nulls_and_stay_exact(spark, scratch_dir):
    got = {r.id: r for r in _run(spark, scratch_dir, lambda s: running_stats_stream(
        s, ["name"], "id", "value", ["place"], carry=["place"]))}
    seen = {}
    for row in _rows():
        seen.setdefault(row[1], []).append(row)
        rows = seen[row[1]]
        known = [r for r in rows if r[2] is not None]
        values = [r[2] for r in known]
        low = min(known, key=lambda r: (r[2], r[0]), default=(None,) * 4)
        high = min(known, key=lambda r: (-r[2], r[0]), default=(None,) * 4)
        r = got.pop(row[0])
        assert (r.name, r.place, r.running_count, r.value_count) == (row[1], row[3], len(rows), len(known))
        assert r.running_sum == (sum(values) if values else None)
        assert (r.running_min, r.running_max, r.first_place) == (low[2], high[2], rows[0][3])
        assert (r.min_by_id, r.min_by_value, r.min_by_place) == (low[0], low[2], low[3])
        assert (r.max_by_id, r.max_by_value, r.max_by_place) == (high[0], high[2], high[3])
    assert not got


def test_survivors_are_numbered_on_a_stream(spark, scratch_dir):
    blocked = spark.createDataFrame([("b",)], "name STRING")
    got = sorted(tuple(r) for r in _run(spark, scratch_dir, lambda s: number_survivors(s, blocked, ["name"], ["name"], "id")))
    seen, want = {}, []
    for row in _rows():
        if row[1] != "b":
            seen[row[1]] = seen.get(row[1], 0) + 1
            want.append((*row, seen[row[1]]))
    assert got == want


def test_count_batches_take_text_keys_and_nulls(spark, scratch_dir):
    got = {(r.name, r.batch_no): r for r in _run(spark, scratch_dir, lambda s: count_batch_stream(
        s, ["name"], "id", "value", 7))}
    per_key = {}
    for row in _rows():
        per_key.setdefault(row[1], []).append(row)
    for name, rows in per_key.items():
        for b in range(len(rows) // 7):
            batch = rows[b * 7:b * 7 + 7]
            readings = [r[2] for r in batch]
            values = [v for v in readings if v is not None]
            r = got.pop((name, b + 1))
            assert r.readings == readings and r.value_count == len(values)
            assert r.sum_value == (sum(values) if values else None)
            assert (r.min_value, r.max_value) == (min(values, default=None), max(values, default=None))
            assert (r.first_order, r.last_order) == (batch[0][0], batch[-1][0])
    assert not got


def test_sums_past_64_bits_are_an_error():
    import numpy as np

    assert running_sums(np.array([(1 << 62), (1 << 62) - 1]))[-1] == (1 << 63) - 1
    with pytest.raises(OverflowError):
        running_sums(np.array([1 << 62, 1 << 62]))
