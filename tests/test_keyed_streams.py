"""Keyed stream forms equal the table forms over several micro-batches; small made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet import api
from tests.streams import land_in_order

SCHEMA = "o BIGINT, k STRING, s STRING, v BIGINT, gap BIGINT, ts TIMESTAMP"
START = dt.datetime(2026, 1, 1)


def _events(rng, n=400):
    """Rows of three keys, one of them hot, a little out of order, with pauses and null values."""
    t, rows = 0.0, []
    for i in range(n):
        t += rng.choice([0.5, 1, 1, 2, 30])
        rows.append((i, rng.choice("aaaab") if i % 50 else None, rng.choice(["x", "y", "z", None]),
                     None if rng.random() < 0.1 else rng.randrange(100), rng.randrange(1, 5),
                     START + dt.timedelta(seconds=t - rng.choice([0, 0, 0, 4]))))
    # Rows far ahead close everything that came before; their own windows stay open.
    return rows + [(n + i, k, "x", 0, 1, START + dt.timedelta(days=2, minutes=i)) for i, k in enumerate(["a", "b", None])]


@pytest.fixture()
def feed(spark, scratch_dir):
    table = spark.createDataFrame(_events(random.Random(9)), SCHEMA)
    land_in_order(table, "o", f"{scratch_dir}/src", [1, 90, 91, 300, 400])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
    return table, stream


def _run(spark, df, folder):
    query = (df.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck")
             .trigger(availableNow=True).start())
    query.awaitTermination(600)
    return spark.read.parquet(f"{folder}/out"), query


def _rows(df, *columns):
    return Counter(map(str, df.select(*columns).collect()))


def test_idle_reset_totals(spark, feed, scratch_dir):
    table, stream = feed
    got, query = _run(spark, api.running_sum_ttl(stream.withWatermark("ts", "10 seconds"), ["k"], "v", "ts", "20 seconds", "o"), scratch_dir)
    want = api.running_sum_ttl(table, ["k"], "v", "ts", "20 seconds", "o")
    assert _rows(got, "k", "o", "running_sum") == _rows(want, "k", "o", "running_sum")


def test_idle_keys_leave_the_state(spark, scratch_dir):
    rows = [(i, f"k{i}", "x", 1, 1, START + dt.timedelta(hours=i)) for i in range(6)]
    land_in_order(spark.createDataFrame(rows, SCHEMA), "o", f"{scratch_dir}/src", [1, 2, 3, 4, 5])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
    _, query = _run(spark, api.running_sum_ttl(stream.withWatermark("ts", "0 seconds"), ["k"], "v", "ts", "1 minute", "o"), scratch_dir)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2


def test_counts_of_sub_keys_not_known_beforehand(spark, feed, scratch_dir):
    table, stream = feed
    want = api.running_count_by(table, ["k"], "s", "o", ["x", "y", "z"])
    got, _ = _run(spark, api.running_count_by(stream, ["k"], "s", "o"), scratch_dir)
    columns = ["k", "o", "count", F.array_sort(F.map_entries("counts"))]
    assert _rows(got, *columns) == _rows(want, *columns)
    assert _rows(api.running_count_by(table, ["k"], "s", "o", width=37), *columns) == _rows(want, *columns)


PARTIALS = [("total", "sum", "v"), ("least", "min", "v"), ("most", "max", "v"), ("n", "count", "s")]


def test_sessions_with_gaps_of_their_own(spark, feed, scratch_dir):
    table, stream = feed
    got, _ = _run(spark, api.session_dynamic_gap(stream.withWatermark("ts", "10 seconds"), "ts", "gap", "1 second", PARTIALS, ["k"]), scratch_dir)
    want = api.session_dynamic_gap(table, "ts", "gap", "1 second", PARTIALS, ["k"]).filter(F.col("window_start") < "2026-01-03")
    columns = ["k", "window_start", "window_end", "total", "least", "most", "n"]
    assert _rows(got.filter(F.col("window_start") < "2026-01-03"), *columns) == _rows(want, *columns)


def test_sessions_of_recorded_arrival_without_keys(spark, feed, scratch_dir):
    table, stream = feed
    got, _ = _run(spark, api.session_processing(stream.withWatermark("ts", "10 seconds"), [], "3 seconds", PARTIALS, "ts"), scratch_dir)
    want = api.session_processing(table, [], "3 seconds", PARTIALS, "ts").filter(F.col("window_start") < "2026-01-03")
    assert _rows(got.filter(F.col("window_start") < "2026-01-03"), "window_start", "total", "n") == _rows(want, "window_start", "total", "n")


def _longest(a, b):
    """The longer of two texts, the earlier of equals, and how many rows were joined."""
    return (b[0] if len(b[0] or "") > len(a[0] or "") else a[0], a[1] + b[1])


def test_any_associative_function(spark, feed, scratch_dir):
    table, stream = feed
    fields = {"longest": F.repeat("s", F.coalesce(F.col("v"), F.lit(0)).cast("int") % 7), "n": F.lit(1).cast("bigint")}
    plain, held = {}, {}
    for r in table.select("o", "k", *[c.alias(n) for n, c in fields.items()]).orderBy("o").collect():
        held[r.k] = _longest(held[r.k], (r.longest, r.n)) if r.k in held else (r.longest, r.n)
        plain[r.o] = held[r.k]
    blocked = api.running_combine(table, ["k"], "o", fields, _longest, width=23)
    assert {r.o: (r.longest, r.n) for r in blocked.collect()} == plain
    streamed, _ = _run(spark, api.running_combine(stream, ["k"], "o", fields, _longest), scratch_dir)
    assert {r.o: (r.longest, r.n) for r in streamed.collect()} == plain


def test_reduce_by_kind_on_a_stream(spark, feed, scratch_dir):
    table, stream = feed
    aggs = {"total": ("sum", "v"), "least": ("min", "v"), "last_name": ("max", "s"), "n": ("count", "v")}
    got, _ = _run(spark, api.running_reduce(stream, ["k"], "o", aggs), scratch_dir)
    assert _rows(got, "o", *aggs) == _rows(api.running_reduce(table, ["k"], "o", aggs), "o", *aggs)


def test_fold_to_another_type(spark, feed):
    table, _ = feed
    got = api.window_fold(table, "ts", "1 minute", "v", "o", "", lambda trail, v: f"{trail}{v};", "trail STRING", ["k"])
    plain = {}
    for r in table.orderBy("o").collect():
        window = r.ts.replace(second=0, microsecond=0)
        plain[r.k, window] = plain.get((r.k, window), "") + f"{r.v};"
    assert {(r.k, r.window_start): r.trail for r in got.collect()} == plain


@pytest.mark.parametrize("evictor", ["last", "near", "recent"])
def test_evictors(spark, feed, scratch_dir, evictor):
    def kept(df):
        if evictor == "last":
            return api.window_keep_last(df, "ts", "1 minute", 3, "v", "o", ["k"])
        if evictor == "near":
            return api.window_keep_near(df, "ts", "1 minute", "v", 30, "o", ["k"])
        return api.window_keep_recent(df, "ts", "1 minute", "5 seconds", "v", ["k"])

    table, stream = feed
    got, _ = _run(spark, kept(stream.filter("k IS NOT NULL").withWatermark("ts", "10 seconds")), scratch_dir)
    want = kept(table.filter("k IS NOT NULL AND v IS NOT NULL")).filter(F.col("window_start") < "2026-01-03")
    columns = ["k", "window_start", "sum_value", "kept_count"]
    assert _rows(got, *columns) == _rows(want, *columns)
