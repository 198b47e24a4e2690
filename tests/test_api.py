"""The operator catalogue on small hand-made inputs with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet import api

# Made-up salary records: (seq, gender, age, salary); row 4 ties a minimum, row 5 ties a maximum.
F1 = [(1, "M", 17, 100), (2, "F", 18, 300), (3, "M", 29, 50), (4, "M", 30, 50), (5, "F", 49, 300),
      (6, "M", 50, 400), (7, "F", 22, 200)]


@pytest.fixture()
def salaries(spark):
    return spark.createDataFrame(F1, "seq long, gender string, age int, salary int")


def _by_seq(df, *cols):
    return {r.seq: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_aggregates_keep_first_row_fields(salaries):
    assert _by_seq(api.running_sum(salaries, ["gender"], "salary", "seq", ["age"]), "age", "salary") == {
        1: (17, 100), 2: (18, 300), 3: (17, 150), 4: (17, 200), 5: (18, 600), 6: (17, 600), 7: (18, 800)}
    assert _by_seq(api.running_min(salaries, ["gender"], "salary", "seq", ["age"]), "age", "salary")[7] == (18, 200)
    assert _by_seq(api.running_max(salaries, ["gender"], "salary", "seq", ["age"]), "age", "salary")[6] == (17, 400)


def test_min_by_and_max_by_take_earliest_ties(salaries):
    mins = _by_seq(api.running_min_by(salaries, ["gender"], "salary", "seq", ["age"]), "age", "salary")
    assert mins == {1: (17, 100), 2: (18, 300), 3: (29, 50), 4: (29, 50), 5: (18, 300), 6: (29, 50), 7: (22, 200)}
    maxs = _by_seq(api.running_max_by(salaries, ["gender"], "salary", "seq", ["age"]), "age", "salary")
    assert maxs == {1: (17, 100), 2: (18, 300), 3: (17, 100), 4: (17, 100), 5: (18, 300), 6: (50, 400), 7: (18, 300)}


def test_band_and_running_average(salaries):
    banded = api.band(salaries, "age")
    got = _by_seq(api.running_avg(banded, ["band"], "salary", "seq"), "band", "average")
    assert got == {1: ("child", 100.0), 2: ("adult", 300.0), 3: ("adult", 175.0), 4: ("middle", 50.0),
                   5: ("middle", 175.0), 6: ("old", 400.0), 7: ("adult", 550 / 3)}


def test_parse_prefix_count_relay_and_route(spark):
    # Made-up lines for the test, two of them malformed.
    lines = spark.createDataFrame([("1,a",), ("2,b,extra",), ("x,c",), ("3",)], "value string")
    parsed = api.parse_records(lines, [("id", "int"), ("v", "string")])
    assert [(r.good, r.id, r.v) for r in parsed.collect()] == [
        (True, 1, "a"), (True, 2, "b"), (False, None, None), (False, None, None)]
    words = spark.createDataFrame([(1, "Red"), (2, "red"), (3, "Red fox"), (4, "Red")], "o long, value string")
    counted = api.running_count(api.filter_prefix(words, "value", "R"), ["value"], "o")
    assert sorted((r.o, r.value, r["count"]) for r in counted.collect()) == [(1, "Red", 1), (3, "Red fox", 1), (4, "Red", 2)]
    relay = api.relay_upper(spark.createDataFrame([("apple",), ("banana",), ("a b c d",)], "value string"))
    assert [r.value for r in relay.collect()] == ["BANANA", "A B C D"]
    marks = api.route(spark.createDataFrame([(m,) for m in (32, 33, 74, 75)], "marks int"), "marks")
    assert [r.route for r in marks.collect()] == ["fail", "pass", "pass", "distinction"]


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "tz", "code").collect())


def test_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "id long, tz string")
    right = spark.createDataFrame([(2, "x"), (3, "y")], "id long, code string")
    assert _rows(api.join_inner(left, right, ["id"])) == [(2, "b", "x"), (2, "c", "x")]
    assert len(_rows(api.join_left(left, right, ["id"]))) == 3
    assert (3, None, "y") in _rows(api.join_right(left, right, ["id"]))
    assert len(_rows(api.join_full(left, right, ["id"]))) == 4


def test_exclusions_and_numbering(spark):
    rows = spark.createDataFrame([(1, "p", "g"), (2, "q", "g"), (4, "p", "g"), (5, "r", "g")],
                                 "seq long, id string, grp string")
    listed = spark.createDataFrame([("p", 3)], "id string, at long")
    numbered = api.number_survivors(rows, listed, ["id"], ["grp"], "seq")
    assert sorted((r.seq, r.n) for r in numbered.collect()) == [(2, 1), (5, 2)]
    as_of = api.exclude_as_of(rows, listed, "id", "seq", "at")
    assert sorted(r.seq for r in as_of.collect()) == [1, 2, 5]


def _ticks(spark, pairs):
    df = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(pairs, start=1)], "o long, ms long, v long")
    return api.with_event_time(df, "ms", name="ts")


def _ms(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)


def test_event_time_windows(spark):
    tumbling = api.tumbling_event(_ticks(spark, [(5000, 1), (9999, 2), (10000, 4)]), "ts", "5 seconds",
                                  [F.sum("v").alias("s")])
    assert sorted((_ms(r.window_start), r.s) for r in tumbling.collect()) == [(5000, 3), (10000, 4)]
    sliding = api.sliding_event(_ticks(spark, [(4000, 1), (6000, 2)]), "ts", "4 seconds", "2 seconds",
                                [F.sum("v").alias("s")])
    assert sorted((_ms(r.window_start), r.s) for r in sliding.collect()) == [(2000, 1), (4000, 3), (6000, 2)]
    sessions = api.session_event(_ticks(spark, [(0, 1), (1000, 1), (2001, 1)]), "ts", "1 second",
                                 [("n", "count", "v")])
    assert sorted((_ms(r.window_start), _ms(r.window_end), r.n) for r in sessions.collect()) == [
        (0, 2000, 2), (2001, 3001, 1)]


def test_count_windows_and_batches(spark):
    df = spark.createDataFrame([(i, 1, i) for i in range(1, 8)], "o long, k long, v long")
    every = api.cumulative_every_n(df, ["k"], 3, "v", "o")
    assert sorted((r.average, r["count"]) for r in every.collect()) == [(2.0, 3), (3.5, 6)]
    assert sorted(r.sum_value for r in api.count_batch_sum(df, ["k"], "v", 3, "o").collect()) == [6, 15]
    lists = api.count_batch_list(df, ["k"], "v", 3, "o")
    assert sorted((list(r.readings), r.sum_value) for r in lists.collect()) == [([1, 2, 3], 6), ([4, 5, 6], 15)]
    reduced = api.count_batch_reduce(df, ["k"], "v", 3, "o").orderBy("batch_no").collect()
    assert [(r.sum_value, r.min_value, r.max_value, r.value_count, r.avg_value) for r in reduced] == [
        (6, 1, 3, 3, 2.0), (15, 4, 6, 3, 5.0)]


def test_lateness_and_evictors(spark):
    ticks = _ticks(spark, [(10000, 1), (7000, 5), (8500, 9), (9000, 20), (9500, 30)])
    late = {r.o: r.is_late for r in api.flag_late(ticks, "ts", "2 seconds", "o").collect()}
    assert late == {1: False, 2: True, 3: False, 4: False, 5: False}
    marked = ticks.withColumn("marker", F.col("o") == 3)
    by_marker = {r.o: r.is_late for r in api.flag_late_by_marker(marked, "ts", "marker", "o").collect()}
    assert by_marker == {1: False, 2: False, 3: False, 4: False, 5: False}
    window = _ticks(spark, [(100 * i, v) for i, v in enumerate([5, 50, 7, 9, 30, 2, 11])])
    assert api.window_keep_last(window, "ts", "5 seconds", 5, "v", "o").first().sum_value == 59
    near = api.window_keep_near(window, "ts", "5 seconds", "v", 10, "o").first()
    assert (near.last_value, near.sum_value) == (11, 34)
    # 1 is exactly ten away from the last value 11 and is evicted.
    edge = _ticks(spark, [(0, 1), (100, 11)])
    assert api.window_keep_near(edge, "ts", "5 seconds", "v", 10, "o").first().sum_value == 11
    assert api.window_keep_recent(window, "ts", "5 seconds", "1 second", "v").first().kept_count == 7
    purged = api.window_every_n(window, "ts", "5 seconds", 3, "v", "o")
    assert sorted(r.sum_value for r in purged.collect()) == [41, 62]
    assert api.window_value_list(window, "ts", "5 seconds", "v", "o").first()["values"] == [5, 50, 7, 9, 30, 2, 11]
    folded = api.window_rows(window, "ts", "5 seconds", "v", "o").orderBy("position")
    assert [r.v for r in folded.collect()] == [5, 50, 7, 9, 30, 2, 11]


def test_ttl_sum_and_count_by(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [(1, 1, 5, base), (2, 1, 1, base + dt.timedelta(minutes=10)), (3, 1, 2, base + dt.timedelta(minutes=21))]
    df = spark.createDataFrame(rows, "o long, k long, v long, ts timestamp")
    got = {r.o: (r.segment_no, r.running_sum) for r in api.running_sum_ttl(df, ["k"], "v", "ts", "10 minutes", "o").collect()}
    assert got == {1: (1, 5), 2: (1, 6), 3: (2, 2)}
    people = spark.createDataFrame([(1, "M", "adult"), (2, "M", "old"), (3, "M", "adult")], "o long, g string, b string")
    counts = {r.o: (r["count"], dict(r.counts)) for r in
              api.running_count_by(people, ["g"], "b", "o", ["adult", "old"]).collect()}
    assert counts == {1: (1, {"adult": 1}), 2: (1, {"adult": 1, "old": 1}), 3: (2, {"adult": 2, "old": 1})}


def test_duration_parsing():
    assert api.duration_micros("5 seconds") == 5_000_000
    assert api.duration_micros("250 milliseconds") == 250_000
    assert api.duration_micros("10 minutes") == 600_000_000
    assert api.duration_micros("1 s") == 1_000_000


def test_stream_input_uses_the_stateful_form(spark, salaries, scratch_dir):
    from tests.streams import land_in_order
    land_in_order(salaries, "seq", f"{scratch_dir}/src", [2, 5])
    stream = spark.readStream.schema(salaries.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
    query = (api.running_min_by(stream, ["gender"], "salary", "seq", ["age"]).writeStream.format("parquet")
             .option("path", f"{scratch_dir}/out").option("checkpointLocation", f"{scratch_dir}/ck")
             .trigger(availableNow=True).start())
    query.awaitTermination(600)
    got = {r.seq: (int(r.age), int(r.salary)) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == _by_seq(api.running_min_by(salaries, ["gender"], "salary", "seq", ["age"]), "age", "salary")


def test_window_apply_sees_whole_windows_with_bounds(spark):
    pairs = [(100, 5), (4999, 50), (5000, 7), (9000, 1), (12000, 30), (5200, 2), (300, None)]
    df = _ticks(spark, pairs)

    def spread(pdf):
        values = pdf["v"].dropna()
        return pdf[["window_start", "window_end"]].head(1).assign(
            rows=len(pdf), spread=float(values.max() - values.min()) if len(values) else None)

    got = {(_ms(r.window_start), _ms(r.window_end)): (r.rows, r.spread) for r in api.window_apply(
        df, "ts", "5 seconds", spread, "window_start timestamp, window_end timestamp, rows long, spread double").collect()}
    want = {}
    for t, v in pairs:
        start = t - t % 5000
        want.setdefault((start, start + 5000), []).append(v)
    assert got == {w: (len(vs), float(max(x for x in vs if x is not None) - min(x for x in vs if x is not None)))
                   for w, vs in want.items()}


def test_late_side_table_and_upserted_windows_from_a_stream(spark, scratch_dir):
    from tests.streams import land_in_order

    pairs = [(10000, 1), (7000, 5), (8500, 9), (4000, 20), (12000, 30), (9000, 2), (15500, 4), (11000, 8)]
    rows = _ticks(spark, pairs)
    land_in_order(rows.drop("ts"), "o", f"{scratch_dir}/src", [2, 3, 6])

    def stream():
        return spark.readStream.schema("o long, ms long, v long").option("maxFilesPerTrigger", "1").parquet(
            f"{scratch_dir}/src")

    api.late_side_table(api.with_event_time(stream(), "ms", name="ts"), "ts", "2 seconds", "o", f"{scratch_dir}/late", f"{scratch_dir}/carry",
                        f"{scratch_dir}/ck1").awaitTermination(600)
    got = {r.o: r.is_late for r in api.read_late_side_table(spark, f"{scratch_dir}/late").collect()}
    want = {r.o: r.is_late for r in api.flag_late(rows, "ts", "2 seconds", "o").collect()}
    assert got == want and any(want.values())

    # No watermark: late rows still change their windows, and the table keeps the latest totals.
    all_rows = stream().withColumn("ts", F.timestamp_millis("ms"))
    windows = api.tumbling_event(all_rows, "ts", "5 seconds", [F.sum("v").alias("total")])
    api.upsert_stream(windows, f"{scratch_dir}/win", f"{scratch_dir}/ck2").awaitTermination(600)
    current = {_ms(r.window_start): r.total for r in api.read_upserted(spark, f"{scratch_dir}/win", "window_start").collect()}
    batch = {_ms(r.window_start): r.total
             for r in api.tumbling_event(rows, "ts", "5 seconds", [F.sum("v").alias("total")]).collect()}
    assert current == batch
