"""The operator catalogue: every stream-analytics operator as one function.

Each function takes DataFrames and column names and returns a DataFrame (or
starts a streaming query, for sinks of streams). Ordered operators take an
explicit ``order`` column, because DataFrames have no arrival order of their
own. Where a stateful streaming form exists, a streaming input is dispatched to
it; batch inputs use the skew-safe blocked scan and bucketed sessions.

Durations are strings such as ``"5 seconds"`` or ``"250 milliseconds"``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .functions import labels, parse
from .operators import batches as _batches
from .operators import joins as _joins
from .operators.pairwise import fold_groups
from .operators.pairwise import running_combine as _running_combine
from .operators.scan import Agg, row_number, running
from .operators.sessions import Partial, gap_sessions, idle_reset_sum
from .functions.render import tuple_text
from .sinks import text as _sinks
from .sinks import upserts as _upserts
from .sources import text as _sources
from .streaming import jobs as _jobs
from .streaming import late as _late
from .streaming.keyed import (clock_session_stream, combine_stream, gap_session_stream, idle_reset_stream,
                              subkey_count_stream, window_keep_stream)
from .streaming.state import count_batch_stream, running_stats_stream

# --- durations -------------------------------------------------------------------

_UNIT_MICROS = {"microsecond": 1, "millisecond": 1_000, "ms": 1_000, "second": 1_000_000, "s": 1_000_000,
                "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_micros(duration: str | int) -> int:
    """Microseconds in ``"<number> <unit>"`` (units: microsecond … day, plural allowed) or an int."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s") if unit.lower() not in ("ms", "s") else unit.lower()
    return int(float(amount) * _UNIT_MICROS[unit])


def _us(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


# --- sources and sinks -------------------------------------------------------------

read_lines = _sources.read_lines
stream_lines = _sources.stream_lines
socket_lines = _sources.socket_lines
kafka_lines = _sources.kafka_lines


def write_kafka(df: DataFrame, servers: str, topic: str, column: str = "value",
                checkpoint: str | None = None) -> StreamingQuery | None:
    """Publish ``column`` as keyless string messages; a stream needs a checkpoint folder."""
    out = df.select(F.col(column).cast("string").alias("value"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def write_text(df: DataFrame, cols: Sequence[str], path: str, checkpoint: str | None = None):
    """``(a,b,c)`` lines, or a bare value for one column; streams append through a checkpoint."""
    if df.isStreaming:
        return _sinks.stream_lines_to(df, tuple_text(*cols), path, checkpoint)
    _sinks.write_tuples(df, cols, path)
    return None


def write_delimited(df: DataFrame, cols: Sequence[str], path: str, sep: str = " <==> ",
                    null_text: str = "NULL") -> None:
    """Fields joined by ``sep`` with no header; nulls shown as ``null_text``."""
    _sinks.write_delimited(df, cols, path, sep, null_text)


def write_console(df: DataFrame, output_mode: str = "append"):
    """Print every row, from the tasks that hold them; a stream prints each micro-batch."""
    if df.isStreaming:
        return df.writeStream.foreachBatch(lambda batch, _: _sinks.print_rows(batch)).outputMode(output_mode).start()
    _sinks.print_rows(df)
    return None


# --- projections, filters and routing ----------------------------------------------

def parse_records(df: DataFrame, fields: Sequence[tuple[str, str]], column: str = "value") -> DataFrame:
    """Typed fields by position from comma-separated text, plus ``good``; bad lines get nulls."""
    good, typed = parse.parse_fields(F.col(column), fields)
    return df.select("*", good.alias("good"), *[c.alias(n) for n, c in typed.items()])


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive)."""
    return df.filter(F.col(column).startswith(prefix))


def filter_longer_than(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose ``column`` has more than ``n`` characters (code points)."""
    return df.filter(F.length(column) > n)


def band(df: DataFrame, column: str, edges: Sequence[float] = labels.AGE_BAND_EDGES,
         names: Sequence[str] = labels.AGE_BAND_LABELS, name: str = "band") -> DataFrame:
    """Add the label of the first edge ``column`` is below."""
    return df.withColumn(name, labels.band(column, edges, names))


def route(df: DataFrame, column: str, rules: Sequence[tuple[float, str]] = labels.ROUTE_RULES,
          default: str = labels.ROUTE_DEFAULT, name: str = "route") -> DataFrame:
    """Add the label of the first rule whose threshold ``column`` reaches."""
    return df.withColumn(name, labels.route(column, rules, default))


def write_routes(df: DataFrame, path: str, route_col: str = "route", cols: Sequence[str] | None = None) -> None:
    """Write every route's rows as ``(a,b,c)`` lines to its own folder, in one pass."""
    cols = cols or [c for c in df.columns if c != route_col]
    _sinks.write_routes(df, route_col, tuple_text(*cols), path)


def relay_upper(df: DataFrame, column: str = "value", n: int = 5) -> DataFrame:
    """Keep texts longer than ``n`` characters and upper-case them."""
    return filter_longer_than(df, column, n).withColumn(column, F.upper(column))


# --- joins -----------------------------------------------------------------------------

def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return _joins.equi_join(left, right, on, "inner")


def _outer_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Tables are joined so that a hot key of ``right`` can be split over tasks; streams by Spark's own join."""
    join = _joins.equi_join if left.isStreaming or right.isStreaming else _joins.join_one_to_many
    return join(left, right, on, how)


def join_left(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return _outer_join(left, right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return _outer_join(left, right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return _outer_join(left, right, on, "full")


def exclude(df: DataFrame, blocked: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose ``on`` values are not listed in ``blocked`` (also stream against a static list)."""
    return _joins.exclude(df, blocked, on)


def exclude_as_of(df: DataFrame, updates: DataFrame, on: str, row_time: str, listed_time: str) -> DataFrame:
    """Drop rows whose ``on`` was listed at or before the row's time; listings never expire."""
    if df.isStreaming:
        return _jobs.exclude_as_of_stream(df, updates, on, row_time, listed_time)
    return _joins.exclude_as_of(df, updates, on, row_time, listed_time)


# --- running aggregates ------------------------------------------------------------------

def _first_row(order: str, other: Sequence[str]) -> Agg:
    return Agg("_first", "min", F.struct(F.col(order).alias("_o"), *[F.col(c) for c in other]))


def _running_extreme(df, keys, value, order, other, kind, **layout):
    other = [c for c in (other or []) if c not in (value, order, *keys)]
    if df.isStreaming:
        stats = running_stats_stream(df, keys, order, value, other, total=kind == "sum")
        return stats.select(*keys, order, F.col(f"running_{kind}").alias(value),
                            *[F.col(f"first_{c}").alias(c) for c in other])
    scanned = running(df, keys, [order], [Agg(f"_{kind}", kind, F.col(value).cast("bigint") if kind == "sum"
                                              else F.col(value)), _first_row(order, other)], **layout)
    return scanned.select(*keys, order, F.col(f"_{kind}").alias(value), *[F.col(f"_first.{c}").alias(c) for c in other])


def running_sum(df: DataFrame, keys: Sequence[str], value: str, order: str, other: Sequence[str] = (),
                **layout) -> DataFrame:
    """Per row: the key's sum of ``value`` so far; ``other`` fields come from the key's first row."""
    return _running_extreme(df, list(keys), value, order, other, "sum", **layout)


def running_min(df: DataFrame, keys: Sequence[str], value: str, order: str, other: Sequence[str] = (),
                **layout) -> DataFrame:
    """Per row: the key's minimum so far; ``other`` fields come from the key's first row."""
    return _running_extreme(df, list(keys), value, order, other, "min", **layout)


def running_max(df: DataFrame, keys: Sequence[str], value: str, order: str, other: Sequence[str] = (),
                **layout) -> DataFrame:
    """Per row: the key's maximum so far; ``other`` fields come from the key's first row."""
    return _running_extreme(df, list(keys), value, order, other, "max", **layout)


def _running_by(df, keys, value, order, other, side, **layout):
    keys = list(keys)
    other = [c for c in (other or []) if c not in (value, order, *keys)]
    if df.isStreaming:
        stats = running_stats_stream(df, keys, order, value, other, total=False)
        return stats.select(*keys, order, F.col(f"{side}_{order}").alias(f"{side}_{order}"),
                            F.col(f"{side}_value").alias(value), *[F.col(f"{side}_{c}").alias(c) for c in other])
    rank = F.col(order) if side == "min_by" else -F.col(order)
    best = F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("_v"), rank.alias("_r"), F.col(order).alias("_o"),
                           *[F.col(c) for c in other]))
    scanned = running(df, keys, [order], [Agg("_best", "min" if side == "min_by" else "max", best)], **layout)
    return scanned.select(*keys, order, F.col("_best._o").alias(f"{side}_{order}"),
                          F.col("_best._v").alias(value), *[F.col(f"_best.{c}").alias(c) for c in other])


def running_min_by(df: DataFrame, keys: Sequence[str], value: str, order: str, other: Sequence[str] = (),
                   **layout) -> DataFrame:
    """Per row: the fields of the key's earliest row holding the minimum so far."""
    return _running_by(df, keys, value, order, other, "min_by", **layout)


def running_max_by(df: DataFrame, keys: Sequence[str], value: str, order: str, other: Sequence[str] = (),
                   **layout) -> DataFrame:
    """Per row: the fields of the key's earliest row holding the maximum so far."""
    return _running_by(df, keys, value, order, other, "max_by", **layout)


_PAIRWISE = {"sum": operator.add, "count": operator.add, "min": min, "max": max}


def running_reduce(df: DataFrame, keys: Sequence[str], order: str, aggs: Mapping[str, tuple[str, str]],
                   **layout) -> DataFrame:
    """Field-wise running reduce: ``aggs`` maps an output name to ``(kind, column)``, kind sum/min/max/count.

    For any other function of two records see :func:`running_combine`.
    """
    if df.isStreaming:
        fields = {name: F.col(col).isNotNull().cast("bigint") if kind == "count" else
                  F.col(col).cast("bigint") if kind == "sum" else F.col(col) for name, (kind, col) in aggs.items()}
        steps = [_PAIRWISE[kind] for kind, _ in aggs.values()]

        def combine(a: tuple, b: tuple) -> tuple:
            return tuple(y if x is None else x if y is None else step(x, y) for step, x, y in zip(steps, a, b))

        return combine_stream(df, keys, order, fields, combine)
    specs = [Agg(name, "sum" if kind == "count" else kind,
                 F.when(F.col(col).isNotNull(), 1).otherwise(0).cast("bigint") if kind == "count"
                 else F.col(col)) for name, (kind, col) in aggs.items()]
    return running(df, list(keys), [order], specs, **layout)


def running_combine(df: DataFrame, keys: Sequence[str], order: str, fields: Mapping[str, Column],
                    combine: Callable[[tuple, tuple], tuple], width: int | None = None) -> DataFrame:
    """Running reduce with any associative function of two records, the earlier first.

    ``fields`` states a row's own record; the result holds, for every row, its key's records so far
    combined. Functions that :func:`running_reduce` can state run faster there.
    """
    if df.isStreaming:
        return combine_stream(df, keys, order, fields, combine)
    return _running_combine(df, keys, order, fields, combine, width)


def running_avg(df: DataFrame, keys: Sequence[str], value: str, order: str, name: str = "average",
                **layout) -> DataFrame:
    """Per row: the key's average of ``value`` so far (nulls skipped), as a double."""
    if df.isStreaming:
        stats = running_stats_stream(df, list(keys), order, value)
        return stats.select(*keys, order, (F.col("running_sum") / F.col("value_count")).alias(name))
    scanned = running(df, list(keys), [order], [Agg("_s", "sum", F.col(value).cast("bigint")),
                                                 Agg("_n", "sum", F.when(F.col(value).isNotNull(), 1)
                                                     .otherwise(0).cast("bigint"))], **layout)
    return scanned.withColumn(name, F.col("_s").cast("double") / F.col("_n")).drop("_s", "_n")


def running_count(df: DataFrame, keys: Sequence[str], order: str, name: str = "count", **layout) -> DataFrame:
    """Per row: the number of rows of its key so far (the whole row is often the key)."""
    if df.isStreaming:
        stats = running_stats_stream(df, list(keys), order)
        return stats.select(*keys, order, F.col("running_count").alias(name))
    return row_number(df, list(keys), [order], name, **layout)


def number_survivors(df: DataFrame, blocked: DataFrame, on: Sequence[str], keys: Sequence[str], order: str,
                     name: str = "n", **layout) -> DataFrame:
    """Drop listed rows, then number the rest per key in ``order`` without gaps."""
    kept = exclude(df, blocked, on)
    if df.isStreaming:
        others = [c for c in df.columns if c not in (order, *keys)]
        stats = running_stats_stream(kept, list(keys), order, carry=others)
        return stats.select(*df.columns, F.col("running_count").alias(name))
    return row_number(kept, list(keys), [order], name, **layout)


# --- time ---------------------------------------------------------------------------------

def with_event_time(df: DataFrame, column: str, delay: str = "0 seconds", name: str = "event_time") -> DataFrame:
    """Event time from epoch milliseconds; on a stream, also a watermark trailing it by ``delay``."""
    out = df.withColumn(name, F.timestamp_millis(column))
    return out.withWatermark(name, delay) if df.isStreaming else out


def with_arrival_time(df: DataFrame, name: str = "arrival_time") -> DataFrame:
    """The machine clock when the row is processed (once per micro-batch on a stream)."""
    return df.withColumn(name, F.current_timestamp())


def _window_columns(w: str = "_w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def tumbling_event(df: DataFrame, ts: str, size: str, aggs: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """``aggs`` per epoch-aligned ``[start, start + size)`` window of ``ts``."""
    out = df.groupBy(*keys, F.window(ts, size).alias("_w")).agg(*aggs)
    return out.select(*keys, *_window_columns(), *[c for c in out.columns if c not in (*keys, "_w")])


def sliding_event(df: DataFrame, ts: str, size: str, slide: str, aggs: Sequence[Column],
                  keys: Sequence[str] = ()) -> DataFrame:
    """``aggs`` per window of ``size`` starting every ``slide``; a row counts in every window holding it."""
    out = df.groupBy(*keys, F.window(ts, size, slide).alias("_w")).agg(*aggs)
    return out.select(*keys, *_window_columns(), *[c for c in out.columns if c not in (*keys, "_w")])


def session_event(df: DataFrame, ts: str, gap: str, partials: Sequence[tuple[str, str, str]],
                  keys: Sequence[str] = ()) -> DataFrame:
    """Per key, sessions of ``ts`` closed by more than ``gap`` without rows (exactly ``gap`` joins).

    ``partials`` lists ``(name, kind, column)`` with kind sum/min/max/count. On a
    stream this is Spark's ``session_window`` (set a watermark first); a table
    uses bucketed sessions that never sort the whole input.
    """
    keys = list(keys)
    specs = [Partial(n, "sum" if k == "count" else k,
                     F.when(F.col(c).isNotNull(), 1).otherwise(0).cast("bigint") if k == "count" else F.col(c))
             for n, k, c in partials]
    if df.isStreaming:
        # A session on a stream needs a key that is no constant; rows without a time have no session.
        grouping = keys or [F.col(ts).isNull().alias("_all")]
        funcs = {"sum": F.sum, "min": F.min, "max": F.max}
        return (df.groupBy(*grouping, F.session_window(ts, gap).alias("_w"))
                .agg(*[funcs[p.kind](p.expr).alias(p.name) for p in specs])
                .select(*keys, *_window_columns(), *[p.name for p in specs]))
    gap_us = duration_micros(gap)
    sessions = gap_sessions(df, keys, _us(ts), _us(ts) + F.lit(gap_us), gap_us, specs)
    return sessions.select(*keys, F.timestamp_micros("session_start").alias("window_start"),
                           F.timestamp_micros("session_reach").alias("window_end"), *[p.name for p in specs])


def _arrival(df: DataFrame, arrival: str | None) -> tuple[DataFrame, str]:
    return (df, arrival) if arrival else (with_arrival_time(df), "arrival_time")


def tumbling_processing(df: DataFrame, keys: Sequence[str], size: str, aggs: Sequence[Column],
                        arrival: str | None = None) -> DataFrame:
    """Keyed tumbling windows of processing time; ``arrival`` replays recorded arrival times."""
    rows, ts = _arrival(df, arrival)
    return tumbling_event(rows, ts, size, aggs, keys)


def sliding_processing(df: DataFrame, keys: Sequence[str], size: str, slide: str, aggs: Sequence[Column],
                       arrival: str | None = None) -> DataFrame:
    """Keyed sliding windows of processing time; ``arrival`` replays recorded arrival times."""
    rows, ts = _arrival(df, arrival)
    return sliding_event(rows, ts, size, slide, aggs, keys)


def session_processing(df: DataFrame, keys: Sequence[str], gap: str, partials: Sequence[tuple[str, str, str]],
                       arrival: str | None = None) -> DataFrame:
    """Keyed sessions of processing time; ``arrival`` replays recorded arrival times.

    On a stream a timer closes a session of the machine clock; a recorded ``arrival`` needs a watermark.
    """
    if df.isStreaming:
        gap_us = duration_micros(gap)
        return (gap_session_stream(df, keys, arrival, _us(arrival) + F.lit(gap_us), partials) if arrival
                else clock_session_stream(df, keys, -(-gap_us // 1000), partials))
    rows, ts = _arrival(df, arrival)
    return session_event(rows, ts, gap, partials, keys)


def cumulative_every_n(df: DataFrame, keys: Sequence[str], n: int, value: str, order: str, **layout) -> DataFrame:
    """Each time a key's row count reaches a multiple of ``n``: the average and count so far (never reset).

    Nulls count as rows and are left out of the average.
    """
    if df.isStreaming:
        stats = running_stats_stream(df, list(keys), order, value).filter(F.col("running_count") % n == 0)
        return stats.select(*keys, order, (F.col("running_sum").cast("double") / F.col("value_count")).alias("average"),
                            F.col("running_count").alias("count"))
    scanned = running(df, list(keys), [order], [Agg("count", "sum", F.lit(1).cast("bigint")),
                                                 Agg("_n", "sum", F.col(value).isNotNull().cast("bigint")),
                                                 Agg("_s", "sum", F.col(value).cast("bigint"))], **layout)
    average = F.col("_s").cast("double") / F.nullif("_n", F.lit(0))
    return scanned.filter(F.col("count") % n == 0).select(*keys, order, average.alias("average"), "count")


# --- count batches --------------------------------------------------------------------------

def count_batch_sum(df: DataFrame, keys: Sequence[str], value: str, n: int, order: str, **layout) -> DataFrame:
    """Per key, the sum of each completed batch of ``n`` rows; an unfinished tail emits nothing."""
    if df.isStreaming:
        return count_batch_stream(df, list(keys), order, value, n).select(*keys, "batch_no", "sum_value")
    return _batches.count_batches(df, list(keys), [order], n, [F.sum(value).alias("sum_value")], **layout)


def count_batch_reduce(df: DataFrame, keys: Sequence[str], value: str, n: int, order: str,
                       kinds: Sequence[str] = ("sum", "min", "max", "count", "avg"), **layout) -> DataFrame:
    """Per key and completed batch of ``n`` rows: any of sum, min, max, count and avg of ``value``."""
    funcs = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "avg": F.avg}
    names = {k: "value_count" if k == "count" else f"{k}_value" for k in kinds}
    if df.isStreaming:
        out = count_batch_stream(df, list(keys), order, value, n)
        average = (F.col("sum_value") / F.col("value_count")).alias("avg_value")
        return out.select(*keys, "batch_no", *[average if k == "avg" else names[k] for k in kinds])
    return _batches.count_batches(df, list(keys), [order], n,
                                  [funcs[k](value).alias(names[k]) for k in kinds], **layout)


def count_batch_list(df: DataFrame, keys: Sequence[str], value: str, n: int, order: str, **layout) -> DataFrame:
    """Per key and completed batch of ``n`` rows: the values in order (nulls kept) and their sum."""
    if df.isStreaming:
        return count_batch_stream(df, list(keys), order, value, n).select(*keys, "batch_no", "readings",
                                                                           "sum_value")
    return _batches.count_batches(df, list(keys), [order], n,
                                  [_batches.ordered_values(order, F.col(value)).alias("readings"),
                                   F.sum(value).alias("sum_value")], **layout)


def run_checkpointed(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                     interval: str | None = "1 second", n: int = 10) -> StreamingQuery:
    """Run the recoverable count-batch job until it ends, restarting it up to three times when it fails.

    It checkpoints every ``interval`` and resumes where it stopped; with ``None``
    it takes the files present and ends.
    """
    return _jobs.run_count_batch_job(spark, source_dir, sink_dir, checkpoint, n=n, interval=interval)


# --- lateness, dynamic sessions and window evictors --------------------------------------------

def flag_late(df: DataFrame, ts: str, delay: str, order: str, **layout) -> DataFrame:
    """``is_late``: the row's time is behind the largest earlier time (in ``order``) minus ``delay``."""
    seen = running(df, [], [order], [Agg("_seen", "max", _us(ts))], exclusive=True, **layout)
    late = _us(ts) < F.col("_seen") - F.lit(duration_micros(delay))
    return seen.withColumn("is_late", F.coalesce(late, F.lit(False))).drop("_seen")


def late_side_table(stream: DataFrame, ts: str, delay: str, order: str, path: str, carry_path: str,
                    checkpoint: str, key: str | None = None) -> StreamingQuery:
    """Run ``stream``, writing every row with ``is_late`` as :func:`flag_late` sets it.

    Late rows land under ``path/batch_id=<id>/is_late=true/`` while the stream
    runs, instead of being dropped by a watermark; ``carry_path`` holds the
    largest time seen per micro-batch and ``key`` drops redelivered copies.
    """
    timed = stream.withColumn("_t_us", _us(ts))
    return _late.start_late_split(timed, path, carry_path, checkpoint, order=order, time_col="_t_us",
                                  rule=_late.behind_watermark(duration_micros(delay)), key=key)


def read_late_side_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row written by :func:`late_side_table`, with its boolean ``is_late``."""
    return _late.read_late_split(spark, path)


def upsert_stream(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode stream (such as windows that late rows still change) into an upserted table."""
    return _upserts.stream_upserts_to(df, path, checkpoint)


def read_upserted(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The current rows of a table written by :func:`upsert_stream`, one per ``key``."""
    return _upserts.read_upserts(spark, path, key)


def flag_late_by_marker(df: DataFrame, ts: str, marker: str, order: str, **layout) -> DataFrame:
    """``is_late``: the row is behind the largest time of earlier marker rows (only markers move it)."""
    seen = running(df, [], [order], [Agg("_mark", "max", F.when(F.col(marker), _us(ts)))], exclusive=True,
                   **layout)
    return seen.withColumn("is_late", F.coalesce(_us(ts) < F.col("_mark"), F.lit(False))).drop("_mark")


def session_dynamic_gap(df: DataFrame, ts: str, gap_col: str, min_gap: str,
                        partials: Sequence[tuple[str, str, str]], keys: Sequence[str] = ()) -> DataFrame:
    """Sessions where each row extends its session by its own gap (``gap_col`` in seconds, at least ``min_gap``).

    A stream needs a watermark and emits a session once that has passed its end.
    """
    specs = [Partial(n, "sum" if k == "count" else k,
                     F.when(F.col(c).isNotNull(), 1).otherwise(0).cast("bigint") if k == "count" else F.col(c))
             for n, k, c in partials]
    reach = _us(ts) + (F.col(gap_col) * F.lit(1_000_000)).cast("bigint")
    if df.isStreaming:
        return gap_session_stream(df, keys, ts, reach, partials)
    sessions = gap_sessions(df, list(keys), _us(ts), reach, duration_micros(min_gap), specs)
    return sessions.select(*keys, F.timestamp_micros("session_start").alias("window_start"),
                           F.timestamp_micros("session_reach").alias("window_end"), *[p.name for p in specs])


def _with_window(df: DataFrame, ts: str, size: str) -> DataFrame:
    size_us = duration_micros(size)
    return df.withColumn("window_start", F.timestamp_micros(_us(ts) - F.pmod(_us(ts), F.lit(size_us))))


def window_fold(df: DataFrame, ts: str, size: str, value: str, order: str, zero: object,
                step: Callable[[object, object], object], result: str, keys: Sequence[str] = ()) -> DataFrame:
    """Each window's values folded in ``order``: ``zero`` taken through ``step(so_far, value)``.

    ``result`` defines the result column, such as ``"trail STRING"``; its type may differ from the value's. Each
    window is one task, so this suits windows of bounded size.
    """
    return fold_groups(_with_window(df, ts, size), [*keys, "window_start"], order, value, zero, step, result)


def window_rows(df: DataFrame, ts: str, size: str, value: str, order: str, keys: Sequence[str] = (),
                **layout) -> DataFrame:
    """Each window's values in ``order``, as rows with their ``position`` in the window's list."""
    rows = _with_window(df, ts, size)
    return row_number(rows, [*keys, "window_start"], [order], "position", **layout).select(
        *keys, "window_start", "position", order, value)


def window_value_list(df: DataFrame, ts: str, size: str, value: str, order: str,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Each window's values as one list in ``order``, built with a map-side partial ``collect_list``.

    A window's list must fit in one row; for windows of any density use
    :func:`window_rows`, which returns the same content in long form.
    """
    rows = _with_window(df, ts, size)
    return rows.groupBy(*keys, "window_start").agg(_batches.ordered_values(order, F.col(value)).alias("values"))


def window_apply(df: DataFrame, ts: str, size: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str, keys: Sequence[str] = ()) -> DataFrame:
    """Run ``fn`` on every row of each window, with the window's bounds.

    ``fn`` gets one window as a pandas DataFrame holding the input columns plus
    ``window_start`` and ``window_end`` (the same in every row) and returns rows
    of ``schema``. Windows run in parallel through Arrow batches, but each
    window is one call in one task, so this suits windows of bounded size;
    :func:`window_rows` and the evictors spread a window over many tasks.
    """
    rows = _with_window(df, ts, size).withColumn(
        "window_end", F.timestamp_micros(_us("window_start") + F.lit(duration_micros(size))))
    return rows.groupBy(*keys, "window_start").applyInPandas(fn, schema)


def window_every_n(df: DataFrame, ts: str, size: str, n: int, value: str, order: str, purge: bool = True,
                   keys: Sequence[str] = (), **layout) -> DataFrame:
    """Fire on every ``n``-th row of a window: the sum since the last firing (``purge``) or since the start."""
    rows = _with_window(df, ts, size)
    group = [*keys, "window_start"]
    if purge:
        return _batches.count_batches(rows, group, [order], n, [F.sum(value).alias("sum_value")], **layout)
    scanned = running(rows, group, [order], [Agg("count", "sum", F.lit(1).cast("bigint")),
                                             Agg("sum_value", "sum", F.col(value))], **layout)
    return scanned.filter(F.col("count") % n == 0).select(*group, "count", "sum_value")


def window_keep_last(df: DataFrame, ts: str, size: str, n: int, value: str, order: str,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Per window, the sum and count of the ``n`` rows last in ``order`` (a count evictor).

    A stream needs a watermark, which closes the windows, and leaves out null values; the other evictors do so too.
    """
    if df.isStreaming:
        return window_keep_stream(df, ts, duration_micros(size), value, order, "last", n, keys)
    rows = _with_window(df, ts, size).withColumn("_blk", F.floor(F.col(order) / F.lit(1 << 18)))
    group = [*keys, "window_start"]
    local = Window.partitionBy(*group, "_blk").orderBy(F.col(order).desc())
    final = Window.partitionBy(*group).orderBy(F.col(order).desc())
    kept = (rows.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= n)
            .withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= n))
    return kept.groupBy(*group).agg(F.sum(value).alias("sum_value"), F.count(F.lit(1)).alias("kept_count"))


def window_keep_near(df: DataFrame, ts: str, size: str, value: str, threshold: float, order: str,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Per window, rows whose value is less than ``threshold`` from the last row's value (a delta evictor).

    A difference of exactly ``threshold`` is evicted; the last row is always kept.
    """
    if df.isStreaming:
        return window_keep_stream(df, ts, duration_micros(size), value, order, "near", threshold, keys)
    rows = _with_window(df, ts, size)
    group = [*keys, "window_start"]
    last = rows.groupBy(*group).agg(F.max_by(value, order).alias("last_value"))
    # A difference too large for the value's type is null, and no value that far away is near.
    distance = F.try_subtract(F.greatest(value, "last_value"), F.least(value, "last_value"))
    near = rows.join(last, group).filter(distance < threshold)
    return near.groupBy(*group, "last_value").agg(F.sum(value).alias("sum_value"),
                                                  F.count(F.lit(1)).alias("kept_count"))


def window_keep_recent(df: DataFrame, ts: str, size: str, interval: str, value: str,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Per window, rows no more than ``interval`` older than the window's newest row (a time evictor)."""
    if df.isStreaming:
        return window_keep_stream(df.withColumn("_order", _us(ts)), ts, duration_micros(size), value, "_order", "recent",
                                  duration_micros(interval), keys)
    rows = _with_window(df, ts, size)
    group = [*keys, "window_start"]
    newest = rows.groupBy(*group).agg(F.max(_us(ts)).alias("_newest"))
    recent = rows.join(newest, group).filter(_us(ts) >= F.col("_newest") - F.lit(duration_micros(interval)))
    return recent.groupBy(*group).agg(F.sum(value).alias("sum_value"), F.count(F.lit(1)).alias("kept_count"))


def running_sum_ttl(df: DataFrame, keys: Sequence[str], value: str, ts: str, ttl: str, order: str,
                    **layout) -> DataFrame:
    """A running total per key that restarts after ``ttl`` without rows of that key (nulls count as 0).

    Adds ``segment_no`` (1 for a key's first segment) and ``running_sum``. A stream needs a watermark on ``ts``;
    keys that it shows to be idle leave the state, so segments are not numbered there.
    """
    if df.isStreaming:
        return idle_reset_stream(df, keys, value, ts, duration_micros(ttl), order)
    return idle_reset_sum(df, keys, order, _us(ts), value, duration_micros(ttl), **layout)


def _add_counts(a: tuple, b: tuple) -> tuple:
    counts = dict(a[0])
    for name, n in b[0]:
        counts[name] = counts.get(name, 0) + n
    return (list(counts.items()),)


def running_count_by(df: DataFrame, keys: Sequence[str], subkey: str, order: str, subkeys: Sequence[str] | None = None,
                     **layout) -> DataFrame:
    """Per row: the count of its sub-key so far and the map of every sub-key seen so far to its count.

    Sub-keys are text; a null one is not counted. Where all of them are known, listing them
    in ``subkeys`` keeps a table's counts in SQL functions; others are then left out.
    """
    if df.isStreaming:
        return subkey_count_stream(df, keys, subkey, order)
    if subkeys is None:
        name = F.col(subkey).cast("string")
        own = F.map_from_entries(F.filter(F.array(F.struct(name.alias("name"), F.lit(1).cast("bigint"))), lambda e: e["name"].isNotNull()))
        counted = running_combine(df, keys, order, {"counts": own}, _add_counts, **layout)
        return counted.select(*df.columns, F.col("counts")[name].alias("count"), "counts")
    scanned = running(df, list(keys), [order],
                      [Agg(f"_n{i}", "sum", F.when(F.col(subkey) == s, 1).otherwise(0).cast("bigint"))
                       for i, s in enumerate(subkeys)], **layout)
    entries = F.array(*[F.struct(F.lit(s).alias("key"), F.col(f"_n{i}").alias("value"))
                        for i, s in enumerate(subkeys)])
    count = F.coalesce(*[F.when(F.col(subkey) == s, F.col(f"_n{i}")) for i, s in enumerate(subkeys)])
    return scanned.select(*df.columns, count.alias("count"),
                          F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0)).alias("counts"))
