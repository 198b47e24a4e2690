"""Streaming forms of the operators whose state is more than running statistics.

Totals that restart after idleness, counts per sub-key, gap sessions in event
time, sessions of the machine clock, pairwise reduction and window evictors. Each is a fold on
``applyInPandasWithState``: a micro-batch hands a key's new rows to one call, which
updates the key's state. Forms in event time need a watermark on the input; state of
what the watermark has passed is removed, and rows behind the watermark are dropped as they come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .state import exact_columns, integers, nullable, running_sums

_L = LongType()
_LONGS = np.iinfo(np.int64)
_NEUTRAL = {"sum": 0, "count": 0, "min": _LONGS.max, "max": _LONGS.min}
_REDUCE = {"sum": np.add, "count": np.add, "min": np.minimum, "max": np.maximum}
# (name, kind, column) with kind sum, min, max or count.
Partials = Sequence[tuple[str, str, str]]


def _rows(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """All rows of a call; a call made by a timer has none."""
    frames = list(frames)
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def _wait_until(state: GroupState, micros: int) -> None:
    """Have the key called again once the watermark has passed ``micros``."""
    state.setTimeoutTimestamp(max(micros // 1000 + 1, state.getCurrentWatermarkMs() + 1))


def _keyed(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


# --- totals that restart after idleness -----------------------------------------

def idle_reset_stream(df: DataFrame, keys: Sequence[str], value: str, ts: str, idle_us: int, order: str) -> DataFrame:
    """Per row: the key's total of ``value`` since it was last idle for more than ``idle_us`` (nulls count as 0).

    A key leaves the state once the watermark shows it to be idle.
    """
    keys = list(keys)

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _rows(frames)
        if not len(rows):
            state.remove()
            return
        rows = rows.sort_values(order, kind="stable", ignore_index=True)
        last, held = state.get if state.exists else (None, 0)
        times, values = rows["_t"].to_numpy(dtype="int64"), integers(rows, value)[0]
        before = np.concatenate([[times[0] if last is None else last], times[:-1]])
        sums = running_sums(np.concatenate([[held], values]))
        # Place of the latest row that opened a segment, counted from 1; what came before it is taken off.
        opened = np.maximum.accumulate(np.where(times > before + idle_us, np.arange(1, len(rows) + 1), 0))
        total = sums[1:] - np.where(opened > 0, sums[opened - 1], 0)
        state.update((int(times[-1]), int(total[-1])))
        _wait_until(state, int(times[-1]) + idle_us)
        yield pd.DataFrame({**{k: [key[i]] * len(rows) for i, k in enumerate(keys)}, order: rows[order], "running_sum": total})

    timed = exact_columns(df, [*keys, ts], [order, value]).withColumn("_t", F.unix_micros(F.col(ts).cast("timestamp")))
    return timed.groupBy(*keys).applyInPandasWithState(
        fold, StructType([*_keyed(df, keys), StructField(order, _L), StructField("running_sum", _L)]),
        StructType([StructField("last", _L), StructField("total", _L)]), "append", GroupStateTimeout.EventTimeTimeout)


# --- counts per sub-key ------------------------------------------------------------

def subkey_count_stream(df: DataFrame, keys: Sequence[str], subkey: str, order: str) -> DataFrame:
    """Per row: the count of its sub-key so far, and the map of every sub-key seen so far to its count.

    Sub-keys are text. A null one is not counted.
    """
    keys = list(keys)

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _rows(frames).sort_values(order, kind="stable", ignore_index=True)
        counts = dict(zip(*state.get)) if state.exists else {}
        out = []
        for name in rows[subkey]:
            known = isinstance(name, str)
            if known:
                counts[name] = counts.get(name, 0) + 1
            out.append((counts[name] if known else None, list(counts), list(counts.values())))
        state.update((list(counts), list(counts.values())))
        count, names, totals = zip(*out)
        yield pd.DataFrame({**{k: [key[i]] * len(rows) for i, k in enumerate(keys)}, order: rows[order], subkey: rows[subkey],
                            "count": pd.array(count, dtype="Int64"), "_names": names, "_totals": totals})

    held = [StructField("_names", ArrayType(StringType())), StructField("_totals", ArrayType(_L))]
    counted = df.select(*keys, order, F.col(subkey).cast("string").alias(subkey)).groupBy(*keys).applyInPandasWithState(
        fold, StructType([*_keyed(df, [*keys, order]), StructField(subkey, StringType()), StructField("count", _L), *held]),
        StructType(held), "append", GroupStateTimeout.NoTimeout)
    return counted.select(*keys, order, subkey, "count", F.map_from_arrays("_names", "_totals").alias("counts"))


# --- sessions ------------------------------------------------------------------------

def _with_partials(df: DataFrame, keys: Sequence[str], partials: Partials) -> DataFrame:
    """``keys`` and one exact integer column per partial."""
    own = [(F.col(c).isNotNull().cast("bigint") if kind == "count" else F.col(c).cast("bigint")).alias(name)
           for name, kind, c in partials]
    return exact_columns(df.select(*keys, *own), keys, [name for name, _, _ in partials])


def _own_partials(rows: pd.DataFrame, partials: Partials) -> list[np.ndarray]:
    """Two arrays per partial: every row's value (neutral where null) and whether it has one."""
    out = []
    for name, kind, _ in partials:
        values, known = integers(rows, name)
        out += [np.where(known, values, _NEUTRAL[kind]), known.astype("int64")]
    return out


def _kinds(partials: Partials) -> list[str]:
    return [k for _, kind, _ in partials for k in (kind, "count")]


def _shown(columns: Sequence[np.ndarray], partials: Partials) -> dict:
    """Partial aggregates as result columns: null where no value was known, except for counts."""
    return {name: nullable(values, (known > 0) | (kind == "count"))
            for (name, kind, _), values, known in zip(partials, columns[::2], columns[1::2])}


def gap_session_stream(df: DataFrame, keys: Sequence[str], ts: str, reach_us: Column, partials: Partials) -> DataFrame:
    """Sessions in event time, emitted once the watermark has passed their end.

    A row keeps its session open until ``reach_us`` (microseconds); a row at or before that joins. Open
    sessions are kept as intervals, and a row that arrives out of order may join two of them.
    """
    keys, kinds = list(keys), ["min", "max", *_kinds(partials)]

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _rows(frames)
        columns = [np.array(c, dtype="int64") for c in state.get] if state.exists else [np.zeros(0, "int64")] * len(kinds)
        if len(rows):
            new = [rows["_t"].to_numpy("int64"), rows["_reach"].to_numpy("int64"), *_own_partials(rows, partials)]
            columns = [np.concatenate(pair) for pair in zip(columns, new)]
        by_start = np.argsort(columns[0], kind="stable")
        columns = [c[by_start] for c in columns]
        reached = np.maximum.accumulate(columns[1])
        firsts = np.flatnonzero(np.concatenate([[True], columns[0][1:] > reached[:-1]]))
        columns = [_REDUCE[kind].reduceat(c, firsts) for kind, c in zip(kinds, columns)]
        closed = columns[1] < state.getCurrentWatermarkMs() * 1000
        if closed.all():
            state.remove()
        else:
            state.update(tuple(c[~closed].tolist() for c in columns))
            _wait_until(state, int(columns[1][~closed].min()))
        if closed.any():
            done = [c[closed] for c in columns]
            yield pd.DataFrame({**{k: [key[i]] * len(done[0]) for i, k in enumerate(keys)},
                                "_start": done[0], "_end": done[1], **_shown(done[2:], partials)})

    timed = (_with_partials(df.withColumn("_reach", reach_us), [*keys, ts, "_reach"], partials)
             .withColumn("_t", F.unix_micros(F.col(ts).cast("timestamp"))).filter("_t IS NOT NULL AND _reach IS NOT NULL"))
    names = [StructField(name, _L) for name, _, _ in partials]
    state_type = StructType([StructField(f"c{i}", ArrayType(_L)) for i in range(len(kinds))])
    # Without keys all rows are of one group; its column must not be a constant.
    sessions = timed.withColumn("_all", F.col("_t").isNull()).groupBy(*(keys or ["_all"])).applyInPandasWithState(
        fold, StructType([*_keyed(df, keys), StructField("_start", _L), StructField("_end", _L), *names]),
        state_type, "append", GroupStateTimeout.EventTimeTimeout)
    return sessions.select(*keys, F.timestamp_micros("_start").alias("window_start"),
                           F.timestamp_micros("_end").alias("window_end"), *[n.name for n in names])


def clock_session_stream(df: DataFrame, keys: Sequence[str], gap_ms: int, partials: Partials) -> DataFrame:
    """Sessions of the machine clock, closed by a timer ``gap_ms`` after a key's last micro-batch with rows.

    No further row is needed to close one. Use append mode and a processing-time trigger.
    """
    keys, kinds = list(keys), _kinds(partials)

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now, timed_out = state.getCurrentProcessingTimeMs(), state.hasTimedOut
        started, last, held = state.get if state.exists else (now, now, None)
        if held and (timed_out or now > last + gap_ms):
            yield pd.DataFrame({**{k: [key[i]] for i, k in enumerate(keys)}, "_start": [started], "_end": [last + gap_ms],
                                **_shown([np.array([v]) for v in held], partials)})
            started, held = now, None
        if timed_out:
            state.remove()
            return
        new = _own_partials(_rows(frames), partials)
        merged = [int(_REDUCE[kind].reduce(c if held is None else np.append(c, held[i])))
                  for i, (kind, c) in enumerate(zip(kinds, new))]
        state.update((started, now, merged))
        state.setTimeoutDuration(gap_ms)

    names = [StructField(name, _L) for name, _, _ in partials]
    sessions = _with_partials(df, keys, partials).groupBy(*keys).applyInPandasWithState(
        fold, StructType([*_keyed(df, keys), StructField("_start", _L), StructField("_end", _L), *names]),
        StructType([StructField("started", _L), StructField("last", _L), StructField("held", ArrayType(_L))]),
        "append", GroupStateTimeout.ProcessingTimeTimeout)
    return sessions.select(*keys, F.timestamp_millis("_start").alias("window_start"),
                           F.timestamp_millis("_end").alias("window_end"), *[n.name for n in names])


# --- pairwise reduction ---------------------------------------------------------------

def combine_stream(df: DataFrame, keys: Sequence[str], order: str, fields: Mapping[str, Column],
                   combine: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """Per row: the key's records so far combined in ``order``, as :func:`rillet.operators.pairwise.running_combine` does."""
    keys, names = list(keys), list(fields)
    rows = df.select(*keys, order, *[c.alias(n) for n, c in fields.items()])
    flagged = exact_columns(rows, keys, [order, *names])
    whole = {n for n in names if f"_{n}_known" in flagged.columns}

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = _rows(frames).sort_values(order, kind="stable", ignore_index=True)
        columns = []
        for name in names:
            known = integers(new, name)[1] if name in whole else new[name].notna().to_numpy()
            columns.append([v if k else None for v, k in zip(new[name].tolist(), known)])
        so_far, out = tuple(state.get) if state.exists else None, []
        for record in zip(*columns):
            so_far = record if so_far is None else combine(so_far, record)
            out.append(so_far)
        state.update(so_far)
        yield pd.DataFrame({**{k: [key[i]] * len(new) for i, k in enumerate(keys)}, order: new[order],
                            **{n: pd.Series(c, dtype=object) for n, c in zip(names, zip(*out))}})

    record = [rows.schema[n] for n in names]
    return flagged.groupBy(*keys).applyInPandasWithState(
        fold, StructType([*_keyed(rows, [*keys, order]), *record]), StructType(record), "append", GroupStateTimeout.NoTimeout)


# --- evictors --------------------------------------------------------------------------

def window_keep_stream(df: DataFrame, ts: str, size_us: int, value: str, order: str, keep: str, limit: int,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Sum and count of the rows that a window keeps, emitted once the watermark has passed the window.

    ``keep`` is ``last`` (the ``limit`` rows last in ``order``), ``recent`` (rows at most ``limit`` microseconds older than the
    newest) or ``near`` (values less than ``limit`` from that of the last row). An open window holds only what
    it may still keep; for ``near`` that is one entry per distinct value.
    """
    keys = [*keys, "window_start"]

    def trim(orders: np.ndarray, times: np.ndarray, values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        by_order = np.argsort(orders, kind="stable")
        orders, times, values, counts = (c[by_order] for c in (orders, times, values, counts))
        if keep == "last":
            return [c[-limit:] for c in (orders, times, values, counts)]
        if keep == "recent":
            return [c[times >= times.max() - limit] for c in (orders, times, values, counts)]
        distinct, place = np.unique(values, return_inverse=True)
        latest = np.full(len(distinct), _LONGS.min)
        np.maximum.at(latest, place, orders)
        return [latest, np.zeros(len(distinct), "int64"), distinct, np.bincount(place, counts).astype("int64")]

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _rows(frames)
        held = [np.array(c, dtype="int64") for c in state.get] if state.exists else [np.zeros(0, "int64")] * 4
        if len(rows):
            new = [rows[order], rows["_t"], rows[value], np.ones(len(rows))]
            held = trim(*[np.concatenate([h, np.asarray(n, dtype="int64")]) for h, n in zip(held, new)])
        end = int(key[-1].value) // 1000 + size_us if hasattr(key[-1], "value") else int(key[-1].timestamp() * 1_000_000) + size_us
        if state.getCurrentWatermarkMs() * 1000 < end:
            state.update(tuple(c.tolist() for c in held))
            _wait_until(state, end - 1000)
            return
        state.remove()
        orders, _, values, counts = held
        if keep == "near":
            near = np.abs(values - values[orders.argmax()]) < limit
            values, counts = values[near], counts[near]
        yield pd.DataFrame({**{k: [key[i]] for i, k in enumerate(keys)}, "sum_value": [int((values * counts).sum())],
                            "kept_count": [int(counts.sum())]})

    t = F.unix_micros(F.col(ts).cast("timestamp"))
    rows = (df.filter(F.col(value).isNotNull() & F.col(ts).isNotNull())
            .select(*keys[:-1], ts, order, value, t.alias("_t"), F.timestamp_micros(t - F.pmod(t, F.lit(size_us))).alias("window_start")))
    four = StructType([StructField(c, ArrayType(_L)) for c in ("orders", "times", "vals", "counts")])
    return rows.groupBy(*keys).applyInPandasWithState(
        fold, StructType([*_keyed(rows, keys), StructField("sum_value", _L), StructField("kept_count", _L)]),
        four, "append", GroupStateTimeout.EventTimeTimeout)
