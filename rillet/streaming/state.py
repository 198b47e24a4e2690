"""Keyed stateful folds for streams, on ``applyInPandasWithState``.

A micro-batch hands each key's new rows to one Python call as Arrow-backed
pandas frames; the call sorts them by the order column, folds them onto the
key's state with vectorised cumulative operations and emits one row per input
row (running statistics) or one row per completed batch (count batches).
Within a key, rows must arrive in ascending order across micro-batches, which
holds for sequence numbers assigned at the source.

State is small and bounded: a handful of numbers per key for running
statistics, and fewer than ``n`` pending rows per key for count batches. It is
checkpointed with the query, so a restarted query resumes mid-batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegralType, LongType, StructField, StructType

_L = LongType()
_LONGS = np.iinfo(np.int64)


# --- exact integers in pandas -----------------------------------------------------

def _known(column: str) -> str:
    return f"_{column}_known"


def exact_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``keys`` and ``columns``, with integers sent as zero-filled values and a flag.

    pandas reads an integer column that holds nulls as doubles, which round
    beyond 2 ** 53; without nulls the integers stay integers.
    """
    columns = [c for c in dict.fromkeys(columns) if c not in keys]
    whole = [c for c in columns if isinstance(df.schema[c].dataType, IntegralType)]
    return df.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in whole else F.col(c) for c in columns],
                     *[F.col(c).isNotNull().alias(_known(c)) for c in whole])


def integers(rows: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of an integer column (0 where null) and which of them are known."""
    return rows[column].to_numpy(dtype="int64"), rows[_known(column)].to_numpy(dtype="bool")


def nullable(values: np.ndarray, known: np.ndarray) -> pd.arrays.IntegerArray:
    return pd.arrays.IntegerArray(np.array(values, dtype="int64"), ~np.asarray(known, dtype="bool"))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Cumulative sums along the last axis; a sum past 64 bits is an error, as in batch jobs."""
    sums = np.cumsum(values, axis=-1)
    before, added, after = sums[..., :-1], values[..., 1:], sums[..., 1:]
    if (((before ^ after) & (added ^ after)) < 0).any():
        raise OverflowError("a running sum exceeds 64 bits")
    return sums


# --- running statistics ---------------------------------------------------------

def _statistics(order: str, payload: Sequence[str]) -> list[str]:
    """Names of the statistics, which are both a row's output and a key's state."""
    return ["running_count", "value_count", "running_sum", "running_min", "running_max",
            *[f"first_{p}" for p in payload],
            *[f"{side}_by_{c}" for side in ("min", "max") for c in (order, "value", *payload)]]


def running_stats_fold(keys: Sequence[str], order: str, value: str | None, payload: Sequence[str],
                       carry: Sequence[str] = (), total: bool = True):
    """The per-key fold for :func:`running_stats_stream`."""
    names = _statistics(order, payload)

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        n = len(rows)
        held = dict(zip(names, state.get)) if state.exists else {}
        values, known = integers(rows, value) if value else (np.zeros(n, "int64"), np.zeros(n, "bool"))

        def constant(x: int | None) -> pd.arrays.IntegerArray:
            return nullable(np.full(n, x or 0), np.full(n, x is not None))

        out = {k: [key[i]] * n for i, k in enumerate(keys)}
        out[order] = rows[order]
        for c in carry:
            out[c] = nullable(*integers(rows, c)) if _known(c) in rows else rows[c]
        out["running_count"] = held.get("running_count", 0) + np.arange(1, n + 1)
        out["value_count"] = held.get("value_count", 0) + known.cumsum()
        any_value = out["value_count"] > 0
        summed = values if total else np.zeros(n, "int64")
        sums = running_sums(np.concatenate([[held.get("running_sum") or 0], summed]))[1:]
        out["running_sum"] = nullable(sums, any_value & total)
        for p in payload:
            first, present = integers(rows, p)
            out[f"first_{p}"] = constant(held[f"first_{p}"] if held else int(first[0]) if present[0] else None)
        for side, extreme, worst in (("min", np.minimum, _LONGS.max), ("max", np.maximum, _LONGS.min)):
            best = held.get(f"running_{side}")
            reached = extreme.accumulate(
                np.concatenate([[worst if best is None else best], np.where(known, values, worst)]))
            out[f"running_{side}"] = nullable(reached[1:], any_value)
            # Only a strictly better value takes over, so ties keep the earlier row.
            had_value = np.concatenate([[best is not None], any_value[:-1]])
            better = known & (~had_value | (reached[1:] != reached[:-1]))
            taken = np.maximum.accumulate(np.where(better, np.arange(n), -1))
            for name in (order, "value", *payload):
                picked, present = (values, known) if name == "value" else integers(rows, name)
                kept = held.get(f"{side}_by_{name}")
                out[f"{side}_by_{name}"] = nullable(np.where(taken >= 0, picked[taken], kept or 0),
                                                     np.where(taken >= 0, present[taken], kept is not None))
        state.update(tuple(None if pd.isna(out[name][-1]) else int(out[name][-1]) for name in names))
        yield pd.DataFrame(out)

    return fold


def running_stats_stream(df: DataFrame, keys: Sequence[str], order: str, value: str | None = None,
                         payload: Sequence[str] = (), carry: Sequence[str] = (), total: bool = True) -> DataFrame:
    """Per key and per input row: running count, sum, min, max, first-row payload, min-by and max-by.

    ``df`` must be a streaming DataFrame; the result is written in append mode.
    ``value``, ``order`` and ``payload`` columns must be integral; ``carry``
    columns of any type are passed through unchanged on each row. A null key is
    a group of its own. ``running_count`` counts rows and ``value_count`` those
    with a value; the other statistics ignore null values and are null until a
    key has its first value. Without ``value`` rows are only counted. A sum past
    64 bits is an error; ``total=False`` leaves ``running_sum`` null instead.
    """
    stats = [StructField(name, _L) for name in _statistics(order, payload)]
    output = [df.schema[k] for k in keys] + [StructField(order, _L)] + [df.schema[c] for c in carry] + stats
    return (exact_columns(df, keys, [order, *([value] if value else []), *payload, *carry]).groupBy(*keys)
            .applyInPandasWithState(running_stats_fold(keys, order, value, payload, carry, total), StructType(output),
                                    StructType(stats), "append", GroupStateTimeout.NoTimeout))


# --- count batches ----------------------------------------------------------------

_BATCH_FIELDS = [StructField("batch_no", _L), StructField("sum_value", _L), StructField("min_value", _L),
                 StructField("max_value", _L), StructField("value_count", _L), StructField("first_order", _L),
                 StructField("last_order", _L), StructField("readings", ArrayType(_L))]
_PENDING = StructType([StructField("batch_no", _L), StructField("orders", ArrayType(_L)),
                       StructField("values", ArrayType(_L))])


def count_batch_fold(keys: Sequence[str], order: str, value: str, n: int):
    """The per-key fold for :func:`count_batch_stream`: pending rows plus new rows, cut every ``n``."""

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        done, held_orders, held_values = state.get if state.exists else (0, [], [])
        values, known = integers(rows, value)
        orders = np.concatenate([np.array(held_orders, dtype="int64"), rows[order].to_numpy(dtype="int64")])
        values = np.concatenate([np.array([v or 0 for v in held_values], dtype="int64"), values])
        known = np.concatenate([np.array([v is not None for v in held_values], dtype="bool"), known])
        readings = np.where(known, values.astype(object), None)
        complete = len(orders) // n
        cut = complete * n
        state.update((done + complete, orders[cut:].tolist(), readings[cut:].tolist()))
        if not complete:
            return
        # One row of these arrays is one batch.
        orders, values, known = (a[:cut].reshape(complete, n) for a in (orders, values, known))
        any_value = known.any(axis=1)
        yield pd.DataFrame({
            **{k: [key[i]] * complete for i, k in enumerate(keys)},
            "batch_no": done + np.arange(1, complete + 1),
            "sum_value": nullable(running_sums(values)[:, -1], any_value),
            "min_value": nullable(np.where(known, values, _LONGS.max).min(axis=1), any_value),
            "max_value": nullable(np.where(known, values, _LONGS.min).max(axis=1), any_value),
            "value_count": known.sum(axis=1),
            "first_order": orders[:, 0],
            "last_order": orders[:, -1],
            "readings": readings[:cut].reshape(complete, n).tolist(),
        })

    return fold


def count_batch_stream(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int) -> DataFrame:
    """Per key, one row per completed batch of ``n`` rows in ``order``; pending rows stay in state.

    ``order`` and ``value`` must be integral; keys may have any type. Null values
    take a place in their batch and are ignored by its sum, minimum and maximum.
    """
    return (exact_columns(df, keys, [order, value]).groupBy(*keys)
            .applyInPandasWithState(count_batch_fold(keys, order, value, n),
                                    StructType([df.schema[k] for k in keys] + _BATCH_FIELDS),
                                    _PENDING, "append", GroupStateTimeout.NoTimeout))
