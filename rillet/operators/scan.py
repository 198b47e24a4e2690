"""Ordered scans per key that stay parallel when one key holds most rows.

A running aggregate ("sum so far", "maximum before this row", "row number")
is a window over ``partitionBy(keys).orderBy(order)``. Spark evaluates such a
window in one task per key, so a key holding a third of the rows puts a third
of the table in one task. :func:`running` splits each key's rows into blocks of
the order column and computes the scan in three steps:

1. one summary row per ``(key, block)`` with the block's partial aggregate
   (a map-side combined ``groupBy``; hot keys cost nothing extra here);
2. the exclusive prefix of those summaries over the blocks of a key: a plain
   window over one row per block, or, with ``levels > 1``, the same blocked
   scan again on that ``width`` times smaller table;
3. the prefix of each block is added to the block as a leading carry row, and
   a window partitioned by ``(key, block)`` finishes the scan. The carry rows
   ride in the window's own shuffle, so no join is needed.

Each task therefore sees at most one block of one key. Aggregates must be
``sum``, ``min`` or ``max`` of a column expression; counts are sums of ones,
"first" and "last" are min or max over ``struct(order, value)``, and
"min-by"/"max-by" are min or max over ``struct(value, order, payload...)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a block should hold. A task then sorts at most this many rows of one
# key, and one summary level keeps the final per-key window under this many
# blocks for keys of up to TARGET_BLOCK_ROWS ** 2 (about 7e10) rows.
TARGET_BLOCK_ROWS = 1 << 18
# Blocks per block at every summary level.
DEFAULT_FANOUT = 1 << 10
# Summary levels solved as blocked scans before a plain window takes over.
DEFAULT_LEVELS = 1
# Rows that a task should sort when whole keys are dealt over tasks.
TASK_ROWS = 1 << 19

_AGG_FUNCS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Agg:
    """A running aggregate: output ``name``, ``kind`` (sum/min/max) of ``expr``."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in _AGG_FUNCS:
            raise ValueError(f"unsupported running aggregate kind {self.kind!r}")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[Agg], *,
            exclusive: bool = False, width: int | None = None,
            fanout: int = DEFAULT_FANOUT, levels: int = DEFAULT_LEVELS,
            _depth: int = 0) -> DataFrame:
    """Add one running-aggregate column per ``Agg`` to every row of ``df``.

    ``order`` lists the sort columns within a key; together with ``keys`` they
    must identify a row. Its last column must be numeric: blocks are
    ``floor(last / width)`` within equal values of the earlier order columns;
    without a ``width``, :func:`scan_layout` measures one on ``df``.
    ``exclusive`` aggregates the rows strictly before each row (null for the
    first row of a key) instead of up to and including it. ``levels=0`` is a
    plain window; it solves the last summary level and serves as a baseline.
    """
    keys, order, aggs = list(keys), list(order), list(aggs)
    if not order:
        raise ValueError("running needs at least one order column")
    tag = f"_scan{_depth}"
    ins = [f"{tag}_v{i}" for i in range(len(aggs))]
    frame_end = -1 if exclusive else Window.currentRow
    columns = df.columns
    base = df.select("*", *[a.expr.alias(c) for a, c in zip(aggs, ins)])

    if levels <= 0:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
        return base.select(*columns, *[_AGG_FUNCS[a.kind](F.col(c)).over(w).alias(a.name)
                                       for a, c in zip(aggs, ins)])

    head, last = order[:-1], order[-1]
    width = width or scan_layout(df, last)["width"]
    blk, carry = f"{tag}_blk", f"{tag}_carry"
    blocked = base.withColumn(blk, F.floor(F.col(last) / F.lit(width)))

    summary = blocked.groupBy(*keys, *head, blk).agg(
        *[_AGG_FUNCS[a.kind](F.col(c)).alias(c) for a, c in zip(aggs, ins)])
    prefixed = running(
        summary, keys, [*head, blk],
        [Agg(f"{c}_pre", a.kind, F.col(c)) for a, c in zip(aggs, ins)],
        exclusive=True, width=fanout, fanout=fanout, levels=levels - 1, _depth=_depth + 1)
    carries = prefixed.select(*keys, *head, blk, F.lit(0).alias(carry),
                              *[F.col(f"{c}_pre").alias(c) for c in ins])

    rows = blocked.withColumn(carry, F.lit(1)).unionByName(carries, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, *head, blk)
         .orderBy(F.col(carry), *[F.col(o) for o in order])
         .rowsBetween(Window.unboundedPreceding, frame_end))
    out = rows.select(*columns, F.col(carry),
                      *[_AGG_FUNCS[a.kind](F.col(c)).over(w).alias(a.name) for a, c in zip(aggs, ins)])
    return out.filter(F.col(carry) == 1).drop(carry)


def scan_layout(df: DataFrame, column: str, target_rows: int | None = None) -> dict[str, int]:
    """``width`` for :func:`running` so that a block holds about ``target_rows`` rows.

    Measured with one aggregate over ``column`` (three numbers reach the driver).
    Pass the raw table rather than a derived DataFrame so the measurement is a
    pruned scan of one column. Blocks are even spans of the order column, sized
    by the span of the middle 98% of the rows, so stray values far outside get
    blocks of their own and do not widen the others. For an order of very uneven
    density inside that span, pass a dense row number as the order or a smaller
    ``width``. Any width gives the same results; it only sets how work is spread.
    """
    target = target_rows or TARGET_BLOCK_ROWS
    n, span = df.select(F.count(column), F.percentile_approx(column, [0.01, 0.99], 1000)).first()
    if not n:
        return {"width": target}
    return {"width": max(1, (int(span[1]) - int(span[0]) + 1) * target // int(n))}


def deal_rows(df: DataFrame, rows: int, columns: Sequence[str]) -> DataFrame:
    """``df`` hashed by ``columns`` over as many tasks as its number of ``rows`` asks for, so that none outgrows memory."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *columns)


def split_heavy_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None, int]:
    """Rows of usual keys, rows of heavy keys (``None`` without any) and the number of the latter.

    A key is heavy when it has more rows than a block should hold. Only such keys
    need a blocked scan; the others are dealt over tasks by key, ready for a plain
    window. ``df`` is read several times, so it should be a table or a written copy.
    """
    named = {k: f"_heavy{i}" for i, k in enumerate(keys)}
    size = F.col("_heavy_rows")
    counts = df.groupBy(*[F.col(k).alias(name) for k, name in named.items()]).agg(F.count(F.lit(1)).alias("_heavy_rows"))
    above = size > TARGET_BLOCK_ROWS
    usual_rows, heavy_rows = counts.agg(*[F.coalesce(F.sum(F.when(which, size)), F.lit(0)) for which in (~above, above)]).first()
    usual, heavy = df, None
    if heavy_rows:
        same = F.lit(True)
        for k, name in named.items():
            same &= F.col(k).eqNullSafe(F.col(name))
        listed = F.broadcast(counts.filter(above))  # at most one key per TARGET_BLOCK_ROWS rows
        usual, heavy = df.join(listed, same, "left_anti"), df.join(listed, same, "left_semi")
    return deal_rows(usual, usual_rows, keys) if keys else usual, heavy, heavy_rows


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "n",
               **kwargs) -> DataFrame:
    """Gapless 1-based position of each row within its key, in ``order``."""
    return running(df, keys, order, [Agg(name, "sum", F.lit(1).cast("bigint"))], **kwargs)

