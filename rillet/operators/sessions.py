"""Gap sessions without a global sort.

A row joins the current session of its key when its time is at or before the
session's reach (the largest ``time + gap`` of earlier rows); otherwise it
starts a new session. Cut time into buckets as wide as the smallest gap: every
row after the first of a bucket lies within one gap of an earlier row and
joins, so only a bucket's first row can start a session. The job therefore
works on one pre-aggregated summary row per ``(key, bucket)``:

1. ``groupBy(key, bucket)``: first and last time, largest reach, partial aggregates;
2. a start flag where the bucket's first time is beyond the reach of all earlier
   buckets (a skew-safe exclusive running max over the buckets);
3. the session of a bucket is the latest start at or before it (a running max);
4. ``groupBy(key, session)`` combines the partial aggregates.

The summary has at most one row per key and gap-wide slice of time, however
many rows arrive in that slice, and every step is a combinable aggregate. Keys
with few buckets take steps 2 to 4 in one task each, after a single shuffle;
only keys with very many buckets need scans cut into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .joins import maybe_broadcast
from .scan import Agg, deal_rows, running, scan_layout, split_heavy_keys

_KIND = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Partial:
    """A combinable session aggregate: ``kind`` (sum/min/max) of ``expr``."""

    name: str
    kind: str
    expr: Column


def gap_sessions(df: DataFrame, keys: Sequence[str], time: Column, reach: Column,
                 min_gap: int, partials: Sequence[Partial], **scan_opts) -> DataFrame:
    """Sessions per key over integer ``time`` with per-row ``reach >= time + min_gap``.

    Returns ``keys``, ``session_start`` (first time), ``session_last`` (last
    time), ``session_reach`` (largest reach) and one column per partial.
    """
    if min_gap < 1:
        raise ValueError("the smallest gap must be at least one time unit")
    keys = list(keys)
    rows = df.select(*keys, time.alias("_t"), reach.alias("_reach"),
                     *[p.expr.alias(p.name) for p in partials])
    buckets = (rows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(min_gap)))
               .groupBy(*keys, "_bucket")
               .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                    F.max("_reach").alias("_reach"),
                    *[_KIND[p.kind](p.name).alias(p.name) for p in partials]))
    # The bucket table is read several times: write it once.
    buckets = cut_lineage(buckets)
    if scan_opts:
        return _join_buckets(buckets, keys, partials, **scan_opts)
    usual, heavy, _ = split_heavy_keys(buckets, keys)
    sessions = _join_buckets(usual, keys, partials, levels=0)
    if heavy is None:
        return sessions
    return sessions.unionByName(_join_buckets(heavy, keys, partials, **scan_layout(heavy, "_bucket")))


def _join_buckets(buckets: DataFrame, keys: list[str], partials: Sequence[Partial], **scan_opts) -> DataFrame:
    """Sessions from the summary rows of keys and buckets."""
    reach_before = running(buckets, keys, ["_bucket"], [Agg("_reach_before", "max", F.col("_reach"))],
                           exclusive=True, **scan_opts)
    flagged = reach_before.withColumn(
        "_start", F.when(F.col("_reach_before").isNull() | (F.col("_first") > F.col("_reach_before")),
                         F.col("_first")))
    assigned = running(flagged, keys, ["_bucket"], [Agg("session_start", "max", F.col("_start"))],
                       **scan_opts)
    return (assigned.groupBy(*keys, "session_start")
            .agg(F.max("_last").alias("session_last"), F.max("_reach").alias("session_reach"),
                 *[_KIND[p.kind](p.name).alias(p.name) for p in partials]))


def gaps_between(df: DataFrame, keys: Sequence[str], time: Column, gap: int,
                 **scan_opts) -> DataFrame:
    """Silences: consecutive distinct times of a key more than ``gap`` apart.

    Returns ``keys``, ``gap_start`` (earlier time) and ``gap_end`` (later time).
    """
    keys = list(keys)
    buckets = (df.select(*keys, time.alias("_t"))
               .withColumn("_bucket", F.floor(F.col("_t") / F.lit(gap)))
               .groupBy(*keys, "_bucket").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    before = running(buckets, keys, ["_bucket"], [Agg("gap_start", "max", F.col("_last"))],
                     exclusive=True, **scan_opts)
    return (before.filter(F.col("_first") - F.col("gap_start") > gap)
            .select(*keys, "gap_start", F.col("_first").alias("gap_end")))


def idle_reset_sum(rows: DataFrame, keys: Sequence[str], order: str, t_us: Column, value: str, idle_us: int,
                   width: int | None = None) -> DataFrame:
    """``rows`` with ``segment_no`` and ``running_sum``, a total of ``value`` that restarts after idleness.

    In ``order`` within each key, a row opens a new segment when its time
    ``t_us`` (microseconds) is more than ``idle_us`` after the previous row's.
    ``running_sum`` adds ``value`` (nulls as 0) over the segment so far.

    A key's rows are scanned in one task. Keys with very many rows are cut into
    blocks of the order column; a given ``width`` (order units) cuts all keys.
    """
    keys = list(keys)
    timed = rows.select("*", t_us.alias("_t"), F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias("_v"))
    if width:
        return _blocked_segments(timed, keys, order, idle_us, width).select(*rows.columns, "segment_no", "running_sum")
    usual, heavy, heavy_rows = split_heavy_keys(timed, keys)
    totals = _segments(usual, keys, order, idle_us).select(
        *rows.columns, (F.col("_opened") + 1).alias("segment_no"), F.col("_sum").alias("running_sum"))
    if heavy is None:
        return totals
    width = scan_layout(rows, order)["width"]
    return totals.unionByName(_blocked_segments(heavy, keys, order, idle_us, width, heavy_rows)
                              .select(*rows.columns, "segment_no", "running_sum"))


def _segments(timed: DataFrame, group: list[str], order: str, idle_us: int) -> DataFrame:
    """Per ``group``: openings after its first row (``_opened``), total (``_total``) and total of the segment (``_sum``) so far."""
    by_group = Window.partitionBy(*group).orderBy(order)
    so_far = by_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (timed.withColumn("_opens", F.coalesce(F.col("_t") > F.lag("_t").over(by_group) + F.lit(idle_us), F.lit(False)))
              .withColumn("_total", F.sum("_v").over(so_far)))
    # Total of the group before its latest opening; what follows belongs to the segment at hand.
    closed = F.last(F.when(F.col("_opens"), F.col("_total") - F.col("_v")), ignorenulls=True).over(so_far)
    return (marked.withColumn("_opened", F.sum(F.col("_opens").cast("bigint")).over(so_far))
            .withColumn("_sum", F.col("_total") - F.coalesce(closed, F.lit(0))))


def _blocked_segments(timed: DataFrame, keys: list[str], order: str, idle_us: int, width: int,
                      rows: int | None = None) -> DataFrame:
    """``timed`` with ``segment_no`` and ``running_sum``, scanned in blocks of ``width`` order units.

    One summary row per key and block tells each block which segment is open at
    its start and what that segment holds so far.
    """
    idle = F.lit(idle_us)
    timed = timed.withColumn("_block", F.floor(F.col(order) / F.lit(width)))
    inside = _segments(deal_rows(timed, rows, [*keys, "_block"]) if rows else timed, [*keys, "_block"], order, idle_us)

    blocks = inside.groupBy(*keys, "_block").agg(
        F.min_by("_t", order).alias("_first_t"), F.max_by("_t", order).alias("_last_t"),
        F.max("_opened").alias("_openings"), F.max_by("_total", order).alias("_block_total"),
        F.max_by("_sum", order).alias("_open_sum"))
    by_key = Window.partitionBy(*keys).orderBy("_block")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    last_t = F.lag("_last_t").over(by_key)
    placed = (blocks.withColumn("_new", last_t.isNull() | (F.col("_first_t") > last_t + idle))
              .withColumn("_total_before", F.coalesce(F.sum("_block_total").over(before), F.lit(0))))
    opening = (F.when(F.col("_openings") > 0, F.col("_total_before") + F.col("_block_total") - F.col("_open_sum"))
               .when(F.col("_new"), F.col("_total_before")))
    placed = placed.withColumn("_opening", opening)
    starts = placed.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_block").alias("_at"),
        (F.coalesce(F.sum(F.col("_openings") + F.col("_new").cast("bigint")).over(before), F.lit(0))
         + F.col("_new").cast("bigint")).alias("_segment"),
        F.when(F.col("_new"), 0).otherwise(
            F.col("_total_before") - F.last("_opening", ignorenulls=True).over(before)).alias("_held"))

    same_block = F.col("_block") == F.col("_at")
    for i, k in enumerate(keys):
        same_block &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return inside.join(maybe_broadcast(cut_lineage(starts)), same_block).select(
        *timed.columns, (F.col("_segment") + F.col("_opened")).alias("segment_no"),
        (F.col("_sum") + F.when(F.col("_opened") == 0, F.col("_held")).otherwise(0)).alias("running_sum"))
