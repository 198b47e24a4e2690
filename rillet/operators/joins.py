"""Equi-joins and exclusion lists.

Broadcasting is used only behind a size check: a side is broadcast when it
has at most ``max_broadcast_rows`` rows and its values take at most
``max_broadcast_bytes`` as text, both checked in one bounded pass over at most
``max_broadcast_rows + 1`` rows; larger sides fall back to a shuffled join that
adaptive execution may still convert once real sizes are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def fits(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of values as text.

    Reads at most ``max_rows + 1`` rows; the text length of every column is a
    bound on the size of the broadcast table, whatever the column types.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count and size are proven small, else ``df`` unchanged."""
    return F.broadcast(df) if max_rows > 0 and fits(df, max_rows) else df


def equi_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join by column names; for outer joins the key comes from whichever side is present."""
    how = {"right": "right_outer", "left": "left_outer", "full": "full_outer"}.get(how, how)
    return left.join(right, list(on), how)


def join_one_to_many(one: DataFrame, many: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Equi-join of a side with few rows per key (``one``) and a side that may hold a hot key.

    Adaptive execution splits a skewed partition only on a side that is not
    kept whole when unmatched (both sides of an inner join, the preserved side
    of a one-sided outer join, neither side of a full outer join). Outer joins
    that keep the unmatched rows of ``one`` are therefore planned as an inner
    join, or a join preserving ``many``, plus the rows of ``one`` whose key is
    absent from ``many``'s distinct keys; every shuffle of ``many`` can then be
    split. ``how`` is ``inner``, ``left`` (keep every ``one`` row), ``right``
    (keep every ``many`` row) or ``full``; the result has the columns of a join
    by names with ``one`` on the left.
    """
    on = list(on)
    columns = [*on, *[c for c in one.columns if c not in on], *[c for c in many.columns if c not in on]]
    if how == "inner":
        return one.join(many, on, "inner").select(*columns)
    if how == "right":
        return many.join(one, on, "left").select(*columns)
    if how not in ("left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    matched = one.join(many, on, "inner") if how == "left" else many.join(one, on, "left")
    unmatched = one.join(many.select(*on).distinct(), on, "left_anti")
    return matched.select(*columns).unionByName(unmatched, allowMissingColumns=True).select(*columns)


def exclude(df: DataFrame, blocked: DataFrame, on: Sequence[str], *,
            max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``on`` values are not listed in ``blocked``."""
    listed = blocked.select(*on).distinct()
    return df.join(maybe_broadcast(listed, max_broadcast_rows), list(on), "left_anti")


def exclude_as_of(df: DataFrame, listings: DataFrame, on: str, row_time: str, listed_time: str, *,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Drop rows whose ``on`` value was listed at or before the row's time.

    A listing never expires, so only each id's earliest listing matters; it is
    aggregated first, which also bounds the size of the broadcast side.
    """
    first = listings.groupBy(on).agg(F.min(listed_time).alias("_listed_from"))
    first = maybe_broadcast(first, max_broadcast_rows)
    cond = (df[on] == first[on]) & (first["_listed_from"] <= df[row_time])
    return df.join(first, cond, "left_anti")
