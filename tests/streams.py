"""Replay a DataFrame as a stream of Parquet files landing one after another."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def land_in_order(df, order: str, folder: str, splits: list[int]) -> None:
    """Write ``df`` sorted by ``order`` as files cut before the given row positions.

    Files get increasing modification times, so a file stream source with
    ``maxFilesPerTrigger=1`` reads them as consecutive micro-batches in order.
    """
    table = df.orderBy(order).toArrow()
    cuts = [0, *splits, table.num_rows]
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
