"""Running reduce with any associative function of two records.

The same three steps as in :mod:`rillet.operators.scan`, for functions that
SQL aggregates cannot state: every block of a key's rows is reduced to one record,
the records before each block are reduced to the one it starts from, and each block then
runs through its own rows. A hot key is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .scan import scan_layout

# Takes two records as tuples of the reduced fields, the earlier first, and returns one.
Combine = Callable[[tuple, tuple], tuple]


def _records(table: pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in table["_record"].to_pylist()]


def _record_column(records: list[tuple], like: pa.DataType) -> pa.Array:
    names = [like.field(i).name for i in range(like.num_fields)]
    return pa.array([dict(zip(names, record)) for record in records], like)


def running_combine(df: DataFrame, keys: Sequence[str], order: str, fields: Mapping[str, Column], combine: Combine,
                    width: int | None = None) -> DataFrame:
    """``df`` with ``fields``, each row's holding the key's records up to it combined in ``order``.

    ``fields`` names the parts of a row's own record. A key's first row keeps its own
    record; ``combine`` must be associative and is also given null values. ``order`` must be
    numeric and unique within a key; a block is ``width`` of its units, measured when not given.
    """
    keys, names = list(keys), list(fields)
    width = width or scan_layout(df, order)["width"]
    rows = df.select("*", F.struct(*[c.alias(n) for n, c in fields.items()]).alias("_record"),
                     F.floor(F.col(order) / F.lit(width)).alias("_block"))
    reduced = StructType([*[df.schema[k] for k in keys], rows.schema["_block"], rows.schema["_record"]])

    def block_record(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        record = reduce(combine, _records(table))
        return table.select([*keys, "_block"]).slice(0, 1).append_column(
            "_record", _record_column([record], table.schema.field("_record").type))

    def before_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("_block")
        carried = list(accumulate(_records(table), combine))[:-1]
        return table.select([*keys, "_block"]).slice(1).append_column(
            "_record", _record_column(carried, table.schema.field("_record").type))

    def within_block(table: pa.Table, carry: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        start = _records(carry)
        records = list(accumulate(start + _records(table), combine))[len(start):]
        column = _record_column(records, table.schema.field("_record").type)
        out = table.drop_columns(["_record", "_block"])
        for name, values in zip(names, column.flatten()):
            out = out.append_column(name, values)
        return out

    summaries = rows.select(*keys, order, "_block", "_record").groupBy(*keys, "_block").applyInArrow(block_record, reduced)
    # Without keys all blocks' records, one each, are one group.
    carries = summaries.groupBy(*keys).applyInArrow(before_blocks, reduced)
    schema = StructType([*df.schema.fields, *rows.schema["_record"].dataType.fields])
    return (rows.groupBy(*keys, "_block").cogroup(carries.groupBy(*keys, "_block"))
            .applyInArrow(within_block, schema))


def fold_groups(df: DataFrame, keys: Sequence[str], order: str, value: str, zero: object,
                step: Callable[[object, object], object], result: str) -> DataFrame:
    """One row per group of ``keys`` with ``result``: ``zero`` taken through ``step(so_far, value)`` in ``order``.

    ``result`` is a column definition such as ``"trail STRING"``, whose type may differ from the value's.
    A step that is not associative cannot be spread, so one group is one task; rows reach it as Arrow
    batches and only ``order`` and ``value`` are sent.
    """
    keys = list(keys)
    name = result.split()[0]
    parsed = StructType.fromDDL(result)

    def fold(table: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_type

        so_far = zero
        for item in table.sort_by(order)[value].to_pylist():
            so_far = step(so_far, item)
        return table.select(keys).slice(0, 1).append_column(name, pa.array([so_far], to_arrow_type(parsed[name].dataType)))

    return (df.select(*dict.fromkeys([*keys, order, value])).groupBy(*keys)
            .applyInArrow(fold, StructType([*[df.schema[k] for k in keys], parsed[name]])))
