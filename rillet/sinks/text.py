"""Batch and streaming text sinks.

Text sinks write folders of part files: a tuple per line such as
``(band,average)``, or fields joined by ``" <==> "`` with nulls shown as
``NULL``. Routed output is written with ``partitionBy`` so every route gets its
own folder in a single pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.render import delimited_text, tuple_text


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_tuples(df: DataFrame, cols: Sequence[str], path: str, mode: str = "overwrite") -> None:
    """Write rows as ``(a,b,c)`` lines."""
    write_lines(df, tuple_text(*cols), path, mode)


def write_delimited(df: DataFrame, cols: Sequence[str], path: str, sep: str = " <==> ",
                    null_text: str = "NULL", mode: str = "overwrite") -> None:
    """Write rows as ``a <==> b <==> c`` lines with no header; nulls become ``null_text``."""
    write_lines(df, delimited_text(*cols, sep=sep, null_text=null_text), path, mode)


def write_routes(df: DataFrame, route_col: str, line: Column, path: str, mode: str = "overwrite") -> None:
    """Write each route's lines under ``path/<route_col>=<route>/`` in one pass."""
    df.select(F.col(route_col), line.alias("value")).write.mode(mode).partitionBy(route_col).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write a typed table (Parquet by default)."""
    df.write.mode(mode).format(fmt).save(path)


def stream_lines_to(df: DataFrame, line: Column, path: str, checkpoint: str, *,
                    trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append one text line per output row of a stream to a folder.

    The file sink commits each micro-batch once through its log, so a restarted
    query never repeats committed output.
    """
    writer = (df.select(line.alias("value")).writeStream.format("text")
              .option("path", path).option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_table_to(df: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None,
                    output_mode: str = "append", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append the rows of a stream to a Parquet table."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def print_rows(df: DataFrame) -> None:
    """Print every row's values, separated by tabs, from the tasks that hold them."""
    def show(rows) -> None:
        for row in rows:
            print(*row, sep="\t", flush=True)

    df.foreachPartition(show)
