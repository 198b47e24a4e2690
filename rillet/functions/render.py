"""Text renderings used by the file sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tuple_text(*cols: Column | str, null_text: str = "null") -> Column:
    """Render columns as one ``(a,b,c)`` line; a single column prints bare."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
             for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def list_text(values: Column, total: Column) -> Column:
    """A comma before each value, then the total: ``,1,2,3 6``-style batch lines."""
    rendered = F.transform(values, lambda v: F.coalesce(v.cast("string"), F.lit("null")))
    return F.concat(F.lit(","), F.array_join(rendered, ","), F.lit(" "), F.coalesce(total.cast("string"), F.lit("null")))


def delimited_text(*cols: Column | str, sep: str = " <==> ", null_text: str = "NULL") -> Column:
    """Join fields with ``sep``, showing nulls as ``null_text``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
             for c in cols]
    return F.concat_ws(sep, *parts)
