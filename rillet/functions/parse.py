"""Strict parsing of comma-separated text lines.

Lines carry no quoting. One leading byte-order mark and one trailing carriage
return are removed, the line is split on every comma, and empty fields at the
end of the line are not counted. Numbers are an optional '-' followed by ASCII
digits and must fit the target type; anything else makes the line bad.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field pattern of an integer: optional minus, ASCII digits, nothing else.
# \z anchors at the true end; '$' would also match before a trailing '\r'.
INTEGER_PATTERN = r"^-?[0-9]+\z"

_SQL_TYPES = {"int": "int", "bigint": "bigint", "long": "bigint", "string": "string"}


def clean_line(line: Column | str) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(c, r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Fields of a cleaned line; empty fields at the end are not counted."""
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)


def strict_int(field: Column, sql_type: str = "bigint") -> Column:
    """Integer value of ``field`` or null when it is not a plain in-range integer."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(_SQL_TYPES[sql_type]))


def parse_fields(line: Column | str, fields: Sequence[tuple[str, str]]) -> tuple[Column, dict[str, Column]]:
    """Parse ``line`` into typed fields by position.

    ``fields`` lists ``(name, type)`` with type ``string``, ``int`` or ``bigint``;
    later fields on the line are ignored. Returns ``(good, columns)`` where
    ``good`` is true when the line has enough fields and every number parses,
    and every column is null when the line is bad.
    """
    return typed_fields(split_fields(clean_line(line)), fields)


def typed_fields(arr: Column, fields: Sequence[tuple[str, str]]) -> tuple[Column, dict[str, Column]]:
    """:func:`parse_fields` of a line that is split already, so several checks share one split."""
    good = F.size(arr) >= len(fields)
    typed: dict[str, Column] = {}
    for i, (name, kind) in enumerate(fields):
        raw = F.get(arr, i)
        if kind == "string":
            typed[name] = raw
        else:
            value = strict_int(raw, kind)
            typed[name] = value
            good = good & value.isNotNull()
    good = F.coalesce(good, F.lit(False))
    return good, {name: F.when(good, col) for name, col in typed.items()}
