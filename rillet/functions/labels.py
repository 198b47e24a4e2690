"""Rule-based labels: age bands and mark routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: below 18 child, below 30 adult, below 50 middle, otherwise old.
AGE_BAND_EDGES = (18, 30, 50)
AGE_BAND_LABELS = ("child", "adult", "middle", "old")

# Mark routes: 75 or more distinction, 33 or more pass, anything else fail.
ROUTE_RULES = ((75, "distinction"), (33, "pass"))
ROUTE_DEFAULT = "fail"


def band(value: Column | str, edges: Sequence[float] = AGE_BAND_EDGES,
         labels: Sequence[str] = AGE_BAND_LABELS) -> Column:
    """Label ``value`` by the first edge it is below; a null value has no band."""
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(v < edge, F.lit(label))
    return F.when(v.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def route(value: Column | str, rules: Sequence[tuple[float, str]] = ROUTE_RULES,
          default: str = ROUTE_DEFAULT) -> Column:
    """First rule whose threshold ``value`` reaches wins; nulls get ``default``."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for threshold, label in rules:
        expr = F.when(v >= threshold, F.lit(label)) if expr is None else expr.when(v >= threshold, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
