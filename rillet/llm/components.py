"""Connected components of a link table, by alternating star contractions.

Each pass hangs every node's larger neighbours, then its smaller ones, on the
smallest node it sees. Both halves are a grouped minimum and an equi-join, so a
node with very many links is pre-aggregated and never gathered in one task. The
number of passes grows with the logarithm of a component's length, and links that
already join every node to its component's smallest one need none. Links are
written to the checkpoint folder after each pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import cut_lineage


def _hang(links: DataFrame, seen: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest of u and everything ``seen`` beside u as ``m``."""
    least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def _settled(edges: DataFrame) -> bool:
    """Whether every larger node ``u`` has one link, to a node ``v`` that is no larger node of any link."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).filter(
        "below > 1 OR below = 1 AND above = 1").isEmpty()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node in a link; a component is named by its smallest node.

    Rows with a null end and links of a node with itself are ignored; repeated
    links change nothing; an empty table gives an empty result.
    """
    edges = cut_lineage(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _settled(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_hang(both, both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        hung = _hang(large, large)
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(hung.select("u", F.col("m").alias("v")))
        edges = cut_lineage(small.filter("u != v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
