"""Jobs joining site time zones with site access codes on ``site_id``.

A site has one zone row but may have many code rows, and one site may hold a
large share of all codes, so the joins are planned with
:func:`rillet.operators.joins.join_one_to_many`: the code rows are never held
whole in one task, even for outer joins that keep unmatched zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_one_to_many
from ..sources.tables import read_table

_OUT = ["site_id", "timezone", "code"]


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "zone_sites"), read_table(spark, base_dir, "site_codes")


def site_zone_code_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matching (zone row, code row) pair."""
    zones, codes = _sides(spark, base_dir)
    return join_one_to_many(zones, codes, ["site_id"], "inner").select(*_OUT)


def site_zone_code_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every zone row with each matching code, or a null code."""
    zones, codes = _sides(spark, base_dir)
    return join_one_to_many(zones, codes, ["site_id"], "left").select(*_OUT)


def site_zone_code_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every code row with its site's zone, or a null zone."""
    zones, codes = _sides(spark, base_dir)
    return join_one_to_many(zones, codes, ["site_id"], "right").select(*_OUT)


def site_zone_code_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join; ``site_id`` comes from whichever side is present."""
    zones, codes = _sides(spark, base_dir)
    return join_one_to_many(zones, codes, ["site_id"], "full").select(*_OUT)


SITE_ZONE_CODE_INNER_SQL = "SELECT z.site_id, z.timezone, c.code FROM zone_sites z JOIN site_codes c ON z.site_id = c.site_id"
SITE_ZONE_CODE_LEFT_SQL = ("SELECT z.site_id, z.timezone, c.code FROM zone_sites z "
                           "LEFT JOIN site_codes c ON z.site_id = c.site_id")
SITE_ZONE_CODE_RIGHT_SQL = ("SELECT c.site_id, z.timezone, c.code FROM zone_sites z "
                            "RIGHT JOIN site_codes c ON z.site_id = c.site_id")
SITE_ZONE_CODE_FULL_SQL = ("SELECT COALESCE(z.site_id, c.site_id) AS site_id, z.timezone, c.code FROM zone_sites z "
                           "FULL OUTER JOIN site_codes c ON z.site_id = c.site_id")


def site_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites with two or more code rows, their distinct codes, and whether they have a zone."""
    zones, codes = _sides(spark, base_dir)
    repeated = (codes.groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("code_rows"), F.countDistinct("code").alias("distinct_codes"))
                .filter(F.col("code_rows") >= 2))
    zoned = zones.select("site_id", F.lit(True).alias("_zoned"))
    return (repeated.join(zoned, "site_id", "left")
            .select("site_id", "code_rows", "distinct_codes",
                    F.coalesce(F.col("_zoned"), F.lit(False)).alias("in_zone_sites")))


SITE_CODE_CONFLICTS_SQL = """
SELECT site_id, COUNT(*) AS code_rows, COUNT(DISTINCT code) AS distinct_codes,
  site_id IN (SELECT site_id FROM zone_sites) AS in_zone_sites
FROM site_codes GROUP BY site_id HAVING COUNT(*) >= 2
"""


def site_join_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: sizes of both sides and of the inner, one-sided and full outer joins.

    Both sides are counted per ``site_id`` first, so the join runs over one
    row per site and never materialises the pairs.
    """
    zones, codes = _sides(spark, base_dir)
    z = zones.groupBy("site_id").agg(F.count(F.lit(1)).alias("_z"))
    c = codes.groupBy("site_id").agg(F.count(F.lit(1)).alias("_c"))
    per_site = z.join(c, "site_id", "full").fillna(0, ["_z", "_c"])
    totals = per_site.agg(
        F.sum("_z").alias("zone_rows"), F.sum("_c").alias("code_rows"),
        F.sum(F.col("_z") * F.col("_c")).alias("matched_pairs"),
        F.sum(F.when(F.col("_c") == 0, F.col("_z")).otherwise(0)).alias("zone_only"),
        F.sum(F.when(F.col("_z") == 0, F.col("_c")).otherwise(0)).alias("code_only"))
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["zone_rows", "code_rows", "matched_pairs", "zone_only", "code_only"]],
                         F.coalesce(F.col("matched_pairs") + F.col("zone_only") + F.col("code_only"),
                                    F.lit(0)).cast("bigint").alias("full_rows"))


SITE_JOIN_MATCH_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM zone_sites) AS zone_rows, (SELECT COUNT(*) FROM site_codes) AS code_rows,
  (SELECT COUNT(*) FROM zone_sites z JOIN site_codes c ON z.site_id = c.site_id) AS matched_pairs,
  (SELECT COUNT(*) FROM zone_sites z WHERE NOT EXISTS (SELECT 1 FROM site_codes c WHERE c.site_id = z.site_id)) AS zone_only,
  (SELECT COUNT(*) FROM site_codes c WHERE NOT EXISTS (SELECT 1 FROM zone_sites z WHERE z.site_id = c.site_id)) AS code_only,
  (SELECT COUNT(*) FROM zone_sites z FULL OUTER JOIN site_codes c ON z.site_id = c.site_id) AS full_rows
"""
