"""Mixing of sources to target weights, in shards that all hold the mixture.

Every source's documents are dealt into blocks of about ``BLOCK_WORDS`` words.
A source whose target is 1.4 times its size draws all its blocks once and two
fifths of them a second time; the block at the border is drawn in part, so the
words taken meet the target to within half a document. The draws are spread over
output shards by a splitting tree: at each node the draws of every source are
divided between the two halves by a multivariate hypergeometric sample, which
keeps the quotas exact. Nodes hold only the sources that have draws in them, and
Spark tasks split them, several levels at a time. A shard then takes its sources' next blocks in permuted
order and shuffles their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.joins import maybe_broadcast
from rillet.session import cut_lineage
from rillet.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 1 << 22
SHARD_DRAWS = 16
# Levels of the splitting tree that one task goes down from its node.
SPLIT_LEVELS = 8
SEED = 20260302


def word_count(text: str) -> Column:
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` share of all words.

    Weights repeat over the sources in code point order, null last. A target
    stops at ``MAX_REPEATS`` times its source's size, and what is left over is
    shared by the others' weights: sources are capped in the order in which a
    common level per weight reaches them. There is one row per source.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    cap = MAX_REPEATS * F.col("source_size").cast("double")
    everything = Window.partitionBy()
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (sizes.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_level", cap / F.col("_weight"))
              .withColumn("_total", F.sum("source_size").over(everything))
              .withColumn("_capped_before", F.sum("_cap").over(by_level) - F.col("_cap"))
              .withColumn("_weight_from", F.sum("_weight").over(everything) - F.sum("_weight").over(by_level)
                          + F.col("_weight"))
              .withColumn("_full", F.col("_capped_before") + F.col("_level") * F.col("_weight_from") <= F.col("_total")))
    rest = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0).otherwise(F.col("_weight"))).over(everything)
    shared = F.least(F.col("_cap"), rest * F.col("_weight") / F.when(open_weight > 0, open_weight))
    return ranked.select("source", "source_size", F.when(F.col("_full"), F.col("_cap")).otherwise(shared).alias("target"))


def split_node(node: pa.Table) -> pa.Table:
    """Divide a node (``_source, first, shards, draws``) into nodes ``SPLIT_LEVELS`` further down, or single shards.

    ``first`` is the node's first shard. Every split is seeded by its place in the tree.
    """
    node = node.sort_by("_source")
    parts = []

    def split(first: int, shards: int, rows: np.ndarray, draws: np.ndarray, levels: int) -> None:
        if shards == 1 or levels == 0:
            parts.append(pa.table({"_source": node["_source"].take(pa.array(rows)), "first": np.full(len(rows), first),
                                   "shards": np.full(len(rows), shards), "draws": draws}))
            return
        left = shards // 2
        rng = np.random.default_rng([SEED, first, shards])
        part = rng.multivariate_hypergeometric(draws, int(draws.sum()) * left // shards, method="marginals")
        for start, size, share in (first, left, part), (first + left, shards - left, draws - part):
            some = share > 0
            split(start, size, rows[some], share[some], levels - 1)

    split(node["first"][0].as_py(), node["shards"][0].as_py(), np.arange(len(node)), node["draws"].to_numpy(), SPLIT_LEVELS)
    return pa.concat_tables(parts)


def shard_quotas(draws: DataFrame, shards: int) -> DataFrame:
    """``_source, shard, draws`` for all non-zero quotas: ``draws`` (_source, draws) spread evenly over the shards."""
    nodes = draws.select("_source", F.lit(0).cast("bigint").alias("first"), F.lit(shards).cast("bigint").alias("shards"), "draws")
    while shards > 1:
        nodes = nodes.groupBy("first", "shards").applyInArrow(
            split_node, "_source string, first bigint, shards bigint, draws bigint")
        shards = -(-shards // (1 << SPLIT_LEVELS))
    return nodes.select("_source", F.col("first").cast("int").alias("shard"), "draws")


def _draws(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per block of a source with its ``draws``: repeat, shard and, in part-drawn blocks, the last hash taken."""
    ratio = F.col("target") / F.col("source_size")
    sources = sources.withColumn("_times", F.when(F.col("source_size") > 0, F.floor(ratio + 1e-9)).otherwise(0))
    sources = sources.withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_times") * F.col("source_size")))
    blocks = rows.groupBy("_source", "_block").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(SEED), "_source", "_block"), "_block")
    blocks = (blocks.join(maybe_broadcast(sources.select("_source", "_times", "_rest")), "_source")
              .withColumn("_before", F.sum("words").over(order) - F.col("words"))
              .withColumn("_part", F.least(F.col("words"), F.col("_rest") - F.col("_before"))))
    blocks = cut_lineage(blocks)
    # The border block's documents are taken in hash order until the rest is met; equal hashes go together.
    border = blocks.filter("_part > 0 AND _part < words").select("_source", "_block", "_part")
    inside = (rows.join(maybe_broadcast(border), ["_source", "_block"])
              .groupBy("_source", "_block", "_part", "_hash").agg(F.sum("size").alias("size"))
              .withColumn("_upto", F.sum("size").over(Window.partitionBy("_source", "_block").orderBy("_hash")))
              .filter(F.col("_upto") - F.col("size") / 2 <= F.col("_part"))
              .groupBy("_source", "_block").agg(F.max("_hash").alias("_last")))
    drawn = (blocks.join(inside, ["_source", "_block"], "left")
             .withColumn("_again", (F.col("_part") >= F.col("words")) | F.col("_last").isNotNull())
             .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS))))
             .filter((F.col("repeat") < F.col("_times")) | ((F.col("repeat") == F.col("_times")) & F.col("_again")))
             .withColumn("last", F.when((F.col("repeat") == F.col("_times")) & (F.col("_part") < F.col("words")),
                                        F.col("_last")))
             .select("_source", "_block", "repeat", "last")
             .withColumn("slot", F.row_number().over(Window.partitionBy("_source").orderBy(
                 F.xxhash64(F.lit(SEED + 1), "_source", "_block", "repeat"), "_block", "repeat"))))
    drawn = cut_lineage(drawn)
    quotas = shard_quotas(drawn.groupBy("_source").agg(F.count("*").alias("draws")), max(1, drawn.count() // SHARD_DRAWS))
    last = F.sum("draws").over(Window.partitionBy("_source").orderBy("shard"))
    slots = (quotas.withColumn("_hi", last.cast("int")).withColumn("_lo", (F.col("_hi") - F.col("draws") + 1).cast("int"))
             .select("_source", "shard", F.explode(F.sequence("_lo", "_hi")).alias("slot")))
    return (drawn.join(slots, ["_source", "slot"]).groupBy("_source", "_block")
            .agg(F.sort_array(F.collect_list(F.struct("repeat", "shard", "last"))).alias("_draws")))


def _planned(docs: DataFrame, doc_id: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_size``, ``_hash`` and the shards that take each row, and the table of sources."""
    keyed = (docs.withColumn("_size", word_count(text))
             .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
             .withColumn("_hash", F.xxhash64(F.lit(SEED), F.col(doc_id), F.col(text))))
    rows = cut_lineage(keyed.select("_source", F.col(source).alias("source"), "_hash", F.col("_size").alias("size")))
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.drop("_source"))
    sources = cut_lineage(targets.withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))).withColumn(
        "_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS))))
    layout = maybe_broadcast(sources.select("_source", "_blocks"))
    block = F.pmod(F.xxhash64("_hash"), F.col("_blocks")).alias("_block")
    draws = cut_lineage(_draws(rows.join(layout, "_source").select("*", block), sources))
    planned = keyed.join(layout, "_source").select("*", block).join(maybe_broadcast(draws), ["_source", "_block"], "left")
    taken_by = F.expr("filter(coalesce(_draws, array()), d -> d.last IS NULL OR _hash <= d.last)")
    return planned.withColumn("_draws", taken_by), sources


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy taken, in shards of shuffled documents.

    Each source's words come near its target (:func:`source_targets`). No
    document is taken more than three times. A null source is a source of its
    own; documents without words are kept or left with the block they fall in.
    Repeated rows are drawn together. Runs on equal tables give equal mixtures.
    """
    planned, _ = _planned(docs, doc_id, text, source)
    copies = planned.withColumn("_draw", F.explode("_draws"))
    return (copies.repartition(F.col("_draw.shard"))
            .sortWithinPartitions(F.col("_draw.shard"), F.xxhash64("_hash", F.col("_draw.repeat"), F.lit(SEED)))
            .select(*docs.columns))


def mixture_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mixture takes of it."""
    planned, sources = _planned(docs.select(doc_id, text, source), doc_id, text, source)
    return planned.join(maybe_broadcast(sources.select("_source", "source_size", "target")), "_source").select(
        doc_id, F.col("_size").alias("size"), "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.size("_draws") * F.col("_size")).cast("bigint").alias("taken"),
        F.col("_draws.shard").alias("shards"))


def mixed_documents(spark, base_dir: str) -> DataFrame:
    """How the mixture of all sources of the corpus uses every document."""
    return mixture_report(read_table(spark, base_dir, "documents"))
