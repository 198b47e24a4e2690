"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Every vector is hashed once, to a 32-bit string per tree (signs of random
projections), and rows are dealt into blocks of bounded size. Each block keeps, per
tree, a sorted array of its rows' strings. A query descends
every tree to its longest matching prefix and then ascends all trees together,
one bit at a time, until enough rows share a prefix with it in some tree; those
candidates are scored exactly. The query set is compared with every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import cut_lineage
from rillet.sources.tables import read_table

TREES, BITS = 64, 32
# Share of a block's rows that a query gathers before it stops ascending; sets recall against work.
CANDIDATE_SHARE, LEAST_CANDIDATES = 0.5, 100
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024
NEAREST = 5
QUERY_EVERY = 50
SEED = 7
# Vectors hashed at a time; bounds the table of projections.
HASH_ROWS = 2048


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """Hash strings of unit vectors, ``(rows, trees)``, most significant bit first."""
    planes = np.random.default_rng(SEED).normal(size=(vectors.shape[1], TREES * BITS))
    powers = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    parts = [(vectors[i:i + HASH_ROWS] @ planes > 0).reshape(-1, TREES, BITS) @ powers for i in range(0, len(vectors), HASH_ROWS)]
    return np.concatenate(parts).astype(np.uint32)


@F.arrow_udf(T.BinaryType())
def _hashed(vectors: pa.Array) -> pa.Array:
    widths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    strings = np.empty((len(vectors), TREES), dtype=np.uint32)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        strings[at] = hash_strings(_unit(vectors.take(pa.array(at))))
    return pa.array([row.tobytes() for row in strings], pa.binary())


def search_block(codes: np.ndarray, asked: np.ndarray) -> list[np.ndarray]:
    """Per query the indices of the candidate rows; both inputs are hash strings, ``(rows, trees)``."""
    n_rows, codes, asked = len(codes), codes.T.astype(np.uint64), asked.T.astype(np.uint64)
    order = np.argsort(codes, axis=1, kind="stable")
    codes = np.take_along_axis(codes, order, axis=1)
    enough = min(n_rows, max(LEAST_CANDIDATES, CANDIDATE_SHARE * n_rows))
    found: list = [None] * asked.shape[1]
    waiting = np.arange(asked.shape[1])
    for depth in range(BITS, -1, -1):
        low = np.uint64((1 << (BITS - depth)) - 1)
        first = np.stack([np.searchsorted(c, q[waiting] & ~low) for c, q in zip(codes, asked)])
        last = np.stack([np.searchsorted(c, q[waiting] | low, side="right") for c, q in zip(codes, asked)])
        still = np.ones(len(waiting), dtype=bool)
        # The trees' ranges overlap, so only their sum can rule a level out early.
        for n in np.flatnonzero((last - first).sum(axis=0) >= enough):
            hit = np.zeros(n_rows, dtype=bool)
            for tree in range(TREES):
                hit[order[tree, first[tree, n]:last[tree, n]]] = True
            if depth == 0 or hit.sum() >= enough:
                found[waiting[n]] = np.flatnonzero(hit)
                still[n] = False
        waiting = waiting[still]
        if not len(waiting):
            break
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine found for each query.

    Both tables hold ``vec_id`` and ``embedding``. A query is not its own
    neighbour; ties go to the smaller id; scores are exact. Vectors that are
    null, empty, zero, or hold a null or non-finite component take no part, nor do ids
    that are null; rows sharing an id count once, with the smallest vector.
    Vectors of different lengths are not compared.
    """
    usable = F.expr("vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND "
                    "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")

    def clean(table: DataFrame, block: str, size: int) -> tuple[DataFrame, int]:
        once = cut_lineage(table.filter(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
                           .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("codes", _hashed("embedding")))
        blocks = max(1, -(-once.count() // size))
        return once.select("*", F.size("embedding").alias("width"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(block)), blocks

    rows, row_blocks = clean(vectors, "row_block", BLOCK_ROWS)
    asked, query_blocks = clean(queries, "query_block", BLOCK_QUERIES)
    rows = rows.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = asked.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), dtype=np.uint32).reshape(-1, TREES)
        return table["vec_id"].to_numpy(), _unit(table["embedding"].combine_chunks()), codes

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if len(table) and len(wanted):
            (ids, data, codes), (query_ids, query_data, asked_codes) = columns(table), columns(wanted)
            for query, vector, found in zip(query_ids, query_data, search_block(codes, asked_codes)):
                found = found[ids[found] != query]
                scores = data[found] @ vector
                best = np.lexsort((ids[found], -scores))[:k]
                out += zip([query] * len(best), ids[found[best]], scores[best])
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out) if out else ((), (), ()), schema)], schema=schema)

    keys = ["width", "row_block", "query_block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
