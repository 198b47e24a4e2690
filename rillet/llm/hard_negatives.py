"""Hard negatives: rows of another label that score just below a positive, found by a secondary sort.

Blocks of rows and anchors are scored by matrix products. A first pass finds every
anchor's positives, a second one the few negatives per block that fit one of their
windows. Both are packed into keys ``(anchor, -score, kind, id)`` and shuffled with a sort
inside each partition, so one iterator sees an anchor's rows from the highest score
down. It opens a window at every positive and hands out negatives as they pass by;
of an anchor it holds nothing but its open windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import cut_lineage

POSITIVES, NEGATIVES = 5, 5
# Share of the positive's score, in percent, that a negative must reach.
LEAST_PERCENT = 80
SCALE = 256
# Rows and anchors that one task scores, and the anchors of one matrix product.
BLOCK_ROWS, BLOCK_ANCHORS, PRODUCT_ANCHORS = 1 << 14, 1 << 14, 256
# Products of vectors with at most this squared length are exact in double precision.
MAX_SQUARES = 2.0 ** 53

_SCORED = "anchor_id bigint, vec_id bigint, score bigint"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["embedding"].combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(table), -1)


def _scores(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, dict]]:
    """Per anchor its id, the exact scores of all rows, whether each has its label, and its other columns."""
    data, labels, wanted = _matrix(rows), rows["label"].to_numpy(), _matrix(anchors)
    others = anchors.drop_columns("embedding").to_pylist()
    for start in range(0, len(wanted), PRODUCT_ANCHORS):
        products = (wanted[start:start + PRODUCT_ANCHORS] @ data.T).astype(np.int64)
        for scores, anchor in zip(products, others[start:start + PRODUCT_ANCHORS]):
            yield anchor["vec_id"], scores, labels == anchor["label"], anchor


def _best(ids: np.ndarray, scores: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores ``among`` some places, ties to smaller ids."""
    if len(among) > most:
        among = among[scores[among] >= np.partition(scores[among], -most)[-most]]
    return among[np.lexsort((ids[among], -scores[among]))[:most]]


def _table(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    if not found:
        return _FOUND.empty_table()
    anchors = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
    return pa.table([anchors, *(np.concatenate(c) for c in list(zip(*found))[1:])], schema=_FOUND)


def _positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """Each anchor's best rows of its own label within a block."""
    found, ids = [], rows["vec_id"].to_numpy()
    for anchor, scores, same, _ in _scores(rows, anchors) if len(rows) and len(anchors) else ():
        best = _best(ids, scores, np.flatnonzero(same & (ids != anchor)), POSITIVES)
        found.append((anchor, ids[best], scores[best]))
    return _table(found)


def _negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of other labels in the window below each of an anchor's positives, within a block."""
    found, ids = [], rows["vec_id"].to_numpy()
    for anchor, scores, same, columns in _scores(rows, anchors) if len(rows) and len(anchors) else ():
        tops = sorted(set(columns["positive_scores"]))
        near = np.flatnonzero(~same & (scores <= tops[-1]) & (100 * scores >= LEAST_PERCENT * tops[0]))
        fitting = [_best(ids, scores, near[(scores[near] <= top) & (100 * scores[near] >= LEAST_PERCENT * top)], NEGATIVES)
                   for top in tops]
        best = np.unique(np.concatenate(fitting))
        found.append((anchor, ids[best], scores[best]))
    return _table(found)


def mine(keys: Iterable[tuple[tuple[int, int, int, int], None]]) -> Iterator[tuple]:
    """Triples from sorted keys ``(anchor, -score, kind, id)``; kind 0 is a positive, 1 a negative."""
    current, windows = None, []
    for (anchor, below, kind, vec_id), _ in keys:
        if anchor != current:
            current, windows = anchor, []
        score = -below
        if kind == 0:
            windows.append([vec_id, score, 0])
            continue
        # Every open window belongs to a positive of at least this score.
        for window in windows:
            positive_id, positive_score, rank = window
            if rank < NEGATIVES and 100 * score >= LEAST_PERCENT * positive_score:
                window[2] = rank + 1
                yield anchor, positive_id, rank + 1, vec_id, positive_score, score


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, embedding, label``; ``anchors`` the ``vec_id`` of some of them. A score
    is the inner product of two vectors whose components were turned into integers by
    ``floor(256 * x)``. An anchor's positives are its ``POSITIVES`` best other rows of the same label. Each gets
    its first ``NEGATIVES`` rows of other labels that score at most as much as it and at least
    ``LEAST_PERCENT`` of that; ties go to the smaller id. Rows with a null id, label or vector, with a null or
    non-finite component, or with components in the hundred thousands take no part. Rows that share
    an id count once, with the smallest label and vector. Vectors of different lengths are not compared.
    """
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND "
                    "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    squares = F.expr(f"aggregate(embedding, 0D, (s, x) -> s + pow(floor({SCALE} * double(x)), 2))")
    rows = cut_lineage(
        vectors.filter(usable).filter(squares <= MAX_SQUARES)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.label", "row.embedding", F.size("row.embedding").alias("width")))
    listed = anchors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct()
    # New names of the columns keep Spark from taking the two sides for one.
    asked = cut_lineage(rows.join(listed, "vec_id", "left_semi").select(*[F.col(c).alias(c) for c in rows.columns]))
    row_blocks, anchor_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK_ROWS), (asked, BLOCK_ANCHORS)))

    def placed(table: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    keys = ["width", "row_block", "anchor_block"]
    blocks = placed(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*keys)

    def scored(table: DataFrame, pick) -> DataFrame:
        return blocks.cogroup(placed(table, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*keys)).applyInArrow(pick, _SCORED)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = cut_lineage(scored(asked, _positives).withColumn("place", F.row_number().over(order))
                            .filter(F.col("place") <= POSITIVES).drop("place"))
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))
    negatives = scored(asked.join(windows, "vec_id"), _negatives)
    both = positives.withColumn("kind", F.lit(0)).union(negatives.withColumn("kind", F.lit(1)))
    spark = vectors.sparkSession
    triples = (both.rdd.map(lambda r: ((r.anchor_id, -r.score, r.kind, r.vec_id), None))
               .repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                                   lambda key: portable_hash(key[0]))
               .mapPartitions(mine))
    return spark.createDataFrame(triples, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                          "positive_score bigint, negative_score bigint", verifySchema=False)
