"""Near-duplicate documents: HyperMinHash bands propose links, full shingle sets confirm them.

1. Documents with equal shingle sets form one class, so copies cost one row each.
2. Classes that agree on a whole band of registers share a bucket. Every member
   is compared with its bucket's smallest one; confirmed links are contracted to
   components.
3. Members of one bucket that are still in different components are compared in
   blocks of bounded size, so no link between different texts is lost; a block
   writes only which components it joins. The bucket's largest component is compared only
   with the members outside it, so one outsider does not set all others against each other.

A link between sets as similar as the threshold ``s`` shares no band with a
probability of about ``(1 - s**6)**42``: 2e-9 at 0.85 and 3e-6 at 0.8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm import hyperminhash as hmh
from rillet.llm.components import components
from rillet.llm.shingles import shingle_sets
from rillet.session import bound_text_batches, cut_lineage
from rillet.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# Estimates between large sets have a standard error of about 0.025; pairs this far below the threshold are
# not confirmed. Estimates of sets with up to SMALL_SET shingles stray further and rule nothing out.
ESTIMATE_MARGIN = 0.12
SMALL_SET = 256
# Members of a bucket that one task compares with one another; larger buckets are cut into blocks.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2048, 1 << 22
# Ids of candidate documents are broadcast up to this many (16 MB), and joined by a shuffle beyond.
BROADCAST_IDS = 1 << 21


@F.arrow_udf(T.StructType().add("n", "integer").add("set_key", "binary").add("registers", "binary"))
def _signature(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, SHINGLE_WORDS)
    keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
    regs = [hmh.registers(s).tobytes() if len(s) else None for s in sets]
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int32()), pa.array(keys, pa.binary()), pa.array(regs, pa.binary())],
        ["n", "set_key", "registers"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(percent: int) -> Callable:
    @F.arrow_udf(T.BooleanType())
    def confirmed(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(left), 256):
            for a, b in zip(shingle_sets(left[i:i + 256], SHINGLE_WORDS), shingle_sets(right[i:i + 256], SHINGLE_WORDS)):
                out.append(_similar(a, b, percent))
        return pa.array(out, pa.bool_())
    return confirmed


def _possible(equal_share: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes and with this share of equal registers may reach the threshold."""
    smaller, larger = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    near = hmh.similarity(equal_share) >= percent / 100 - ESTIMATE_MARGIN
    return (100 * smaller >= percent * larger) & (near | (smaller <= SMALL_SET))


def _likely(percent: int) -> Callable:
    @F.arrow_udf(T.BooleanType())
    def likely(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(len(x), hmh.REGISTERS) for x in (left, right))
        sizes = (n.to_numpy(zero_copy_only=False).astype(np.int64) for n in (n_left, n_right))
        return pa.array(_possible((a == b).mean(axis=1), *sizes, percent))
    return likely


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of the documents in ``pairs``; the large table is shuffled only for very many ids."""
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _links(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach the threshold."""
    texts = _texts_of(docs, pairs)
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return cut_lineage(joined.filter(_confirmed(percent)("text_a", "text_b")).select("a", "b"))


def _compare(rows: list[dict], percent: int) -> pa.RecordBatch:
    """Pairs of components that a link between members of one bucket block joins.

    Registers and sizes choose the pairs worth comparing, in the first band on which they
    agree; full shingle sets decide. Components are merged as links are found,
    so a block of ``n`` members writes fewer than ``n`` pairs.
    """
    sets = shingle_sets(pa.array([r["text"] for r in rows], pa.string()), SHINGLE_WORDS)
    regs = np.stack([hmh.registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    ids, comps, chunks = (np.array([r[c] for r in rows]) for c in ("rep", "component", "chunk"))
    band, same_chunk = rows[0]["k"], rows[0]["i"] == rows[0]["j"]
    first, second = [], []
    for x in range(len(rows)):
        others = np.flatnonzero((ids > ids[x]) & (comps != comps[x]) & (same_chunk | (chunks != chunks[x])))
        equal = regs[others] == regs[x]
        near = _possible(equal.mean(axis=1), sizes[others], sizes[x], percent)
        leads = equal[near].reshape(-1, hmh.BANDS, hmh.ROWS).all(axis=2).argmax(axis=1) == band
        for y in others[near][leads]:
            if comps[y] != comps[x] and _similar(sets[x], sets[y], percent):
                first.append(comps[x])
                second.append(comps[y])
                comps[comps == comps[y]] = comps[x]
    return pa.record_batch([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])


def _block_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """:func:`_compare` for every run of rows with equal ``(band, i, j)``."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["band"], row["i"], row["j"]) != (rows[0]["band"], rows[0]["i"], rows[0]["j"]):
                yield _compare(rows, percent)
                rows = []
            rows.append(row)
    if rows:
        yield _compare(rows, percent)


def _joined_components(docs: DataFrame, labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of components that links between members of one bucket join; ``labelled`` holds each member's component."""
    groups = labelled.groupBy("band", "component").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"))

    def chunks(members: str, shingles: str) -> Column:
        """Blocks are bounded in members and in shingles."""
        return F.ceil(F.greatest(F.expr(members) / BLOCK_MEMBERS, F.expr(shingles) / BLOCK_SHINGLES)).cast("int")

    # Two members have been compared already. A bucket that fits one block is compared whole, so its texts are sent once.
    whole = chunks("members", "shingles") == 1
    open_buckets = cut_lineage(
        groups.groupBy("band").agg(F.sum("members").alias("members"), F.sum("shingles").alias("shingles"),
                                   F.count("*").alias("groups"), F.max(F.struct("members", "shingles", "component")).alias("main"))
        .filter("members > 2 AND groups > 1")
        .select("band", F.col("main.component").alias("main"), F.when(whole, 0).otherwise(chunks("main.members", "main.shingles")).alias("inner_chunks"),
                F.when(whole, 1).otherwise(chunks("members - main.members", "shingles - main.shingles")).alias("outer_chunks")))
    rows = cut_lineage(labelled.join(open_buckets, "band"))
    texts = _texts_of(docs, rows.select(F.col("rep").alias("a"), F.col("rep").alias("b")))
    blocks = (rows.join(texts, F.col("rep") == F.col("doc_id"))
              .withColumn("inner", (F.col("component") == F.col("main")) & (F.col("inner_chunks") > 0))
              .withColumn("chunk", F.expr("cast(if(inner, outer_chunks + pmod(xxhash64(rep), inner_chunks), "
                                          "pmod(xxhash64(rep), outer_chunks)) AS int)"))
              .withColumn("other", F.expr("explode(sequence(0, outer_chunks - 1 + if(inner, 0, inner_chunks)))"))
              .select("band", "k", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"),
                      "chunk", "rep", "component", "text"))
    return cut_lineage(blocks.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).repartition("band", "i", "j")
                       .sortWithinPartitions("band", "i", "j").mapInArrow(partial(_block_links, percent=percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the document that carries it. Texts without
    words (null, empty or blank) link with nothing. Rows that share an id count
    as one document, and all of them are kept or none. Rows with a null id
    link with nothing and have null in ``component_id`` and ``kept``.
    """
    bound_text_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = cut_lineage(docs.select("doc_id", _signature("text").alias("s")).select("doc_id", "s.*"))
    # Written tables on the small side let a hot key's rows on the other side be split across tasks.
    classes = cut_lineage(signed.filter("n > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep")))
    nodes = cut_lineage(signed.join(classes, "set_key").filter("doc_id = rep").select("rep", "n", "registers"))

    width = 2 * hmh.ROWS
    keys = nodes.select("rep", "n", F.posexplode(F.expr(
        f"transform(sequence(0, {hmh.BANDS - 1}), k -> xxhash64(k, substring(registers, k * {width} + 1, {width})))"))
        .alias("k", "band"))
    shared = cut_lineage(keys.groupBy("band").agg(F.count("*").alias("members"), F.min("rep").alias("hub"))
                         .filter("members > 1"))
    members = cut_lineage(keys.join(shared, "band").select("band", "k", "rep", "n", "hub"))

    stars = members.filter("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    likely = (stars.join(nodes.select(F.col("rep").alias("a"), F.col("registers").alias("ra"), F.col("n").alias("na")), "a")
              .join(nodes.select(F.col("rep").alias("b"), F.col("registers").alias("rb"), F.col("n").alias("nb")), "b")
              .filter(_likely(percent)("ra", "rb", "na", "nb")).select("a", "b"))
    links = _links(docs, cut_lineage(likely), percent)
    found = components(links, "a", "b").select(F.col("node").alias("rep"), "component")

    def labelled(table: DataFrame) -> DataFrame:
        return table.join(found, "rep", "left").withColumn("component", F.coalesce("component", "rep"))

    pairs = _joined_components(docs, cut_lineage(labelled(members)), percent)
    joined = cut_lineage(components(pairs, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("whole")))
    named = (labelled(classes).join(joined, "component", "left")
             .select("set_key", F.coalesce("whole", "component").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n", "set_key").join(named, "set_key", "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of the corpus."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
