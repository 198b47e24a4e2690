"""Removal of lines that recur across documents.

Lines are exploded to hashes of their normalised form; a line that occurs in
many documents is dropped everywhere but in the document with the largest id
that holds it, and every text is put together again from its other lines in
their order. Only 16-byte hashes are counted and joined, so a line shared by a
third of all documents costs one pre-aggregated row per task.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import bound_text_batches, cut_lineage
from rillet.sources.tables import read_table

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
_BLANKS = b" \t\n\v\f\r"


def _key(line: bytes) -> bytes | None:
    """Hash of a UTF-8 line stripped of ASCII blanks and with A-Z lower-cased; None when it is too short to count."""
    line = line.strip(_BLANKS)
    if len(line) < MIN_LINE_CHARS or len(line) < 4 * MIN_LINE_CHARS and len(line.decode()) < MIN_LINE_CHARS:
        return None
    return xxhash.xxh3_128_digest(line.lower())


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _line_keys(texts: pa.Array) -> pa.Array:
    return pa.array([list({k for line in (t or b"").split(b"\n") if (k := _key(line))})
                     for t in (x.as_py() for x in texts.cast(pa.binary()))], pa.list_(pa.binary()))


@F.arrow_udf(T.StructType().add("n", "integer").add("text", "string"))
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Number of lines removed and the remaining text; null where no line is listed."""
    counts, kept = [], []
    for text, keys in zip(texts.cast(pa.binary()), dropped):
        keys = set(keys.as_py() or ())
        if not keys:
            counts.append(0)
            kept.append(None)
            continue
        lines = (text.as_py() or b"").split(b"\n")
        rest = [line for line in lines if _key(line) not in keys]
        counts.append(len(lines) - len(rest))
        kept.append(b"\n".join(rest))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int32()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["n", "text"])


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      n_dropped: str | None = None) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``; ``n_dropped`` names an added count column.

    A line counts by its form without blanks at both ends and with A-Z in lower
    case, when that has at least 40 characters. Forms found in at least 5
    documents lose all their lines except in the largest ``doc_id`` that holds
    them. A null text stays null (it has one empty line); rows with a null id
    keep all their lines and are not counted; rows that share an id count as
    one document. Other columns pass through; one named like ``n_dropped`` is
    replaced.
    """
    bound_text_batches(docs.sparkSession)
    ident: Column = F.col(doc_id)
    held = cut_lineage(docs.filter(ident.isNotNull())
                       .select(ident.alias("id"), F.explode(_line_keys(text)).alias("key")).distinct())
    # Written first, so that the join can split the documents of a very common line over tasks.
    common = cut_lineage(held.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
                         .filter(F.col("n") >= MIN_DOCUMENTS).select("key", "last"))
    dropped = (held.join(common, "key").filter("id != last")
               .groupBy(F.col("id").alias("_line_id")).agg(F.collect_list("key").alias("_line_keys")))
    joined = docs.join(dropped, ident == F.col("_line_id"), "left")
    cut = joined.withColumn("_line_cut", _without_lines(text, "_line_keys"))
    columns = [F.coalesce("_line_cut.text", text).alias(text) if c == text else F.col(c)
               for c in docs.columns if c != n_dropped]
    return cut.select(*columns, *([F.col("_line_cut.n").cast("bigint").alias(n_dropped)] if n_dropped else []))


def line_dedup_digest(spark, base_dir: str) -> DataFrame:
    """Per document of the corpus: lines before and lines dropped, and the SHA-256 of what stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    counted = docs.withColumn("n_lines", (breaks + 1).cast("bigint"))
    return drop_common_lines(counted, n_dropped="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
