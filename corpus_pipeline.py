"""From raw documents to packed training sequences, in five stages over whole tables.

Each stage takes the documents that its predecessor kept. :func:`run` writes
every stage's result as Parquet under ``spark.checkpoint.dir`` and reads it
back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import line_dedup, mixing, near_duplicates, packing, quality
from rillet.llm.tokens import tokenizer_file
from rillet.operators.joins import maybe_broadcast
from rillet.session import bound_text_batches, checkpoint_root
from rillet.sources.tables import read_table

# Shared five-word shingles, in percent, from which two documents count as copies.
COPIES_FROM_PERCENT = 80
# Row groups of the stages' files; the next stage spreads a file over tasks by these.
ROW_GROUP_BYTES = 8 << 20


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    bound_text_batches(spark)
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(model, "text") >= quality.GOOD_FROM)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many others share."""
    return line_dedup.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and all documents that have none."""
    copies = near_duplicates.near_duplicates(docs, percent=COPIES_FROM_PERCENT).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(maybe_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the sources' target weights, shuffled."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces of the documents in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(packing.TOKENIZER)))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_per_group),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
