"""The corpus pipeline from documents to sequences."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm.near_duplicates import near_duplicates
from rillet.session import TEXT_BATCH_BYTES
from rillet.sources.tables import read_table
from tests.llm.rows import documents


def test_stages_keep_the_columns_and_take_effect(spark, sf_small, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns, name
    assert 0.3 * before < docs.count() < before
    placed = corpus_pipeline.run(spark, sf_small)
    assert placed.filter("offset IS NULL OR offset + length > 2048").count() == 0 < placed.count()


def test_copies_with_four_fifths_of_their_shingles_shared_are_dropped(spark, odd_dir):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:86])]  # 82 of 100 shingles
    docs = documents(spark, texts + [" ".join(words[:70])])  # 66 of 82
    assert [r.doc_id for r in corpus_pipeline.keep_one_per_group(spark, docs, odd_dir).collect()] == [0]
    assert near_duplicates(docs).filter("kept").count() == 3


@pytest.mark.parametrize("name", ["quality", "line_dedup", "near_dedup", "pack"])
def test_texts_reach_python_in_small_batches(spark, scratch_dir, name):
    session = spark.newSession()
    session.createDataFrame([(0, 1)], "doc_id BIGINT, quality INT").write.parquet(f"{scratch_dir}/labels.parquet")

    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    dict(corpus_pipeline.STAGES)[name](session, documents(session, ["one two"]), scratch_dir)
    texts = session.range(0, 100, 1, 1).select(F.repeat(F.concat("id", F.lit(" ")), 50_000).alias("text"))
    largest = texts.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0]
    assert 150_000 < largest < 1.2 * TEXT_BATCH_BYTES
