"""The pipeline from documents to sequences, on a small table with awkward column names."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import quality, repeated_text
from marketlens.llm.storage import stored


@pytest.fixture(scope="module")
def docs(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet")
    return table.withColumn("meta.site", F.lit("x")).withColumn("_repeats", F.lit(1)).withColumn("c0", F.lit(None).cast("string"))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_columns_of_any_name(spark, docs, small, stage):
    kept = stage[1](spark, docs, small)
    assert kept.dtypes == docs.dtypes and 0 < kept.count() <= docs.count()


def test_every_kept_document_is_packed_once(spark, docs, small, scratch_dir):
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, scratch_dir).toPandas()
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, small)
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(pieces.doc_id) == set(texts) and len(set(texts.values())) == len(texts)
    by_doc = pieces.groupby("doc_id")
    assert (by_doc.length.sum() == by_doc.doc_tokens.first()).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 4096


def test_a_passage_in_very_many_documents(spark):
    line = "This made-up licence line stands at the end of very many documents of the table. "
    many = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(" " + line)).alias("text"))
    cut = repeated_text.repeat_summary(many).groupBy("n_removed", "n_spans").count().collect()
    # The last hex digits before the line may agree by chance and lengthen a match.
    assert sum(r["count"] for r in cut if r["n_removed"] == 0) == 1
    assert all(len(line) + 1 <= r["n_removed"] <= len(line) + 14 and r["n_spans"] == 1 for r in cut if r["n_removed"])


def test_quality_profiles_know_every_common_word(spark):
    # Made-up texts: each of ten words stands in exactly a tenth of the documents.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('w', id % 10) AS text", "'xx' AS lang")
    assert quality.language_profiles(docs).words.width == 10


def test_documents_take_little_room_between_steps(spark):
    # Made-up texts of hexadecimal digits: half a byte of content in every byte.
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(*[F.sha2(F.concat("id", F.lit(f" {i}")), 256) for i in range(30)]).alias("text"))
    size = docs.agg(F.sum(F.length("text"))).first()[0]
    exchanged = repeated_text._with_repeats(docs, 50).agg(F.sum(F.octet_length("c1"))).first()[0]
    assert exchanged < 0.65 * size
    files = [re.sub("^file:/+", "/", f) for f in stored(docs, "made-up").inputFiles()]
    assert sum(os.path.getsize(f) for f in files) < 0.65 * size
