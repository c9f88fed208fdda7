"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
each result as Parquet and hands the table read from it to the next stage. All
stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import language, near_duplicates, packing, quality, repeated_text
from marketlens.llm.queries import read_corpus, tokenizer_file
from marketlens.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat themselves or look like no language."""
    return quality.keep_good_documents(docs)


def language_identification(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a clear language."""
    return language.keep_known_languages(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def repeated_text_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return repeated_text.remove_repeats(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeated-text removal", repeated_text_removal),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
