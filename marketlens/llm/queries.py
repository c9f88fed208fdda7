"""Jobs over the tables of a corpus folder: ``documents``, ``pages``, ``embeddings`` and ``benchmark``.

Each function takes a session and the folder, and runs one operator over the
whole table. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_pairs, corpus_scores, language, lexical_search, main_text, near_duplicates, packing, quality
from marketlens.llm import repeated_text, source_audit, subword_lattice, token_files, vector_search, web_archive


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes left after cutting every 50-byte string an earlier document holds."""
    return repeated_text.repeat_summary(read_corpus(spark, folder, "documents"))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the figures of the quality rules and whether it is kept."""
    report = quality.quality_report(read_corpus(spark, folder, "documents"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kind_distance", "word_distance",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its predicted language and score, from a model that never saw the held-out third."""
    return language.held_out_languages(read_corpus(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id among its near-duplicates."""
    return near_duplicates.near_duplicate_groups(read_corpus(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place in the packed training sequences."""
    return packing.pack_documents(read_corpus(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its byte-level BPE ids and of the bytes decoded from them."""
    return byte_pairs.encoding_digests(
        read_corpus(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report, per page, what the archives hold."""
    archive, index = web_archive.write_archive(read_corpus(spark, folder, "pages"))
    return web_archive.read_archive(archive, index).drop("payload")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    table = read_corpus(spark, folder, "embeddings")
    vectors = table.select("vec_id", vector_search.whole_steps(F.col("embedding")).alias("steps"))
    return vector_search.nearest_by_inner_product(vectors, vectors.where("vec_id % 100 = 0"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log-probability under models that never saw the held-out tenth.

    A document is held out if crc32 of its id as text is divisible by 10.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    pieces = subword_lattice.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return corpus_scores.score_documents(read_corpus(spark, folder, "documents"), held_out, pieces)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    pages = read_corpus(spark, folder, "pages")
    text = main_text.extract_main_text(F.col("html"), main_text.fit_element_trees(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and report, per document, what the files hold."""
    documents = read_corpus(spark, folder, "documents")
    files = token_files.write_token_files(documents, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(*files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like every benchmark item, to find items that leaked into the corpus."""
    return lexical_search.rank_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return source_audit.source_divergence(read_corpus(spark, folder, "documents"))
