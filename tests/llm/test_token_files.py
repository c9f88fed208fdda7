"""Token files against the tokenizers library, and their number coding on its own.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import token_files
from marketlens.llm.word_tokens import word_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["A ferry left; the fog, it lifted.", None, "", "Äpfel & Öl!! don't", "x" * 4000, "fog " * 3000, "fog"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_ranks_of_every_size_come_back(count):
    dice = np.random.default_rng(count)
    edges = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    ranks = dice.choice(edges, count)
    control, data = token_files.pack_ranks(ranks)
    assert len(control) == -(-count // 4)
    assert token_files.unpack_ranks(control, data, count).tolist() == ranks.tolist()


def test_files_hold_every_document_in_order(spark, library, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    docs = spark.createDataFrame([(1000 - i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, start int")
    rows = token_files.read_token_files(*token_files.write_token_files(docs, TOKENIZER, 1)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(want), want.tobytes())
        start += len(want)


def test_rows_without_an_id_or_with_the_same_one(spark):
    docs = spark.createDataFrame([(5, "fog"), (None, "a b"), (5, "fog"), (5, "c d e"), (None, None)], "doc_id long, text string")
    rows = token_files.read_token_files(*token_files.write_token_files(docs, TOKENIZER, 1)).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 5, 5, 5]
    assert sorted(r["n_tokens"] for r in rows) == [1, 2, 2, 3, 4]
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows[:-1]]]).tolist()
    assert token_files.read_token_files(*token_files.write_token_files(docs.limit(0), TOKENIZER, 1)).count() == 0


def test_common_ids_take_one_byte(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("the fog and the ferry " * 50).alias("text"))
    _, index = token_files.write_token_files(docs, TOKENIZER, 1)
    tokens, size = index.agg(F.sum("tokens"), F.sum("size")).first()
    assert size < 1.5 * tokens


def test_ids_equal_the_library_on_mixed_signs(library):
    dice = np.random.default_rng(7)
    signs = [*map(chr, range(9, 14)), *map(chr, range(32, 127)), *"ÀÉßøİıſµªK", "́", " ", "好", "😀", "'s", "'re", "<|endoftext|>", " ", " "]
    texts = ["".join(dice.choice(signs, n)) for n in dice.integers(0, 60, 1500)]
    got = [np.frombuffer(row, "<u4").tolist() for row in word_tokenizer(TOKENIZER).encode(pa.array(texts))]
    assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_checksums_follow_from_the_ids(spark):
    docs = spark.createDataFrame([(1, "fog")], "doc_id long, text string")
    row = token_files.read_token_files(*token_files.write_token_files(docs, TOKENIZER, 1)).select("ids", F.crc32("ids").alias("c")).first()
    assert row["c"] == zlib.crc32(bytes(row["ids"]))
