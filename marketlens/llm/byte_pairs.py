"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into words with the white space before them. Every distinct one
is split by the pattern of the rank file, and the distinct pieces of a batch go
through pair merging together (see ``pair_merging``). Results are kept for
later batches, up to a fixed number of words.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.pair_merging import PairTable, merge_words
from marketlens.llm.storage import in_small_batches
from marketlens.llm.text import Memo, binary_parts, flat_bytes, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_CHUNKS = 300_000
SLICE = 4 << 20


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that every part splits into pieces by itself.

    No piece crosses from a character into the white space behind it, so each
    part is a run of white space and the word after it. After characters that
    may themselves be Unicode white space there is no cut.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    odd = np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    for back in (2, 3):
        cut[back:-1] &= ~odd[:-back]
    cut[offsets] = True
    return np.flatnonzero(cut)


class ByteTokenizer:
    """Encoder and decoder for one file of base64 tokens and ranks."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(
            (ranks[token[:i]], ranks[token[i:]], rank, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.memo = Memo(self._encode_chunks, KEPT_CHUNKS)

    def _encode_chunks(self, chunks: pa.Array) -> list[pa.Array]:
        """Packed ids of every chunk: split into pieces, each distinct piece merged once."""
        cut = [self.split(chunk.decode("utf-8", "replace")) for chunk in chunks.to_pylist()]
        pieces = pa.array([piece for parts in cut for piece in parts], pa.large_string())
        coded = pieces.dictionary_encode()
        data, offsets = flat_bytes(coded.dictionary)
        ids, ends = merge_words(self.bytes[data], offsets, self.pairs)
        packed = pc.take(binary_parts(ids.astype("<u4").view(np.uint8), 4 * ends), coded.indices)
        content, at = flat_bytes(packed)
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))))
        return [binary_parts(content, at[bounds])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of every text; null and empty texts have none."""
        for _, _, data, offsets in text_slices(texts, SLICE):
            starts = chunk_starts(data, offsets)
            parts = np.append(starts, len(data)) if len(starts) and starts[-1] != len(data) else starts
            rows, (packed,) = self.memo.look_up(binary_parts(data, parts))
            content, at = flat_bytes(pc.take(packed, pa.array(rows)))
            bounds = at[np.searchsorted(parts, offsets)]
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                yield content[a:b].view("<u4")

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def tokenizer(rank_file: str) -> ByteTokenizer:
    """One tokenizer per process and file."""
    return ByteTokenizer(rank_file)


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a text column, as an array; a null text gives no ids.

    ``rank_file`` must be readable on every executor.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        rows = list(tokenizer(rank_file).encode(texts))
        return pa.array(rows, pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Bytes that an array column of token ids stands for; null gives no bytes."""

    @F.arrow_udf("binary")
    def content(rows: pa.Array) -> pa.Array:
        return pa.array([tokenizer(rank_file).decode(row.as_py() or []) for row in rows], pa.binary())

    return content(ids)


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the bytes decoded from the ids).
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        coder, counts, listed, decoded = tokenizer(rank_file), [], [], []
        for ids in coder.encode(texts):
            numbers = ids.tolist()
            counts.append(len(numbers))
            listed.append(hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest())
            decoded.append(hashlib.sha256(coder.decode(numbers)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return in_small_batches(docs).select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
