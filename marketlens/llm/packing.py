"""Packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The
lengths of all pieces form a histogram, which is small whatever the corpus:
on it, packs are planned as patterns of lengths with counts, longest lengths
first and always into the packs with the most room. Pieces then find their
place by their rank among the pieces of equal length, so no step looks at the
documents one after another.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from heapq import heappop, heappush
from typing import Iterator as Batches

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import in_small_batches, shuffle_parts, stored
from marketlens.llm.word_tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 2


def token_pieces(text: Column, tokenizer_file: str, sequence_tokens: int, end_id: int) -> Column:
    """Cut a text's tokens, with the end id, into pieces that fit a sequence.

    Gives an array of (start, length, ids_crc32, doc_tokens). A null text is empty
    and has the end id only.
    """
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * sequence_tokens

    def cut(content: memoryview) -> list[dict]:
        ids = bytes(content) + end
        return [
            {"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4}
            for at in range(0, len(ids), width)
            for part in (ids[at:at + width],)
        ]

    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")]))

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def pieces(batches: Batches[pa.Array]) -> Batches[pa.Array]:
        tokenizer = word_tokenizer(tokenizer_file)
        for texts in batches:
            yield pa.array([cut(ids) for ids in tokenizer.encode(texts)], kind)

    return pieces(text)


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with the number of packs that follow each.

    Lengths are placed longest first, each into the packs that are shortest so
    far, or into new packs if it fits none. Equal packs are moved together.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []
    full: list[tuple[tuple[int, ...], int]] = []

    def put(pattern: tuple[int, ...], count: int, room: int) -> None:
        if not room:
            full.append((pattern, count))
            return
        if room not in open_packs:
            open_packs[room] = []
            heappush(rooms, -room)
        open_packs[room].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not rooms or -rooms[0] < length:
                put((length,), left, capacity - length)
                break
            room = -rooms[0]
            pattern, count = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room]
                heappop(rooms)
            moved = min(left, count)
            if count > moved:
                put(pattern, count - moved, room)
            put((*pattern, length), moved, room - length)
            left -= moved
    return full + [pack for packs in open_packs.values() for pack in packs]


def _slots(packs: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: first ranks of its slots, first sequence of each slot and its offset there."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    placed: dict[int, int] = {}
    sequence = 0
    for pattern, count in packs:
        offset = 0
        for length in pattern:
            rank = placed.get(length, 0)
            slots.setdefault(length, []).append((rank, sequence, offset))
            placed[length] = rank + count
            offset += length
        sequence += count
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in slots.items()}


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of every length from 0; common lengths are numbered in parts."""
    parts = shuffle_parts(pieces.sparkSession)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32"))
    return (
        dealt.withColumn("number", inside)
        .join(begins, ["length", "part"])
        .withColumn("rank", F.col("begin") + F.col("number") - 1)
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every document ends with ``end_id``; a null or empty text has that id only.
    ``tokenizer_file`` must be readable on every executor.
    """
    cut = token_pieces(F.col("text"), tokenizer_file, sequence_tokens, end_id)
    pieces = stored(
        in_small_batches(docs).select("doc_id", cut.alias("pieces")).select("doc_id", F.inline("pieces")), "token-pieces"
    )
    # At most one row per possible length.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(plan_packs(histogram, sequence_tokens))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        order = np.argsort(size, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else ():
            first, sequences, offsets = slots[int(size[rows[0]])]
            slot = np.searchsorted(first, rank[rows], side="right") - 1
            sequence[rows], offset[rows] = sequences[slot] + rank[rows] - first[slot], offsets[slot]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return (
        _rank_by_length(pieces)
        .withColumn("place", place("length", "rank"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
    )
