"""Token ids of a corpus as binary files, for training jobs that read them directly.

Ids are written by frequency: the commonest id has rank 0, so most ranks fit one
byte. Ranks take one to four bytes each. How many stands in separate control
bytes, two bits for every rank, so a reader finds all places at once with a
table of 256 entries instead of walking from number to number.

A file starts with ``MAGIC``, the number of ranks and their ids as unsigned 32-bit
integers. Blocks of whole documents follow. A block has a head of five 64-bit
integers (documents, documents without an id, tokens, control bytes, data
bytes), then document ids, token counts, control bytes and data bytes. All
numbers are little-endian. Documents lie in ascending order of their ids, and
an index table gives the place of every block and the tokens before it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import full_address, in_small_batches, new_folder, open_folder, shuffle_parts, stored
from marketlens.llm.text import binary_parts, flat_bytes
from marketlens.llm.word_tokens import word_tokenizer

MAGIC = b"TOKRANK1"
HEAD = struct.Struct("<5Q")
BLOCK_TOKENS = 1 << 20
FILE_BYTES = 128 << 20
READ_BYTES = 16 << 20
HELD = "<u2"

SHIFTS = np.array([0, 2, 4, 6], np.uint8)
LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> SHIFTS) & 3) + np.uint8(1)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = more
    control = np.bitwise_or.reduce(padded.reshape(-1, 4) << SHIFTS, axis=1)
    parts = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control, parts[np.arange(4) <= more[:, None]]


def unpack_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ranks that the control and data bytes stand for."""
    lengths = LENGTHS[control].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    padded = np.zeros(len(data) + 4, np.uint8)
    padded[:len(data)] = data
    four = np.ndarray((len(data) + 1,), "<u4", padded, 0, (1,))
    return four[ends - lengths] & MASKS[lengths]


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """A text's ids and ``end_id`` as packed 16-bit integers, which hold every id of a word tokenizer.

    A null text has the end only.
    """
    end = np.array([end_id], HELD).tobytes()

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        rows = word_tokenizer(tokenizer_file).encode(texts)
        return pa.array([np.frombuffer(row, "<u4").astype(HELD).tobytes() + end for row in rows], pa.binary())

    return ids(text)


def ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids in the packed column ``ids``, commonest first; equal counts by id. One row per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(flat_bytes(batch.column(0))[0].view(HELD), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "amount"])

    sums = tokens.select("ids").mapInArrow(count, "id long, amount long").groupBy("id").agg(F.sum("amount").alias("amount"))
    rows = sums.orderBy(F.desc("amount"), "id").collect()
    return np.array([r["id"] for r in rows], np.uint32)


def _block(documents: list[int | None], counts: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = pack_ranks(ranks)
    known = [d for d in documents if d is not None]
    head = HEAD.pack(len(counts), len(counts) - len(known), len(ranks), len(control), len(data))
    return b"".join([head, np.array(known, "<i8").tobytes(), counts.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def read_block(content: bytes, ids: np.ndarray) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, token counts and token ids of a block; ``ids`` holds the id of every rank."""
    documents, unknown, tokens, controls, size = HEAD.unpack_from(content)
    at = HEAD.size
    known = np.frombuffer(content, "<i8", documents - unknown, at)
    counts = np.frombuffer(content, "<u4", documents, at := at + 8 * len(known)).astype(np.int64)
    control = np.frombuffer(content, np.uint8, controls, at := at + 4 * documents)
    data = np.frombuffer(content, np.uint8, size, at + controls)
    # Documents without an id come first in ascending order.
    return [None] * unknown + known.tolist(), counts, ids[unpack_ranks(control, data, tokens)]


INDEX = "part long, number long, file string, at long, size long, tokens long"


def _write_files(folder: str, ids: np.ndarray):
    """Write documents in the order they come; returns index rows.

    A retried task writes files of its own. Only those that the index names count.
    """
    rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank[ids] = np.arange(len(ids), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = open_folder(folder)
        disk.create_dir(root, recursive=True)
        part, number, out, name, at = TaskContext.get().partitionId(), 0, None, "", 0
        documents: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def end_block() -> pa.RecordBatch:
            nonlocal number, out, name, at, size
            if out is None:
                name, start = f"{uuid.uuid4().hex}.tokens", MAGIC + struct.pack("<Q", len(ids)) + ids.astype("<u4").tobytes()
                out, at = disk.open_output_stream(f"{root}/{name}", compression=None), len(start)
                out.write(start)
            counts = np.array([len(row) for row in held], np.int64)
            content = _block(documents, counts, rank[np.concatenate(held)])
            out.write(content)
            row = {"part": part, "number": number, "file": name, "at": at, "size": len(content), "tokens": size}
            number, at, size = number + 1, at + len(content), 0
            documents.clear(), held.clear()
            if at >= FILE_BYTES:
                out.close()
                out = None
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for document, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                documents.append(document)
                held.append(np.frombuffer(packed.as_buffer(), HELD))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield end_block()
        if held:
            yield end_block()
        if out is not None:
            out.close()

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Tokenise all documents, write their ids to files and return the folder and its index.

    ``docs`` has a whole-number ``doc_id`` and ``text``. Documents are written in
    ascending order of ``doc_id``, those without one first; rows that share an id follow
    each other in any order. Every document ends with ``end_id``, and a null or empty
    text has that id only. ``folder`` must be new and in reach of all executors;
    without it a new folder under the shared checkpoint folder is used. The index has a
    row per block: ``file``, ``at``, ``size``, ``tokens`` and ``start``, the tokens of all
    blocks before it.
    """
    spark = docs.sparkSession
    folder = full_address(spark, folder) if folder else new_folder(spark, "token-files")
    # The random number spreads an id that many rows share; once stored, it stays the same.
    tokens = stored(
        in_small_batches(docs).select(
            F.col("doc_id").cast("long").alias("doc_id"), token_ids(F.col("text"), tokenizer_file, end_id).alias("ids"),
            F.rand().alias("spread"),
        ),
        "token-ids",
    )
    ordered = tokens.repartitionByRange(shuffle_parts(spark), "doc_id", "spread").sortWithinPartitions("doc_id", "spread")
    written = ordered.select("doc_id", "ids").mapInArrow(_write_files(folder, ids_by_frequency(tokens)), INDEX)
    blocks = stored(written, "token-index")
    # One row per task that wrote, then the blocks of each task.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("all"))
    before = F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return folder, blocks.join(parts.select("part", before.alias("before")), "part").select("file", "at", "size", "tokens", start.alias("start"))


def read_token_files(folder: str, index: DataFrame) -> DataFrame:
    """Read the indexed blocks back.

    Returns a row per document: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = open_folder(folder)
        opened, file, ids = "", None, np.zeros(0, np.uint32)
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != opened:
                    opened, file = row["file"], disk.open_input_file(f"{root}/{row['file']}")
                    if file.read(len(MAGIC)) != MAGIC:
                        raise ValueError(f"{opened} is not a token file")
                    ids = np.frombuffer(file.read(4 * struct.unpack("<Q", file.read(8))[0]), "<u4")
                file.seek(row["at"])
                documents, counts, tokens = read_block(file.read(row["size"]), ids)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents, pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts),
                     binary_parts(tokens.view(np.uint8), 4 * np.concatenate(([0], ends))).cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    # The index is tiny, so the number of reading tasks follows from the files' size.
    size = index.agg(F.sum("size")).first()[0] or 0
    spread = index.repartition(max(1, -(-size // READ_BYTES)), "file", "at").sortWithinPartitions("file", "at")
    return spread.select("file", "at", "size", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
