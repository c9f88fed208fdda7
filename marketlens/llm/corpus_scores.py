"""Log-probabilities of whole documents under models learned from the corpus.

Two models are scored side by side: word frequencies, and a subword model that
sums over all segmentations (see ``subword_lattice``). In the second, every word
that the corpus holds is one more piece of the vocabulary; a fixed discount on
its count leaves room for words put together from smaller pieces, and those
pieces are weighted by how many different words use them. Both need figures of
every word, and the words of a corpus grow with it, so they are never held in
one place. Documents are dealt into chunks; each chunk sends every distinct word
once to the bucket of the word's hash, and gets its figures back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.subword_lattice import Lattice, expected_pieces, word_log_probabilities
from marketlens.llm.text import text_slices, word_hashes, word_spans

CHUNK_BYTES = 8 << 20
LEARNING_ROUNDS = 2
SMOOTHING = 0.1
DISCOUNT = 0.75
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _distinct_words(data: np.ndarray, offsets: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words in order of their hash, their counts in ``counted`` texts, and each word's number and text."""
    starts, ends, owner = word_spans(data, offsets)
    hashes, first, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    counts = np.bincount(number[counted[owner]], minlength=len(hashes))
    return hashes, starts[first], ends[first], counts, number, owner


def _bucket_cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted hashes pass from one bucket to the next; buckets are equal ranges of hashes."""
    limits = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate(([0], np.searchsorted(hashes, np.array(limits, np.uint64)), [len(hashes)])).astype(np.int64)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words, one per line."""
    raw = data.tobytes()
    return b"\n".join([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())])


def _send_words(key: int, data, offsets, counted, buckets: int) -> pa.RecordBatch:
    hashes, starts, ends, counts, _, _ = _distinct_words(data, offsets, counted)
    cuts = _bucket_cuts(hashes, buckets)
    rows = [
        (b, key, _joined(data, starts[i:j], ends[i:j]), counts[i:j].astype("<i8").tobytes())
        for b, (i, j) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if i < j
    ]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)], names=["bucket", "chunk", "words", "counts"]
    )


WORDS = "bucket long, chunk long, words binary, counts binary"



def _gathered(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Words of all rows of a bucket: bytes, distinct starts, ends and counts, each word's number, row sizes."""
    parts = table.column("words").to_pylist()
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<i8")
    sizes = np.array([p.count(b"\n") + 1 for p in parts], np.int64)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    _, first, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    total = np.bincount(number, counts, len(first)).astype(np.int64)
    return data, starts[first], ends[first], total, number, sizes


def word_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """Every word of the ``learn`` texts with its count, packed by bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), CHUNK_BYTES):
                yield _send_words(0, LOWER[data], offsets, np.ones(len(offsets) - 1, bool), buckets)

    def add_up(table: pa.Table) -> pa.Table:
        data, starts, ends, total, _, _ = _gathered(table)
        return pa.table({
            "bucket": table.column("bucket")[:1], "words": pa.array([_joined(data, starts, ends)], pa.binary()),
            "counts": pa.array([total.astype("<i8").tobytes()], pa.binary()),
            "n_words": pa.array([len(total)]), "n_tokens": pa.array([int(total.sum())]),
        })

    sent = docs.where("learn").select("text").mapInArrow(send, WORDS)
    kind = "bucket long, words binary, counts binary, n_words long, n_tokens long"
    return stored(sent.groupBy("bucket").applyInArrow(add_up, kind), "word-counts")


def learn_pieces(words: DataFrame, lattice: Lattice, rounds: int = LEARNING_ROUNDS) -> Lattice:
    """Fit the lattice's log-probabilities to the distinct words by expectation maximisation."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lattice.pieces))
        for batch in batches:
            for words in batch.column(0):
                data = np.frombuffer(words.as_py(), np.uint8)
                starts, ends, _ = word_spans(data, np.array([0, len(data)]))
                total += expected_pieces(data, starts, ends, np.ones(len(starts)), lattice)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "amount"])

    for _ in range(rounds):
        sums = words.select("words").mapInArrow(expect, "piece long, amount double")
        expected = np.zeros(len(lattice.pieces))
        for piece, amount in sums.groupBy("piece").agg(F.sum("amount")).collect():  # one row per piece at most
            expected[piece] = amount
        lattice.learn(expected)
    return lattice


def score_documents(docs: DataFrame, held_out: Column, pieces: list[bytes]) -> DataFrame:
    """Score all documents with models learned from those that are not held out.

    A text's tokens are its words in lower case (A-Z only) and one end. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the learned texts
    have), ``train_tokens``, ``base_score`` from smoothed word frequencies and ``score``
    from the subword lattice, both as log10 of the text's probability. A null text
    has the end token only.
    """
    marked = docs.select("doc_id", "text", held_out.alias("held_out")).withColumn("learn", ~F.col("held_out"))
    size, texts = marked.agg(F.sum(F.octet_length("text")), F.count_if("learn")).first()
    chunks = max(1, -(-(size or 0) // CHUNK_BYTES))
    words = word_counts(marked, chunks)
    tokens, distinct = (n or 0 for n in words.agg(F.sum("n_tokens"), F.sum("n_words")).first())
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    lattice = learn_pieces(words, Lattice(pieces))
    below = np.log10(tokens + SMOOTHING * (distinct + 1))
    end_base = np.log10(texts + SMOOTHING) - below
    # The share of all tokens that the discount frees for words made of pieces; all of it if nothing was learned.
    free = DISCOUNT * distinct / tokens if tokens else 1.0
    end_score = np.log10(max(texts - DISCOUNT, DISCOUNT) / max(tokens, 1))

    def chunk_bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("text").combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        _, _, data, offsets = next(text_slices(column, 1 << 62))
        return LOWER[data], offsets

    def ask(table: pa.Table) -> pa.Table:
        data, offsets = chunk_bytes(table)
        none = np.zeros(len(offsets) - 1, bool)
        return pa.Table.from_batches([_send_words(table.column("chunk")[0].as_py(), data, offsets, none, chunks)])

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"chunk": pa.array([], pa.int64()), "bucket": pa.array([], pa.int64()), "figures": pa.array([], pa.binary())})
        both = pa.concat_tables([asked.select(["words", "counts"]), counted.select(["words", "counts"])])
        data, starts, ends, total, number, sizes = _gathered(both)
        spelled = word_log_probabilities(data, starts, ends, lattice) + np.log(free)
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(total - DISCOUNT, 0) / max(tokens, 1))
        figures = np.stack([total, np.logaddexp(whole, spelled) / np.log(10)], 1)
        cuts = np.concatenate(([0], np.cumsum(sizes)))[:asked.num_rows + 1].tolist()
        rows = [figures[number[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.table({"chunk": asked.column("chunk"), "bucket": asked.column("bucket"), "figures": pa.array(rows, pa.binary())})

    def score(texts_of: pa.Table, figures: pa.Table) -> pa.Table:
        data, offsets = chunk_bytes(texts_of)
        n = len(offsets) - 1
        _, _, _, _, number, owner = _distinct_words(data, offsets, np.zeros(n, bool))
        found = sorted(zip(figures.column("bucket").to_pylist(), figures.column("figures").to_pylist()))
        count, log_p = np.frombuffer(b"".join(f for _, f in found)).reshape(-1, 2).T
        base = np.log10(count + SMOOTHING) - below
        return pa.table({
            "doc_id": texts_of.column("doc_id"), "held_out": texts_of.column("held_out"),
            "n_tokens": np.bincount(owner, minlength=n) + 1,
            "n_known": np.bincount(owner[count[number] > 0], minlength=n) + int(texts > 0),
            "train_tokens": np.full(n, tokens),
            "base_score": np.bincount(owner, base[number], n) + end_base,
            "score": np.bincount(owner, log_p[number], n) + end_score,
        })

    dealt = marked.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text", "held_out")
    asked = dealt.groupBy("chunk").applyInArrow(ask, WORDS)
    figures = asked.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(
        answer, "chunk long, bucket long, figures binary"
    )
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(figures.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
