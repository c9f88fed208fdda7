"""Ranked search for the documents that share the rarest words with a query.

Every document has a Bloom signature of its terms. Documents of like size stand
side by side, and their signatures are stored by bit: slice i holds bit i of
all of them. The slices of a term, combined by AND, give a bitmap of the
documents that may hold it; no document that does is ever missing. A term that
occurs several times is entered again for each frequency it reaches.

Sums of those bitmaps, weighted like the score itself, bound every document's
score from above without its text. A search scores the documents with the
highest bounds exactly, which shows what a document needs to be among the best.
Then it scores all others whose bound reaches that, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import in_small_batches, stored
from marketlens.llm.text import coded_words, flat_bytes, mix, text_slices, word_hashes

# How often a term must occur to be entered again.
FREQUENCIES = np.array([1, 2, 3, 5, 9, 17, 33])
PROBES = 4
BITS_PER_ENTRY = 8
LEAST_SLICES = 64
BLOCK_DOCS = 4096
BLOCK_BITS = 1 << 25
HELD_ENTRIES = 4 << 20
QUERY_BYTES = 4 << 20
FIRST_LOOK = 4

# Letters and digits, A-Z in lower case; a blank for every other ASCII character.
TERMS = np.full(256, 32, np.uint8)
TERMS[48:58] = np.arange(48, 58)
TERMS[65:91] = TERMS[97:123] = np.arange(97, 123)
TERMS[128:] = np.arange(128, 256)


def term_uses(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct terms, then (text, term number, occurrences) of every term in every text."""
    owner, coded = coded_words(TERMS[data], offsets)
    content, at = flat_bytes(coded.dictionary)
    hashes = word_hashes(content, at[:-1], at[1:])
    distinct = max(1, len(hashes))
    pairs, uses = np.unique(owner * distinct + coded.indices.to_numpy(), return_counts=True)
    return hashes, pairs // distinct, pairs % distinct, uses


def _slice_numbers(hashes: np.ndarray, level: int | np.ndarray, slices: int) -> np.ndarray:
    """The slices, one column per probe, of terms that reach a frequency level; ``slices`` is a power of two."""
    own = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level + 1).astype(np.uint64))
    step = (own >> np.uint64(32)) | np.uint64(1)
    return ((own[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(slices - 1)).astype(np.int64)


SIGNATURES = "slices int, ids binary, lengths binary, most binary, bits binary, terms binary, docs binary"
SIGNATURE_TYPES = pa.schema([("slices", pa.int32())] + [(n, pa.binary()) for n in ("ids", "lengths", "most", "bits", "terms", "docs")])


def _signature_rows(parts: list[tuple[np.ndarray, ...]]) -> Iterator[dict]:
    """Blocks of bit slices for documents given as (ids, lengths, most uses, entries, hashes and levels of the entries)."""
    ids, lengths, most, entries, hashes, levels = (np.concatenate(x) for x in zip(*parts))
    begin = np.cumsum(entries) - entries
    wanted = np.maximum(BITS_PER_ENTRY * entries, LEAST_SLICES)
    size = 1 << np.ceil(np.log2(wanted)).astype(np.int64)
    for slices in np.unique(size).tolist():
        alike = np.flatnonzero(size == slices)
        width = min(BLOCK_DOCS, max(8, BLOCK_BITS // slices))
        for at in range(0, len(alike), width):
            chosen = alike[at:at + width]
            count = entries[chosen]
            column = np.repeat(np.arange(len(chosen)), count)
            entry = np.repeat(begin[chosen] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            bits = np.zeros((slices, len(chosen)), bool)
            bits[_slice_numbers(hashes[entry], levels[entry], slices), column[:, None]] = True
            yield {
                "slices": slices, "ids": ids[chosen].tobytes(), "lengths": lengths[chosen].tobytes(),
                "most": most[chosen].tobytes(), "bits": np.packbits(bits, axis=1).tobytes(),
            }


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of all documents with a term, and in how many documents each term stands."""
    parts, held = [], 0
    for batch in batches:
        ids = batch.column(0)
        known, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy().astype("<i8")
        for start, stop, data, offsets in text_slices(batch.column(1)):
            hashes, text, term, uses = term_uses(data, offsets)
            if not len(text):
                continue
            lengths = np.bincount(text, uses, stop - start).astype("<i8")
            counted = np.bincount(term, minlength=len(hashes)).astype("<i8")
            yield pa.RecordBatch.from_pylist(
                [{"lengths": lengths[lengths > 0].tobytes(), "terms": hashes.tobytes(), "docs": counted.tobytes()}], SIGNATURE_TYPES
            )
            reached = np.searchsorted(FREQUENCIES, uses, side="right")
            most, entries = np.zeros(stop - start, "<i8"), np.bincount(text, reached, stop - start).astype(np.int64)
            np.maximum.at(most, text, uses)
            level = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
            ranked = (lengths > 0) & known[start:stop]
            owned = np.repeat(ranked[text], reached)
            parts.append((ids[start:stop][ranked], lengths[ranked], most[ranked], entries[ranked], np.repeat(hashes[term], reached)[owned], level[owned]))
            held += len(level)
            if held >= HELD_ENTRIES:
                yield from (pa.RecordBatch.from_pylist([row], SIGNATURE_TYPES) for row in _signature_rows(parts))
                parts, held = [], 0
    if parts:
        yield from (pa.RecordBatch.from_pylist([row], SIGNATURE_TYPES) for row in _signature_rows(parts))


def sign_documents(docs: DataFrame) -> DataFrame:
    """The search index of ``docs``: rows with bit slices of a block of documents, and rows with counts of terms."""
    return stored(in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(_sign, SIGNATURES), "signatures")


@dataclass
class Questions:
    """Queries as lists of numbered terms, and what scoring needs to know of the corpus."""

    terms: np.ndarray  # hashes in ascending order
    weights: np.ndarray
    listed: list[np.ndarray]  # term numbers of each query, with repeats
    corpus_docs: int
    corpus_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """The length norm of documents: 100 for one of average length."""
        factor = 75 * self.corpus_docs
        rows = lengths if lengths.max(initial=0) * factor < 2**63 else lengths.astype(object)
        return 25 + (rows * factor // self.corpus_terms).astype(np.int64)


def _gain(uses: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * uses // (1000 * uses + 8 * damping)


def upper_bounds(row: dict, asked: Questions) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's documents and, per query and document, a score that the true one never exceeds."""
    ids, lengths, most = (np.frombuffer(row[c], "<i8") for c in ("ids", "lengths", "most"))
    bits = np.frombuffer(row["bits"], np.uint8).reshape(row["slices"], -1)
    norm = asked.damping(lengths)
    bounds = np.zeros((len(asked.listed), len(ids)), np.int64)
    present, before = np.full((len(asked.terms), bits.shape[1]), 0xFF, np.uint8), np.zeros(len(ids), np.int64)
    for level, limit in enumerate([*(FREQUENCIES[1:] - 1), 2**31]):
        for probe in _slice_numbers(asked.terms, level, row["slices"]).T:
            present &= bits[probe]
        if not present.any():
            break
        held = np.unpackbits(present, axis=1, count=len(ids)).astype(np.float32)
        gain = _gain(np.minimum(limit, most), norm)
        for query, terms in enumerate(asked.listed):
            # Weights are below 2^17, so single precision adds up a hundred terms exactly; longer queries need double.
            kind = np.float32 if len(terms) <= 100 else np.float64
            bounds[query] += (asked.weights[terms].astype(kind) @ held[terms]).astype(np.int64) * (gain - before)
        before = gain
    return ids, bounds


FOUND = "query int, doc_id long, score long"


def _found(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query.astype(np.int32)), pa.array(ids.astype(np.int64)), pa.array(scores.astype(np.int64))], names=["query", "doc_id", "score"]
    )


def _highest_bounds(asked: Questions, k: int):
    """The ``k`` documents with the highest bounds for every query, in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = len(asked.listed)
        ids, scores = np.zeros((queries, 0), np.int64), np.zeros((queries, 0), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                new, bounds = upper_bounds(row, asked)
                scores = np.concatenate([scores, bounds], axis=1)
                ids = np.concatenate([ids, np.broadcast_to(new, bounds.shape)], axis=1)
                if scores.shape[1] > k:
                    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                    ids, scores = np.take_along_axis(ids, best, axis=1), np.take_along_axis(scores, best, axis=1)
        query, place = np.nonzero(scores)
        yield _found(query, ids[query, place], scores[query, place])

    return run


def _not_excluded(asked: Questions, needed: np.ndarray):
    """All documents whose bound reaches what their query needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, bounds = upper_bounds(row, asked)
                query, place = np.nonzero(bounds >= needed[:, None])
                yield _found(query, ids[place], bounds[query, place])

    return run


def _exact_scores(asked: Questions):
    """Scores of whole texts for the queries that each of them is a candidate of."""
    sizes = np.array([len(terms) for terms in asked.listed])
    flat, begin = np.concatenate(asked.listed), np.cumsum(sizes) - sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            for start, stop, data, offsets in text_slices(batch.column(1)):
                hashes, text, term, uses = term_uses(data, offsets)
                norm = asked.damping(np.bincount(text, uses, stop - start).astype(np.int64))
                place = np.minimum(np.searchsorted(asked.terms, hashes), len(asked.terms) - 1)
                known = (asked.terms[place] == hashes)[term]
                text, number, uses = text[known], place[term[known]], uses[known]
                gains = asked.weights[number] * _gain(uses, norm[text])
                cuts = np.searchsorted(text, np.arange(stop - start + 1))
                for i in range(stop - start):
                    own = np.zeros(len(asked.terms), np.int64)
                    own[number[cuts[i]:cuts[i + 1]]] = gains[cuts[i]:cuts[i + 1]]
                    queries = wanted[start + i].values.to_numpy()
                    scores = np.add.reduceat(own[flat], begin)[queries]
                    yield _found(queries, np.full(len(queries), ids[start + i]), scores)

    return run


def _rank(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.where(F.col("score") > 0).withColumn("rank", place).where(F.col("rank") <= k)


def _score_candidates(docs: DataFrame, candidates: DataFrame, asked: Questions, k: int) -> DataFrame:
    """The ``k`` best of the candidates by exact score.

    Candidates are stored first: Spark then knows their size and sends them to
    the documents if they are few, or joins both by a shuffle if not.
    """
    wanted = stored(candidates.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id")
    return _rank(texts.select("doc_id", "text", "queries").mapInArrow(_exact_scores(asked), FOUND), k)


def _read_questions(texts: list[str | None], index: DataFrame, corpus_docs: int, corpus_terms: int) -> Questions:
    """Number the terms that the corpus has and weight them by their rarity."""
    data, offsets = flat_bytes(pa.array(texts, pa.string()))
    hashes, text, term, uses = term_uses(data, offsets)
    terms = np.sort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for found, docs in zip(batch.column(0), batch.column(1)):
                found, docs = np.frombuffer(found.as_buffer(), np.uint64), np.frombuffer(docs.as_buffer(), "<i8")
                place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                same = terms[place] == found
                np.add.at(total, place[same], docs[same])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "docs"])

    docs = np.zeros(len(terms), np.int64)
    if len(terms):
        counts = index.where("terms is not null").select("terms", "docs").mapInArrow(count, "term long, docs long")
        for row in counts.groupBy("term").agg(F.sum("docs").alias("docs")).collect():  # one row per term of the queries
            docs[row["term"]] = row["docs"]
    weights = np.array([math.floor(1000 * math.log((2 * corpus_docs + 2) / (2 * n + 1))) for n in docs.tolist()], np.int64)
    # A term that no document has can only blur the bounds.
    number = np.cumsum(docs > 0) - 1
    place = np.searchsorted(terms, hashes)[term]
    listed = [np.repeat(number[place[mine]], uses[mine]) for i in range(len(texts)) for mine in (np.flatnonzero((text == i) & (docs[place] > 0)),)]
    return Questions(terms[docs > 0], weights[docs > 0], listed, corpus_docs, corpus_terms)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """The ``k`` best documents for every query.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    ``index`` comes from ``sign_documents`` and is made if absent. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by ``doc_id``, and documents
    without a common term are left out. Null texts have no terms. Documents without a
    ``doc_id`` count in the weights but are not ranked. Rows of ``docs`` that share
    an id are ranked one by one; equal rows of ``queries`` are asked once.

    Queries are read in groups of a few megabytes, and each group is searched by itself.
    """
    spark = docs.sparkSession
    index = sign_documents(docs) if index is None else index

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(r.as_buffer(), "<i8") for r in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([len(r) for r in rows], pa.int64()), pa.array([int(r.sum()) for r in rows], pa.int64())], names=["docs", "terms"])

    sizes = index.where("terms is not null").select("lengths").mapInArrow(measure, "docs long, terms long")
    corpus = sizes.agg(F.sum("docs"), F.sum("terms")).first()
    asked_rows = queries.select("item_id", "text").distinct()
    groups = max(1, -(-(asked_rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    blocks = index.where("bits is not null").select("slices", "ids", "lengths", "most", "bits")
    item_type = queries.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")]
    for group in range(groups):
        rows = asked_rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        asked = _read_questions([r["text"] for r in rows], index, corpus[0] or 0, corpus[1] or 0)
        rows, asked.listed = [r for r, t in zip(rows, asked.listed) if len(t)], [t for t in asked.listed if len(t)]
        if not rows:
            continue
        first = _rank(blocks.mapInArrow(_highest_bounds(asked, FIRST_LOOK * k), FOUND), FIRST_LOOK * k)
        needed = np.ones(len(rows), np.int64)
        for row in _score_candidates(docs, first, asked, k).where(F.col("rank") == k).collect():  # one row per query
            needed[row["query"]] = row["score"]
        best = _score_candidates(docs, blocks.mapInArrow(_not_excluded(asked, needed), FOUND), asked, k)
        items = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {item_type}")
        results.append(best.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
