"""Removal of text that an earlier document already holds, at byte level.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Sending every such string through a shuffle would
cost many times the corpus, so the job narrows the search first:

1. Every window of ``length`` bytes has an anchor, the smallest hash among the
   short grams inside it. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so only runs of windows are exchanged, about one
   for every seventeen bytes. Runs whose anchor occurs in one document only
   are finished.
2. The text around the remaining runs is gathered by anchor. A run whose whole
   text also stands in an earlier document is covered at once; every task looks
   for such copies before it sends text, so a passage that very many documents
   share travels once per task. Suffix sorting by bucket-pointer refinement
   finds the equal windows of all others.
3. The covered spans return to their documents.

Runs and spans travel as packed arrays, one row for many of them. In the first
step a map task looks for anchors that repeat within it and marks them there.
Documents meet their runs and spans in joins; their texts are exchanged compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import in_small_batches, shuffle_parts
from marketlens.llm.suffix_buckets import substring_classes
from marketlens.llm.text import mix, sliding, slices, text_slices, word_hashes

LENGTH = 50
GRAM = 16
MAX_WINDOWS = 512
FLUSH_BYTES = 12 << 20
COMPARED_BYTES = 2 << 20
BUCKET_BYTES = 5 << 18
ANCHOR_BYTES = 3
MAX_SHRINK = 8


def _compressed(texts: pa.Array) -> pa.Array:
    """Every text as a Zstandard frame after a ``z``, or as it is after a ``t``.

    Texts that shrink to less than an eighth stay as they are, so that a batch of
    bounded size holds a bounded amount of text.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = []
    for text in texts.cast(pa.large_binary()):
        whole = text.as_py()
        frame = pack(whole or b"")
        small = len(frame) < len(whole or b"") <= MAX_SHRINK * len(frame)
        rows.append(None if whole is None else b"z" + frame if small else b"t" + whole)
    return pa.array(rows, pa.binary())


def _whole_texts(compressed: pa.Array) -> Iterator[bytes | None]:
    """The texts that ``_compressed`` was given, one at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for row in compressed:
        sent = row.as_py()
        yield sent and (unpack(sent[1:]) if sent[:1] == b"z" else sent[1:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (document, first window, windows, anchor).

    First windows count from the start of their document.
    """
    sizes = np.diff(offsets)
    if len(data) < length or not (sizes >= length).any():
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    eight = sliding(data)
    grams = mix(eight[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + eight[8:len(data) - GRAM + 9])
    anchors = _smallest(grams, length - GRAM + 1)
    last = np.repeat(offsets[1:] - length, sizes)[:len(anchors)]
    place = np.arange(len(anchors))
    valid = place <= last
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~valid[:-1]
    heads = np.flatnonzero(new & valid)
    cuts = np.flatnonzero(new | ~valid)
    ends = np.append(cuts, len(anchors))[np.searchsorted(cuts, heads, side="right")]
    counts = ends - heads
    if (counts > MAX_WINDOWS).any():  # periodic text has one anchor throughout
        pieces = -(-counts // MAX_WINDOWS)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        left = np.repeat(counts, pieces) - step * MAX_WINDOWS
        heads, counts = np.repeat(heads, pieces) + step * MAX_WINDOWS, np.minimum(left, MAX_WINDOWS)
    owner = np.searchsorted(offsets, heads, side="right") - 1
    return owner, heads - offsets[owner], counts, anchors[heads]


def _pack(values: np.ndarray, kind: str) -> bytes:
    """Bytes of an integer array, plane by plane, so that the high zeros compress."""
    return values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _pack_anchors(anchors: np.ndarray) -> bytes:
    """The low 24 bits. A bucket holds some 70,000 runs, so few differ in all but these; step 2 compares the text."""
    return _pack(anchors & np.uint64(0xFFFFFF), "<u4")[:ANCHOR_BYTES * len(anchors)]


def _unpack_anchors(packed: bytes) -> np.ndarray:
    return _unpack(packed + bytes(len(packed) // ANCHOR_BYTES), "<u4")


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(packed, np.uint8).reshape(width, -1).T.copy().reshape(-1).view(kind)


PACKED = "bucket long, known boolean, docs binary, starts binary, counts binary, anchors binary"


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_PACKED_TYPES = pa.schema(
    [("bucket", pa.int64()), ("known", pa.bool_()), ("docs", pa.binary()), ("starts", pa.binary()),
     ("counts", pa.binary()), ("anchors", pa.binary())]
)


def _packed_runs(bucket: int, known: bool, docs, starts, counts, anchors) -> dict:
    """One row for runs ordered by document; ids and starts are kept as steps."""
    steps = np.diff(docs, prepend=0)
    return {
        "bucket": bucket, "known": known, "docs": _pack(steps, "<i8"), "starts": _pack(starts, "<u4"),
        "counts": _pack(counts, "<u2"), "anchors": _pack_anchors(anchors),
    }


def _shared_anchors(docs: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by (anchor, document); whether each row's anchor has two documents; first rows of anchors."""
    order = np.lexsort((docs, anchors))
    d, a = docs[order], anchors[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(a)))
    shared = np.repeat(d[first] != d[first + size - 1], size) if len(a) else np.zeros(0, bool)
    head = np.zeros(len(a), bool)
    head[first] = True
    return order, shared, head


def _send_runs(buckets: int, length: int):
    """Map side of step 1: runs by anchor bucket; anchors shared inside the task go once."""

    def flush(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, starts, counts, anchors = (np.concatenate(x) for x in zip(*parts))
        order, shared, head = _shared_anchors(docs, anchors)
        known, sent = np.zeros(len(docs), bool), np.zeros(len(docs), bool)
        known[order], sent[order] = shared, head | ~shared
        bucket = (anchors >> np.uint64(32)) % np.uint64(buckets)
        rows = []
        for flag, chosen in ((False, sent), (True, known)):
            picked = np.flatnonzero(chosen)
            picked = picked[np.lexsort((starts[picked], docs[picked], bucket[picked]))]
            cuts = np.searchsorted(bucket[picked], np.arange(buckets + 1))
            rows += [
                _packed_runs(b, flag, docs[p], starts[p], counts[p], anchors[p])
                for b in range(buckets) if len(p := picked[cuts[b]:cuts[b + 1]])
            ]
        return _rows(rows, _PACKED_TYPES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, stop, data, offsets in text_slices(batch.column(1)):
                owner, first, counts, anchors = window_runs(data, offsets, length)
                parts.append((ids[start:stop][owner], first, counts, anchors))
                size += len(data)
                if size >= FLUSH_BYTES:
                    yield flush(parts)
                    parts, size = [], 0
        if parts:
            yield flush(parts)

    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one bucket at a time, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[0].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


FLAGGED = "doc_id long, bucket long, starts binary, counts binary"


def _flag_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce side of step 1: the runs whose anchor occurs in two documents, by document."""
    for table in _by_bucket(batches):
        rows = table.to_pylist()
        docs = np.concatenate([np.cumsum(_unpack(r["docs"], "<i8")) for r in rows])
        starts = np.concatenate([_unpack(r["starts"], "<u4") for r in rows])
        counts = np.concatenate([_unpack(r["counts"], "<u2") for r in rows])
        anchors = np.concatenate([_unpack_anchors(r["anchors"]) for r in rows])
        known = np.concatenate([np.full(len(r["starts"]) // 4, r["known"]) for r in rows])
        order, shared, _ = _shared_anchors(docs, anchors)
        order = order[shared | known[order]]
        order = order[np.lexsort((starts[order], docs[order]))]
        docs, starts, counts = docs[order], starts[order], counts[order]
        if not len(docs):
            continue
        # A run that the map side knew of may also have been sent to find others.
        fresh = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1]))
        docs, starts, counts = docs[fresh], starts[fresh], counts[fresh]
        cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])), len(docs))
        at = pa.array(cuts * 4, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, rows[0]["bucket"])),
             _binaries(starts.astype("<u4"), cuts * 4), _binaries(counts.astype("<u2"), cuts * 2)],
            names=["doc_id", "bucket", "starts", "counts"],
        )


def _binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary array whose values are the given byte ranges of a NumPy array."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())]
    )


CONTEXTS = "bucket long, docs binary, starts binary, counts binary, text binary"
_CONTEXT_TYPES = pa.schema(
    [("bucket", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("counts", pa.binary()), ("text", pa.binary())]
)


def _spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many ranges, one after another."""
    ends = np.cumsum(sizes)
    step = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    if len(step):
        step[0] = starts[0]
        step[ends[:-1]] = starts[1:] - (starts[:-1] + sizes[:-1]) + 1
    return data[np.cumsum(step, out=step)]


def _later_copies(docs: np.ndarray, text: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the same bytes also stand in a document with a smaller id."""
    hashes = word_hashes(text, begin, begin + sizes)
    order = np.lexsort((docs, hashes))
    head = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)) if len(order) else order
    first = np.repeat(order[head], np.diff(np.append(head, len(order))))
    possible = (docs[order] > docs[first]) & (sizes[order] == sizes[first])
    rows, first = order[possible], first[possible]
    later = np.zeros(len(docs), bool)
    for a, b in slices(sizes[rows], COMPARED_BYTES):
        mine, other = (_spans(text, begin[x[a:b]], sizes[rows[a:b]]) for x in (rows, first))
        ends = np.cumsum(sizes[rows[a:b]])
        later[rows[a:b]] = np.add.reduceat(mine != other, ends - sizes[rows[a:b]]) == 0
    return later


def _send_contexts(length: int, ids_at: int, texts_at: int):
    """Map side of step 2: the text around flagged runs, by anchor bucket.

    Ids and compressed texts stand in the given columns, the flagged runs in the last one.
    Copies of an earlier document's run go without their text.
    """

    def contexts(ids, data, offsets, flags) -> tuple[np.ndarray, ...] | None:
        owner, bucket, starts, counts = [], [], [], []
        for i, found in enumerate(flags):
            for f in found or ():
                s = np.frombuffer(f["starts"], "<u4")
                owner.append(np.full(len(s), i))
                bucket.append(np.full(len(s), f["bucket"]))
                starts.append(s.astype(np.int64))
                counts.append(np.frombuffer(f["counts"], "<u2").astype(np.int64))
        if not owner:
            return None
        owner, bucket, starts, counts = map(np.concatenate, (owner, bucket, starts, counts))
        return ids[owner], bucket, starts, counts, _spans(data, offsets[owner] + starts, counts + length - 1)

    def flush(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, bucket, starts, counts, text = (np.concatenate(x) for x in zip(*parts))
        sizes = counts + length - 1
        begin = np.cumsum(sizes) - sizes
        copied = _later_copies(docs, text, begin, sizes)
        order = np.lexsort((docs, copied, bucket))
        packer = zstandard.ZstdCompressor(level=1)  # text shrinks far more than under Spark's own compression
        key = 2 * bucket[order] + copied[order]
        cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)).tolist()
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            own = order[a:b]
            rows.append({
                "bucket": int(bucket[own[0]]), "docs": _pack(np.diff(docs[own], prepend=0), "<i8"),
                "starts": _pack(starts[own], "<u4"), "counts": _pack(counts[own], "<u2"),
                "text": b"" if copied[own[0]] else packer.compress(_spans(text, begin[own], sizes[own]).tobytes()),
            })
        return _rows(rows, _CONTEXT_TYPES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids, flags = batch.column(ids_at).fill_null(0).to_numpy(), batch.column(batch.num_columns - 1)
            texts = pa.array(_whole_texts(batch.column(texts_at)), pa.large_binary())
            for start, stop, data, offsets in text_slices(texts):
                found = contexts(ids[start:stop], data, offsets, flags[start:stop].to_pylist())
                if found:
                    parts.append(found)
                    size += len(found[-1])
                if size >= FLUSH_BYTES:
                    yield flush(parts)
                    parts, size = [], 0
        if parts:
            yield flush(parts)

    return run


COVERED = "doc_id long, starts binary, ends binary"


def _covered_spans(docs, starts, counts, text, length) -> tuple[np.ndarray, ...]:
    """Spans (document, start, end) whose every window also starts in an earlier document."""
    if not len(docs):
        return docs, starts, starts
    sizes = counts + length - 1
    begin = np.cumsum(sizes) - sizes
    first = np.cumsum(counts) - counts
    window = np.arange(counts.sum()) - np.repeat(first, counts)
    run = np.repeat(np.arange(len(counts)), counts)
    classes = substring_classes(text, begin[run] + window, length)
    lowest = np.full(int(classes.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, classes, docs[run])
    hit = lowest[classes] < docs[run]
    # Neighbouring hits of one run make one span.
    opens = hit & ~np.append(False, hit[:-1] & (run[1:] == run[:-1]))
    closes = hit & ~np.append(hit[1:] & (run[1:] == run[:-1]), False)
    a, b = np.flatnonzero(opens), np.flatnonzero(closes)
    return docs[run[a]], starts[run[a]] + window[a], starts[run[b]] + window[b] + length


def _find_covered(length: int):
    """Reduce side of step 2: suffix sorting inside each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_bucket(batches):
            # Runs sent without text come first; they are known to be covered.
            rows = sorted(table.to_pylist(), key=lambda r: len(r["text"]) > 0)
            known = sum(len(r["starts"]) // 4 for r in rows if not r["text"])
            docs = np.concatenate([np.cumsum(_unpack(r["docs"], "<i8")) for r in rows])
            starts = np.concatenate([_unpack(r["starts"], "<u4") for r in rows]).astype(np.int64)
            counts = np.concatenate([_unpack(r["counts"], "<u2") for r in rows]).astype(np.int64)
            unpack = zstandard.ZstdDecompressor().decompress
            text = np.frombuffer(b"".join(unpack(r["text"]) for r in rows if r["text"]), np.uint8)
            sizes = counts + length - 1
            begin = np.cumsum(sizes[known:]) - sizes[known:]
            copied = np.append(np.ones(known, bool), _later_copies(docs[known:], text, begin, sizes[known:]))
            left = np.flatnonzero(~copied)
            text = _spans(text, begin[left - known], sizes[left])
            found = _covered_spans(docs[left], starts[left], counts[left], text, length)
            whole = docs[copied], starts[copied], starts[copied] + sizes[copied]
            docs, starts, ends = (np.concatenate(x) for x in zip(whole, found))
            if not len(docs):
                continue
            order = np.lexsort((starts, docs))
            docs, starts, ends = docs[order], starts[order], ends[order]
            cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])), len(docs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[cuts[:-1]]), _binaries(starts.astype("<u4"), cuts * 4), _binaries(ends.astype("<u4"), cuts * 4)],
                names=["doc_id", "starts", "ends"],
            )

    return run


def merged_spans(found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes that the given packed spans cover."""
    if not found:
        none = np.zeros(0, np.int64)
        return none, none
    starts = np.concatenate([np.frombuffer(f["starts"], "<u4") for f in found]).astype(np.int64)
    ends = np.concatenate([np.frombuffer(f["ends"], "<u4") for f in found]).astype(np.int64)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _with_repeats(docs: DataFrame, length: int) -> DataFrame:
    """The input rows as columns ``c0``, ``c1`` and so on, their texts compressed, with
    ``_repeats``: packed spans that earlier documents hold, or null.
    """
    spark = docs.sparkSession
    parts = shuffle_parts(spark)
    ids_at, texts_at = docs.columns.index("doc_id"), docs.columns.index("text")
    # Plain names while joined, so that no name of the documents can clash.
    plain = in_small_batches(docs).toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key = F.col(f"c{ids_at}") == F.col("doc_id")
    texts = plain.select(F.col(f"c{ids_at}").alias("doc_id"), F.col(f"c{texts_at}").alias("text"))
    # A bucket is sorted in memory, one at a time, so their number follows the size of the texts.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    flagged = (
        texts.where("doc_id is not null and octet_length(text) >= %d" % length)
        .mapInArrow(_send_runs(buckets, length), PACKED)
        .repartition(parts, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_flag_runs, FLAGGED)
        .groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "starts", "counts")).alias("flags"))
    )
    sent = plain.withColumn(f"c{texts_at}", F.arrow_udf(_compressed, "binary")(f"c{texts_at}"))
    found = (
        # Joined with all columns, like the result below, so that Spark shuffles the texts once for both.
        sent.join(flagged.hint("shuffle_hash"), key, "left")
        .mapInArrow(_send_contexts(length, ids_at, texts_at), CONTEXTS)
        .repartition(parts, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_find_covered(length), COVERED)
        .groupBy("doc_id").agg(F.collect_list(F.struct("starts", "ends")).alias("_repeats"))
    )
    return sent.join(found.hint("shuffle_hash"), key, "left").drop("doc_id")


def _cut(text: bytes, found: list[dict] | None) -> tuple[bytes, int, int]:
    """The text without the covered spans, the bytes removed and the spans removed."""
    starts, ends = merged_spans(found)
    if not len(starts):
        return text, 0, 0
    edges = [0, *np.stack([starts, ends], 1).reshape(-1).tolist(), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(text) - len(kept), len(starts)


def repeat_summary(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A null text counts as empty. Texts shorter than ``length`` bytes lose
    nothing. Rows that share an id count as one document: they lose what
    documents with smaller ids hold, never what they share with each other.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def summary(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(_whole_texts(texts), repeats):
            whole = text or b""
            kept, removed, spans = _cut(whole, found.as_py())
            rows.append((len(whole), removed, spans, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )

    joined = _with_repeats(docs.select("doc_id", "text"), length)
    return joined.select(F.col("c0").alias("doc_id"), summary("c1", "_repeats").alias("s")).select("doc_id", "s.*")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated text cut out; all columns and rows stay.

    A cut can fall inside a character, since matches are judged on bytes; what
    is left of such a character goes as well. A null text stays null, and rows
    without a ``doc_id`` stay whole.
    """

    @F.arrow_udf("string")
    def rest(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        cut = []
        for whole, found in zip(_whole_texts(texts), repeats):
            cut.append(None if whole is None else _cut(whole, found.as_py())[0].decode("utf-8", "ignore"))
        return pa.array(cut, pa.string())

    joined = _with_repeats(docs, length)
    rows = joined.withColumn(f"c{docs.columns.index('text')}", rest(f"c{docs.columns.index('text')}", "_repeats"))
    return rows.drop("_repeats").toDF(*docs.columns)
