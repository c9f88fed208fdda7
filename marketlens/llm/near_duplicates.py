"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits. Equal fingerprints are collapsed first, so copies never
meet in pairs. Fingerprints that agree in two of ``max_bits + 2`` blocks of
bits are compared (links that close always agree in two). There, a table of
distances to reference fingerprints rules out most pairs: by the triangle
inequality two fingerprints are at least as far apart as their distances to
any reference differ. Only survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.storage import in_small_batches, stored, whole_row

HASH_SEED = 42
PIVOTS = 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one lower-cased text: the majority of its shingles' XXH64 bits."""
    words = text.split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())], "<u8"
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer; null and wordless texts give 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in lowered), np.uint64, len(lowered))
        return pa.array(values.view(np.int64))

    return prints(text)


def _blocks(max_bits: int) -> list[int]:
    """Masks of the bit blocks, and their pairs as masks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    single = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(single, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _close_pairs(
    keys: np.ndarray, prints: np.ndarray, max_bits: int, pivots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs with equal keys (sorted) and fingerprints at most ``max_bits`` apart."""
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    rows, shift = np.arange(len(keys)), 1
    while True:
        rows = rows[:np.searchsorted(rows, len(keys) - shift)]
        rows = rows[keys[rows] == keys[rows + shift]]
        if not len(rows):
            return
        near = rows[np.abs(table[rows] - table[rows + shift]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + shift]) <= max_bits]
        if len(near):
            yield near, near + shift
        shift += 1


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left`` and ``right``; every row points to its group's first row."""
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root != root[root]).any():
            root = root[root]


def _links_in_blocks(max_bits: int, pivots: np.ndarray):
    """For rows sorted by key: one link from each row to the first row of its group."""

    def find(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(keys))
        for left, right in _close_pairs(keys, prints, max_bits, pivots):
            root = _merge(root, left, right)
        moved = np.flatnonzero(root != np.arange(len(keys)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[moved].view(np.int64)), pa.array(prints[root[moved]].view(np.int64))],
            names=["node", "other"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if done:
                yield find(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield find(keys, prints)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 3, pivots: int = PIVOTS) -> DataFrame:
    """Links (node, other) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one column ``print`` of distinct 64-bit integers. Groups of
    close fingerprints come back as stars, never as all their pairs.
    """
    references = np.random.default_rng(HASH_SEED).integers(0, 2**64, pivots, np.uint64)
    keys = [
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(_signed(mask)))) for i, mask in enumerate(_blocks(max_bits))
    ]
    return (
        prints.select(F.explode(F.array(*keys)).alias("key"), "print")
        .repartition("key")
        .sortWithinPartitions("key", "print")
        .mapInArrow(_links_in_blocks(max_bits, references), "node long, other long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id in the group. Null, empty and
    wordless texts have fingerprint 0 and are grouped like any other. Texts are
    read whole. Rows with a null id get a group id from the other rows, if any.
    """
    prints = stored(
        in_small_batches(docs).select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("print")),
        "fingerprints",
    )
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(firsts.select("print"), max_bits))
    placed = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(lowest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep, of every group of near-duplicate documents, the one with the smallest ``doc_id``.

    Of rows that share that id one stays. A row without an id stays if no row of its group
    has one, and one such row stays of every group.
    """
    # Row numbers can change when a plan runs again, so they are written with the rows.
    rows = stored(docs.select(whole_row(docs).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.coalesce("doc.doc_id", F.lit(0)).alias("id"), "row")
    groups = near_duplicate_groups(rows.select(key.alias("key"), "doc.text"), shingle_words, max_bits, id_column="key")
    firsts = groups.where("doc_id = component_id").select("doc_id.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")
