"""How far the sources of a language differ in their words.

Every source of a language has a share for each common term, in billionths and
smoothed, so that all sums are whole numbers and exact. Two sources differ by
the sum, over all common terms, of the squared difference of their shares over
their sum.

Comparing all sources over all terms is work in three dimensions, so it is cut
into a cube: a task owns one cell, a block of sources against another block of
sources over one block of terms. Each slice of shares is sent to every cell
that needs it, cells give partial sums, and these are added up along the terms.
The memory of a task follows the size of a cell, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import in_small_batches, stored
from marketlens.llm.text import coded_words, text_slices

BLOCK_SOURCES = 64
BLOCK_TERMS = 4096
SLICE = 8 << 20

# A-Z in lower case, other letters as they are, and a blank for every other ASCII character.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term in each (lang, source), slice by slice."""
    for batch in batches:
        for start, stop, data, offsets in text_slices(batch.column("text"), SLICE):
            owner, coded = coded_words(LETTERS[data], offsets)
            distinct = len(coded.dictionary)
            pairs, uses = np.unique(owner * distinct + coded.indices.to_numpy(), return_counts=True)
            groups = pa.StructArray.from_arrays([batch.column(c).slice(start, stop - start) for c in ("lang", "source")], ["lang", "source"])
            keys = pa.array(map(str, groups.to_pylist())).dictionary_encode()
            group = keys.indices.to_numpy()
            example = np.zeros(len(keys.dictionary), np.int64)
            example[group] = np.arange(len(group))
            cells, cell = np.unique(group[pairs // max(distinct, 1)] * distinct + pairs % max(distinct, 1), return_inverse=True)
            of_group = groups.take(pa.array(example[cells // max(distinct, 1)]))
            yield pa.RecordBatch.from_arrays(
                [of_group.field("lang"), of_group.field("source"), coded.dictionary.take(pa.array(cells % max(distinct, 1))).cast(pa.string()),
                 pa.array(np.bincount(cell, uses, len(cells)).astype(np.int64)), pa.array(np.bincount(cell, minlength=len(cells)))],
                names=["lang", "source", "term", "uses", "docs"],
            )


def _share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (uses + 2) / (all_uses + 2 * terms)), in two steps that stay within 64 bits."""
    total = F.greatest(all_uses + 2 * terms, F.lit(1))
    first = (uses + 2) * 31250
    return 1 + _whole(first, total) * 32000 + _whole(first % total * 32000, total)


def _whole(a: Column, b: Column) -> Column:
    """Whole-number division."""
    return F.call_function("div", a, b)


def _compare_cell(cell: pa.Table) -> pa.Table:
    """Partial divergences between two blocks of sources over one block of terms."""
    rows = cell.to_pylist()
    shares = np.empty((len(rows), rows[0]["block_terms"]), np.int64)
    for row, share in zip(rows, shares):
        share[:] = row["unused_share"]
        for place, value in row["shares"] or ():
            share[place] = value
    low, high = rows[0]["low"], rows[0]["high"]
    left = [i for i, row in enumerate(rows) if row["source_block"] == low]
    right = left if low == high else [i for i, row in enumerate(rows) if row["source_block"] == high]
    other = shares[right]
    found = []
    for i in left:
        sums = ((shares[i] - other) ** 2 // (shares[i] + other)).sum(axis=1).tolist()
        for j, value in zip(right, sums):
            a, b = rows[i]["source"], rows[j]["source"]
            if a != b:
                found.append((a, b, value))
                if low != high:
                    found.append((b, a, value))
    source, item, value = zip(*found) if found else ((), (), ())
    return pa.table({
        "lang": pa.array([rows[0]["lang"]] * len(found), pa.string()), "source": pa.array(source, pa.string()),
        "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64()),
    })


def _blocks(size: Column, limit: int) -> Column:
    return F.greatest(F.ceil(size / limit), F.lit(1)).cast("long")


def _numbers(count: Column) -> Column:
    """Array of 0 to ``count`` - 1."""
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _pair_divergences(shares: DataFrame, sources: DataFrame, terms: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, computed cell by cell."""
    # Every source meets every block of terms, also those where it uses no term.
    sizes = terms.groupBy("lang", "term_block").agg(F.count(F.lit(1)).alias("block_terms"))
    packed = shares.groupBy("lang", "source", "term_block").agg(F.collect_list(F.struct("place", "share")).alias("pairs"))
    slices = (
        sources.withColumn("term_block", F.explode(_numbers(_blocks(F.col("terms"), BLOCK_TERMS))))
        .join(sizes, ["lang", "term_block"], "left").join(packed, ["lang", "source", "term_block"], "left")
    )
    blocks = _blocks(F.col("lang_sources"), BLOCK_SOURCES)
    cells = (
        slices.withColumn("source_block", F.pmod(F.xxhash64("source"), blocks))
        .withColumn("other", F.explode(_numbers(blocks)))
        .select(
            "lang", "source", "source_block", "term_block", F.least("source_block", "other").alias("low"),
            F.greatest("source_block", "other").alias("high"), F.coalesce("block_terms", F.lit(0)).alias("block_terms"),
            _share(F.lit(0), F.col("all_uses"), F.col("terms")).alias("unused_share"),
            F.transform("pairs", lambda x: F.array(x["place"], x["share"])).alias("shares"),
        )
    )
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_compare_cell, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the word use of all sources inside each language.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as the empty text. Terms are runs
    of letters, A-Z in lower case; characters beyond ASCII count as letters. A
    language keeps the terms that at least ``min_docs`` of its documents hold.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` the
    divergence of the source from every other source of its language, in part ``term``
    the ``top_terms`` terms that set it apart most from the whole language by being
    commoner. Ranks go from the highest value down, then by item.
    """
    filled = in_small_batches(docs).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(
        filled.mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")),
        "source-terms",
    )
    common = counts.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    common = stored(common.select("lang", "term", "lang_uses"), "common-terms")
    # Stored, so that Spark knows how small it is and need not gather a language in one task to join it.
    langs = stored(common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("lang_all_uses")), "languages")
    # Terms are numbered inside their block, which holds a bounded number of them.
    numbered = stored(
        common.join(langs, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), _blocks(F.col("terms"), BLOCK_TERMS)))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1),
        "numbered-terms",
    )
    used = counts.select("lang", "source", "term", "uses").join(numbered, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"))
    groups = filled.select("lang", "source").distinct()
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_sources"))
    sources = stored(
        groups.join(sizes, "lang").join(langs.select("lang", "terms"), "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "all_uses"]),
        "sources",
    )
    shares = used.join(sources.select("lang", "source", "all_uses"), ["lang", "source"]).select(
        "lang", "source", "term", "term_block", "place",
        _share(F.col("uses"), F.col("all_uses"), F.col("terms")).alias("share"),
        _share(F.col("lang_uses"), F.col("lang_all_uses"), F.col("terms")).alias("lang_share"),
    )
    gap = F.col("share") - F.col("lang_share")
    marks = shares.where(gap > 0).select(
        "lang", "source", F.col("term").alias("item"), _whole(gap * gap, F.col("share") + F.col("lang_share")).alias("value")
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _pair_divergences(shares, sources, numbered).select("*", F.lit("pair").alias("part"), place)
    terms = marks.select("*", F.lit("term").alias("part"), place).where(F.col("rank") <= top_terms)
    return pairs.select(columns).unionByName(terms.select(columns))
