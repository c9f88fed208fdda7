"""Language identification that labels spans of mixed-language text.

Every word gets a score for each language from the letter triples in it. The
script of its letters narrows the languages down first. A Viterbi pass over the
words then finds the best sequence of languages, where every change of
language costs a fixed penalty; single odd words do not break a span.

Some language always wins. Whether a text is in that language at all shows in its
fit, the mean log-probability of its letter triples, beside that of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import in_small_batches, stored, whole_row
from marketlens.llm.text import SPACES, binary_parts, flat_bytes, text_slices, word_spans

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
SLICE = 3 << 20
WORDS_AT_ONCE = 50_000
UNDETERMINED = "und"
FIT_DEVIATIONS = 4.0
LEAST_DEVIATION = 0.25
FIT_SLACK = 10.0

# First code point of each block of letters and its script; a block ends where the next begins.
SCRIPT_BLOCKS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
SCRIPTS = sorted({script for _, script in SCRIPT_BLOCKS})
BLOCK_STARTS = np.array([start for start, _ in SCRIPT_BLOCKS])
BLOCK_SCRIPTS = np.array([SCRIPTS.index(script) for _, script in SCRIPT_BLOCKS])

# Upper-case letters fold to lower case, white space to blanks.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[SPACES] = 32
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[0xC3:] = True
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of letter triples per language, and the languages of each script."""

    languages: list[str]
    triples: np.ndarray
    candidates: np.ndarray


def _ended(texts: pa.Array) -> pa.Array:
    """The texts with a line end behind each, so that neighbours in a batch do not touch."""
    whole = binary_parts(*flat_bytes(texts), pa.large_string())
    return pc.binary_join_element_wise(whole, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))


def _triples(data: np.ndarray) -> np.ndarray:
    """Table slot of the three bytes around every position."""
    wide = np.full(len(data) + 2, 32, np.uint32)
    wide[1:-1] = data
    three = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return three * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)


def _word_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Script of the first letter of every word; -1 for words without one."""
    letters = np.append(np.flatnonzero(LETTERS[data]), len(data))
    first = letters[np.searchsorted(letters, starts)]
    wide = np.zeros(len(data) + 4, np.int64)
    wide[:len(data)] = data
    a, b, c = wide[first], wide[first + 1] & 63, wide[first + 2] & 63
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c))
    script = BLOCK_SCRIPTS[np.searchsorted(BLOCK_STARTS, point, side="right") - 1]
    return np.where(first < ends, np.where(a < 0xF0, script, SCRIPTS.index("other")), -1)


def _labelled_sample(docs: DataFrame, sample_docs: int) -> DataFrame:
    """About ``sample_docs`` rows with a language and a text, with equal room for every language."""
    sizes = dict(docs.groupBy("lang").count().collect())
    rates = [F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, 1_000_000 * sample_docs // (len(sizes) * n)))]
    if sum(sizes.values()) <= sample_docs:
        return docs
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.create_map(*rates)[F.col("lang")])


def fit_language_model(labelled: DataFrame, sample_docs: int | None = None) -> LanguageModel:
    """Learn from all rows with a ``text`` and a ``lang``.

    For a quick trial, ``sample_docs`` says from about how many documents to learn instead,
    chosen by a hash of their ``doc_id``; rare languages are still learned from all of theirs.
    The result's size depends on the number of languages only.
    """
    labelled = labelled.where("lang is not null and text is not null")
    if sample_docs is not None:
        labelled = _labelled_sample(labelled, sample_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1)
            for lang in pc.unique(langs).to_pylist():
                own = sums.setdefault(lang, np.zeros(SLOTS + len(SCRIPTS), np.int64))
                for _, _, data, offsets in text_slices(_ended(pc.filter(texts, pc.equal(langs, lang))), SLICE):
                    data = FOLD[data]
                    own[:SLOTS] += np.bincount(_triples(data)[data != 32], minlength=SLOTS)
                    starts, ends, _ = word_spans(data, offsets)
                    scripts = _word_scripts(data, starts, ends)
                    own[SLOTS:] += np.bincount(scripts[scripts >= 0], minlength=len(SCRIPTS))
        for lang, own in sums.items():
            place = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(place), pa.string()), pa.array(place), pa.array(own[place])], names=["lang", "place", "n"]
            )

    counted = in_small_batches(labelled).select("text", "lang").mapInArrow(count, "lang string, place long, n long")
    # At most one row per language and table slot.
    sums = counted.groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((SLOTS + len(SCRIPTS), len(languages)))
    table[sums["place"], np.searchsorted(languages, sums["lang"])] = sums["n"]
    triples = table[:SLOTS] + 0.5
    scripts = table[SLOTS:]
    usual = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    usual[~usual.any(axis=1)] = True
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), usual)


def best_labels(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word, for texts that own the words between n + 1 offsets.

    Viterbi over all texts at once: step t handles the t-th word of every text
    that is long enough.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = offsets[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), side="left")
    value = np.zeros((len(first), scores.shape[1]), np.float32)
    came = np.zeros(len(scores), np.int32)
    switched = np.zeros(scores.shape, bool)
    for t, k in enumerate(active.tolist()):
        rows, now = first[:k] + t, value[:k]
        best = now.argmax(axis=1)
        jump = now[np.arange(k), best][:, None] - (penalty if t else 0)
        came[rows], switched[rows] = best, now < jump
        value[:k] = np.maximum(now, jump) + scores[rows]
    labels = np.zeros(len(scores), np.int64)
    state = value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        k = int(active[t])
        rows = first[:k] + t
        labels[rows] = state[:k]
        state[:k] = np.where(switched[rows, state[:k]], came[rows], state[:k])
    return labels


def _label_words(data: np.ndarray, offsets: np.ndarray, model: LanguageModel, penalty: float) -> tuple[np.ndarray, ...]:
    """(start, end, text, label, log-probability or NaN without a letter) of every word of a slice of texts."""
    folded = FOLD[data]
    starts, ends, owner = word_spans(folded, offsets)
    scripts = _word_scripts(folded, starts, ends)
    if not len(starts):
        return starts, ends, owner, starts, np.zeros(0)
    slots, edges = _triples(folded), np.stack([starts, ends], 1)
    sums = np.concatenate([
        np.add.reduceat(model.triples[slots[part[0, 0]:part[-1, 1] + 1]], (part - part[0, 0]).ravel(), axis=0)[::2]
        for part in np.split(edges, range(WORDS_AT_ONCE, len(edges), WORDS_AT_ONCE))
    ])
    sums[~model.candidates[scripts]] -= 1e4
    sums[scripts < 0] = 0
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    labels = best_labels(sums, bounds, penalty)
    return starts, ends, owner, labels, np.where(scripts >= 0, sums[np.arange(len(sums)), labels], np.nan)


def _identified(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple[np.ndarray, ...]:
    """(language, its share of the bytes in words, fit, letter triples that the fit is the mean of) of every text."""
    names = np.array([*model.languages, UNDETERMINED], object)
    lettered = np.array([LETTER.search(t) is not None for t in pc.fill_null(texts, "").to_pylist()], bool)
    parts = [[np.zeros(0, np.int64), *[np.zeros(0)] * 3]]
    for _, _, data, offsets in text_slices(_ended(texts), SLICE):
        starts, ends, owner, labels, log_p = _label_words(data, offsets, model, penalty)
        n, width, sizes = len(offsets) - 1, max(1, len(model.languages)), ends - starts
        shares = np.bincount(owner * width + labels, sizes, n * width).reshape(n, width)
        scored = ~np.isnan(log_p)
        triples = np.bincount(owner[scored], sizes[scored], n)
        fit = np.bincount(owner[scored], log_p[scored], n) / np.maximum(triples, 1)
        parts.append([shares.argmax(axis=1), shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1), fit, triples])
    chosen, score, fit, triples = map(np.concatenate, zip(*parts))
    known = lettered & (len(model.languages) > 0)
    return names[np.where(known, chosen, len(names) - 1)], np.where(known, score, 0.0), fit, triples


def identify_language(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """(lang_pred, score): the language of most of a text, and its share of the bytes in words.

    Null texts and texts without a letter give ``und`` and 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        lang, score, _, _ = _identified(texts, model, penalty)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return identify(text)


def language_fit(text: Column, model: LanguageModel) -> Column:
    """(lang_pred, score, fit, triples): as ``identify_language``, with the text's fit and the letter triples behind it."""

    @F.arrow_udf("lang_pred string, score double, fit double, triples double")
    def judge(texts: pa.Array) -> pa.Array:
        lang, *figures = _identified(texts, model, SWITCH_PENALTY)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), *map(pa.array, figures)], ["lang_pred", "score", "fit", "triples"]
        )

    return judge(text)


def lowest_fits(fits: DataFrame) -> DataFrame:
    """Per ``lang``, the fit that hardly any long text labelled with it falls below, from the ``fit`` of all texts."""
    spread = F.greatest(F.stddev_pop("fit"), F.lit(LEAST_DEVIATION))
    return fits.where("lang is not null and fit < 0").groupBy("lang").agg((F.avg("fit") - FIT_DEVIATIONS * spread).alias("lowest"))


def language_spans(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Spans of one language: an array of (start, end, lang), as byte positions in the text.

    White space between two spans belongs to neither. Texts without words have no spans.
    """

    @F.arrow_udf("array<struct<start:long,end:long,lang:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for _, _, data, offsets in text_slices(_ended(texts), SLICE):
            starts, ends, owner, labels, _ = _label_words(data, offsets, model, penalty)
            own: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
            if len(starts) and model.languages:
                new = np.append(True, (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1]))
                head = np.flatnonzero(new)
                for i, j in zip(head.tolist(), np.append(head[1:], len(new)).tolist()):
                    at = int(offsets[owner[i]])
                    own[owner[i]].append(
                        {"start": int(starts[i]) - at, "end": int(ends[j - 1]) - at, "lang": model.languages[labels[i]]}
                    )
            rows += own
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))

    return spans(text)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from a model that never saw the held-out third.

    A document is held out if crc32 of its id as text leaves 1 when divided by 3.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_known_languages(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """Documents that fit a language which makes up at least ``min_score`` of them, with all their columns.

    Learns from all documents that the table's own ``lang`` column names a language for; the column
    must exist. Short texts may fit worse, since they vary more. If no row has a language, nothing
    can be judged and all documents stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    # The limits come from the fits of all texts, which take long to work out, so these are kept.
    judged = stored(
        in_small_batches(docs).select(whole_row(docs).alias("doc"), language_fit(F.col("text"), model).alias("found")), "language-fits"
    )
    lowest = lowest_fits(judged.select("doc.lang", "found.fit"))
    least = F.col("lowest") - FIT_SLACK / F.sqrt(F.greatest("found.triples", F.lit(1.0)))
    known = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= min_score) & (F.col("found.fit") >= least)
    # One row per language.
    return judged.join(F.broadcast(lowest), F.col("found.lang_pred") == F.col("lang")).where(known).select("doc.*")
