"""Quality rules: base rules on repetition, and distance from what a language looks like.

The second rule compares two histograms of a document with those of its
language: the kinds of its characters, and its common words beside all its other
words. The distance is Jensen-Shannon's, between 0 and 1. Histograms of short
documents stray further by chance, so the largest distance allowed shrinks with
the length.

The table itself shows what its languages look like: its ``lang`` column names them,
their common words are those that most documents use, and their profiles are sums
over all documents that pass the base rules. Documents without a language
get one if they use enough function words of a few large languages. Documents whose
language has no profile are judged by the base rules alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import in_small_batches, whole_row
from marketlens.llm.text import mix, text_slices, word_hashes, word_spans

# Frequent function words, by which documents without a language get one.
FUNCTION_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec",
}
FUNCTION_SHARE = 0.15
COMMON_WORDS = 30
COMMON_SHARE = 0.1
HELD_WORDS = 100_000  # counts that a task gathers before it hands them on
MIN_DOCS = 20
KINDS = ["lower", "upper", "digit", "space", "stop", "symbol", "other"]
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.20


@dataclass(frozen=True)
class DivergenceRule:
    """Largest distances from the language profile.

    A document of n characters may be ``max_kind_distance + kind_slack / sqrt(n)`` away,
    and one of n words ``max_word_distance + word_slack / sqrt(n)``.
    """

    max_kind_distance: float = 0.10
    kind_slack: float = 3.0
    max_word_distance: float = 0.17
    word_slack: float = 1.6


def _kind_table() -> np.ndarray:
    kinds = np.full(256, KINDS.index("symbol"))
    kinds[128:192] = -1  # inside a character
    kinds[192:] = KINDS.index("other")
    kinds[[*range(9, 14), 32]] = KINDS.index("space")
    kinds[[ord(c) for c in ".,;:'\"-?"]] = KINDS.index("stop")
    kinds[48:58] = KINDS.index("digit")
    kinds[65:91] = KINDS.index("upper")
    kinds[97:123] = KINDS.index("lower")
    return kinds


KIND_OF = _kind_table()
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
# Columns that add up a byte histogram to character kinds, then to symbols.
ADD_UP = np.stack([*(KIND_OF == k for k in range(len(KINDS))), SYMBOL], axis=1).astype(np.int64)


class WordLists:
    """A list of words for each of some languages, looked up by hash."""

    def __init__(self, words: dict[str, list[str]]):
        self.languages = sorted(words)
        self.width = max(map(len, words.values()), default=0)
        numbers = {}
        for k, lang in enumerate(self.languages):
            for i, word in enumerate(words[lang]):
                numbers |= {(k, form): i for form in (word, word.capitalize(), word.upper()) if (k, form) not in numbers}
        data = np.frombuffer(" ".join(form for _, form in numbers).encode(), np.uint8)
        starts, ends, _ = word_spans(data, np.array([0, len(data)]))
        keys = self._keys(word_hashes(data, starts, ends), np.array([k for k, _ in numbers], np.int64))
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], np.array(list(numbers.values()), np.int64)[order]

    @staticmethod
    def _keys(hashes: np.ndarray, language: np.ndarray) -> np.ndarray:
        return mix(hashes + language.astype(np.uint64))

    def count(self, hashes: np.ndarray, owner: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Per text, how often each word of its language's list occurs, and last all its other words."""
        number = np.full(len(hashes), self.width)
        if len(self.keys):
            keys = self._keys(hashes, language[owner])
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            number = np.where(self.keys[place] == keys, self.numbers[place], self.width)
        row = self.width + 1
        return np.bincount(owner * row + number, minlength=len(language) * row).reshape(-1, row)


KNOWN = WordLists({lang: line.split() for lang, line in FUNCTION_WORDS.items()})


@dataclass(frozen=True)
class LanguageProfiles:
    """Common words of every language, and its shares of character kinds and of words."""

    words: WordLists
    kinds: np.ndarray
    common: np.ndarray


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the words inside five-word windows that occur twice or more in it."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(texts, np.int64)
    keys = owner[:n].astype(np.uint64)
    for i in range(WINDOW):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n])
    whole = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    order = whole[np.argsort(keys[whole], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + WINDOW, -1)
    return np.bincount(owner[np.cumsum(steps[:-1]) > 0], minlength=texts)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _measure(
    data: np.ndarray, offsets: np.ndarray, langs: pa.Array, lists: WordLists
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Base figures, character-kind counts, word counts and language numbers of a slice of texts.

    The number is -1 for a language without a list. The last word count is that of
    all words that are not common.
    """
    n = len(offsets) - 1
    bounds = list(zip(offsets.tolist(), offsets[1:].tolist()))
    added = np.array([np.bincount(data[a:b], minlength=256) for a, b in bounds]) @ ADD_UP
    kinds = added[:, :-1]
    starts, ends, owner = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    if langs.null_count:
        langs = pc.coalesce(langs, _likely_languages(hashes, owner, n))
    language = pc.fill_null(pc.index_in(langs, pa.array(lists.languages, pa.string())), -1).to_numpy().astype(np.int64)
    raw = data.tobytes()
    figures = {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": kinds.sum(axis=1) - kinds[:, KINDS.index("space")],
        "n_symbols": added[:, -1],
        "n_dup_lines": np.array([_repeated_lines(raw[a:b]) for a, b in bounds], np.int64),
        "n_repeat_words": _repeated_words(hashes, owner, n),
    }
    return figures, kinds, lists.count(hashes, owner, language), language


def _likely_languages(hashes: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The language whose function words each text uses most, or null if it uses few."""
    shares = np.stack([
        1 - _shares(KNOWN.count(hashes, owner, np.full(texts, k)))[:, -1] for k in range(len(KNOWN.languages))
    ], axis=1)
    return pa.array(np.array(KNOWN.languages, object)[shares.argmax(axis=1)], pa.string(), mask=shares.max(axis=1) < FUNCTION_SHARE)


def _base_failed(figures: dict[str, np.ndarray]) -> np.ndarray:
    n = figures["n_words"]
    return (n < MIN_WORDS) | (100 * figures["n_repeat_words"] > round(100 * MAX_REPEATED) * n)


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words that most documents of a language use, for languages with ``MIN_DOCS`` documents or more.

    They are counted in all documents of each language. Languages written without
    blanks may have none. The function words of large languages stand in for languages
    that no row names.
    """
    sizes = dict(docs.where("lang is not null").groupBy("lang").count().where(F.col("count") >= MIN_DOCS).collect())
    if not sizes:
        return {lang: line.split() for lang, line in FUNCTION_WORDS.items()}

    def as_rows(found: Counter[tuple[str, bytes]]) -> pa.RecordBatch:
        langs, words = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(found.values(), pa.int64())],
            names=["lang", "word", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, bytes]] = Counter()
        for batch in batches:
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                found.update((lang, word) for word in set((text or "").lower().encode().split()))
            if len(found) > HELD_WORDS:
                yield as_rows(found)
                found = Counter()
        yield as_rows(found)

    totals = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    named = docs.where(totals[F.col("lang")].isNotNull())
    counted = in_small_batches(named).select("text", "lang").mapInArrow(count, "lang string, word binary, n long")
    # A text has few words that a tenth of all documents share, so few rows are left.
    usual = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= F.lit(COMMON_SHARE) * totals[F.col("lang")])
    words: dict[str, list[tuple[int, bytes]]] = {lang: [] for lang in sizes}
    for lang, word, n in usual.collect():
        words[lang].append((-n, bytes(word)))
    return {lang: [word.decode() for _, word in sorted(own)[:COMMON_WORDS]] for lang, own in words.items()}


def language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Character-kind and word histograms of every language, over all documents.

    Every document that passes the base rules counts alike, whatever its length.
    The result has a few dozen numbers for each language. Languages of which no document
    passes get even histograms.
    """
    lists = WordLists(common_words(docs))
    width = len(KINDS) + lists.width + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(lists.languages), width))
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(0)):
                figures, kinds, words, language = _measure(data, offsets, batch.column(1)[start:stop], lists)
                good = ~_base_failed(figures) & (language >= 0)
                shares = np.hstack([_shares(kinds[good]), _shares(words[good])])
                np.add.at(total, language[good], shares)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "amount"])

    added = in_small_batches(docs).select("text", "lang").mapInArrow(add_up, "place long, amount double")
    total = np.zeros(len(lists.languages) * width)
    for place, amount in added.groupBy("place").agg(F.sum("amount")).collect():
        total[place] = amount
    total = total.reshape(-1, width)
    return LanguageProfiles(lists, _shares(total[:, :len(KINDS)]), _shares(total[:, len(KINDS):]))


def _shares(counts: np.ndarray) -> np.ndarray:
    """Rows as shares of their sum; an empty row is spread evenly."""
    total = counts.sum(axis=1, keepdims=True)
    return np.where(total > 0, counts / np.maximum(total, 1e-300), 1 / counts.shape[1])


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between the rows of two arrays of shares."""
    middle = (p + q) / 2

    def relative(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.maximum((relative(p) + relative(q)) / 2, 0))


def quality_verdict(
    text: Column, lang: Column, profiles: LanguageProfiles, rule: DivergenceRule = DivergenceRule()
) -> Column:
    """Figures and verdict for a text column and its languages, as one struct.

    A null text has no words and fails. The distances are null for a language without a profile.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = ", ".join(f"{c} long" for c in counts)

    @F.arrow_udf(f"{fields}, base_failed boolean, kept boolean, kind_distance double, word_distance double")
    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts: list[list[np.ndarray]] = []
        for start, stop, data, offsets in text_slices(texts):
            figures, kinds, words, language = _measure(data, offsets, langs[start:stop], profiles.words)
            known = language >= 0
            far_kind, far_word = np.full((2, len(known)), np.nan)
            far_kind[known] = jensen_shannon(_shares(kinds[known]), profiles.kinds[language[known]])
            far_word[known] = jensen_shannon(_shares(words[known]), profiles.common[language[known]])
            failed = _base_failed(figures)
            odd = far_kind > rule.max_kind_distance + rule.kind_slack / np.sqrt(np.maximum(kinds.sum(axis=1), 1))
            odd |= far_word > rule.max_word_distance + rule.word_slack / np.sqrt(np.maximum(figures["n_words"], 1))
            parts.append([*(figures[c] for c in counts), failed, ~failed & ~odd, far_kind, far_word])
        names = [*counts, "base_failed", "kept", "kind_distance", "word_distance"]
        kinds_of = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k, from_pandas=True) for c, k in zip(columns, kinds_of)], names)

    return judge(text, lang)


def quality_report(docs: DataFrame, rule: DivergenceRule = DivergenceRule()) -> DataFrame:
    """One row per document with its figures and whether it is kept; see ``quality_verdict``."""
    verdict = quality_verdict(F.col("text"), F.col("lang"), language_profiles(docs), rule)
    return docs.select("doc_id", verdict.alias("v")).select("doc_id", "v.*")


def keep_good_documents(docs: DataFrame, rule: DivergenceRule = DivergenceRule()) -> DataFrame:
    """The documents that pass all rules, with all their columns; ``text`` and ``lang`` must be among them."""
    verdict = quality_verdict(F.col("text"), F.col("lang"), language_profiles(docs), rule)
    judged = docs.select(whole_row(docs).alias("doc"), verdict.alias("verdict"))
    return judged.where("verdict.kept").select("doc.*")
