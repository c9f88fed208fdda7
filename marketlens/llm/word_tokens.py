"""Token ids of whole texts for a BPE tokenizer that never joins words across white space.

The distinct words of a batch are encoded once. Words of Latin letters, which
are most of them, go through pair merging together (see ``pair_merging``); all
others go to the tokenizers library. Results are kept for later batches, up to
a fixed number of words.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.pair_merging import PairTable, merge_words
from marketlens.llm.text import Memo, binary_parts, flat_bytes, text_slices

KEPT_WORDS = 400_000
WORDS_AT_ONCE = 1 << 17
SLICE = 4 << 20
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Latin letters that lower-case to one letter each and need no other normalising, then ASCII signs.
PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-įı-ſ]+[!-/:-@\[-`{-~]*$"


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of texts under one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as content:
            model = json.load(content)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.pairs = PairTable((vocabulary[a], vocabulary[b], rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges))
        letters = _byte_letters()
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], np.int32)
        self.final = np.array([vocabulary[letters[b] + end] for b in range(256)], np.int32)
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.encode_special_tokens = True
        self.memo = Memo(self._encode_words, KEPT_WORDS, WORDS_AT_ONCE)

    def _merge_plain(self, words: pa.Array) -> pa.Array:
        """Packed ids of plain words. Letters and the signs after them are merged apart."""
        data, offsets = flat_bytes(pc.utf8_lower(words))
        _, letters = flat_bytes(pc.utf8_rtrim(words, SIGNS))
        cuts = np.unique(np.concatenate([offsets, offsets[:-1] + np.diff(letters)]))
        coded = binary_parts(data, cuts).dictionary_encode()
        content, at = flat_bytes(coded.dictionary)
        symbols = self.inner[content]
        symbols[at[1:] - 1] = self.final[content[at[1:] - 1]]
        ids, ends = merge_words(symbols, at, self.pairs)
        packed, at = flat_bytes(pc.take(binary_parts(ids.astype("<u4").view(np.uint8), 4 * ends), coded.indices))
        return binary_parts(packed, at[np.searchsorted(cuts, offsets)])

    def _encode_words(self, words: pa.Array) -> list[pa.Array]:
        texts = words.cast(pa.large_string())
        plain = pc.match_substring_regex(texts, PLAIN_WORD)
        others = self.library.encode_batch_fast(pc.filter(texts, pc.invert(plain)).to_pylist(), add_special_tokens=False)
        rows = [row.ids for row in others]
        ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))))
        flat = np.fromiter(chain.from_iterable(rows), "<u4", int(ends[-1]))
        both = [self._merge_plain(pc.filter(texts, plain)), binary_parts(flat.view(np.uint8), 4 * ends)]
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return [pc.take(pa.concat_arrays(both), pa.array(place))]

    def encode(self, texts: pa.Array) -> Iterator[memoryview]:
        """Ids of every text as packed little-endian 32-bit numbers; a null text has none."""
        for _, _, data, offsets in text_slices(texts, SLICE):
            words = pc.ascii_split_whitespace(pc.ascii_lower(binary_parts(data, offsets, pa.large_string())))
            rows, (packed,) = self.memo.look_up(words.flatten())
            content, at = flat_bytes(pc.take(packed, pa.array(rows)))
            bounds = at[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))]
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                yield content[a:b].data


@functools.cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer per process and file."""
    return WordTokenizer(tokenizer_file)
