"""Probability of words under a unigram model of subwords, over all their segmentations.

Words are byte strings with a blank in front, so pieces that begin a word differ
from the same letters inside one. A forward recursion in log space adds up all
ways to cut a word into pieces of the vocabulary. Every single byte is a piece,
so every word has a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from marketlens.llm.text import mix

LONGEST_PIECE = 16
CELLS = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(model_file: str) -> list[bytes]:
    """Pieces of a SentencePiece model as bytes, in the order of the model; a blank marks a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces: dict[bytes, None] = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            pieces[bytes([int(model.id_to_piece(i)[3:5], 16)])] = None
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " not in piece[1:] and len(piece) <= LONGEST_PIECE:
                pieces[piece] = None
    return list(pieces)


class Lattice:
    """Vocabulary of pieces with log-probabilities."""

    def __init__(self, pieces: list[bytes]):
        missing = {bytes([b]) for b in range(256)}.difference(pieces)
        self.pieces = [*pieces, *sorted(missing)]
        # Before any text is read, a piece counts for less the later it stands in the vocabulary.
        weight = 1 / (10.0 + np.arange(len(self.pieces)))
        self.log_p = np.log(weight / weight.sum())
        hashes = np.array([_hash(p) for p in self.pieces], np.uint64)
        self.bits = 19
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        for i, (key, slot) in enumerate(zip(hashes, self._slots(hashes).tolist())):
            while self.values[slot] >= 0:
                slot = (slot + 1) % (1 << self.bits)
            self.keys[slot], self.values[slot] = key, i

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of substring hashes, -1 where there is none."""
        slots = self._slots(hashes)
        found = np.where(self.keys[slots] == hashes, self.values[slots], -1)
        lost = np.flatnonzero((self.values[slots] >= 0) & (self.keys[slots] != hashes))
        while len(lost):
            slots[lost] = (slots[lost] + 1) % (1 << self.bits)
            same = self.keys[slots[lost]] == hashes[lost]
            found[lost[same]] = self.values[slots[lost[same]]]
            lost = lost[~same & (self.values[slots[lost]] >= 0)]
        return found

    def learn(self, expected: np.ndarray) -> None:
        """Set the log-probabilities from expected counts of pieces."""
        counts = expected + 0.01
        self.log_p = np.log(counts / counts.sum())


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(_BASE) + byte + 1) % 2**64
    return value


def _groups(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Words of about equal length, few enough at a time to bound memory."""
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        count = max(1, CELLS // (int(sizes[order[at]]) + 4))
        part = order[at:at + count]
        part = part[sizes[part] <= sizes[order[at]] + 3]
        yield part
        at += len(part)


def _edges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Pieces [word, end, length - 1] that end at every place of the words, and how far each word goes."""
    width = int(sizes.max()) + 1
    letters = np.full((len(starts), width), 32, np.uint64)
    at = np.minimum(starts[:, None] + np.arange(width - 1), max(len(data) - 1, 0))
    letters[:, 1:] = data[at] if len(data) else 0
    prefix = np.zeros((len(starts), width + 1), np.uint64)
    for i in range(width):
        prefix[:, i + 1] = prefix[:, i] * _BASE + letters[:, i] + np.uint64(1)
    found = np.full((len(starts), width + 1, min(LONGEST_PIECE, width)), -1, np.int32)
    power = np.ones(1, np.uint64)
    for length in range(1, found.shape[2] + 1):
        power = power * _BASE
        hashes = prefix[:, length:] - prefix[:, :-length] * power
        found[:, length:, length - 1] = lattice.find(hashes.ravel()).reshape(hashes.shape)
    return found, sizes + 1


def _log_sum(terms: np.ndarray) -> np.ndarray:
    top = terms.max(axis=1)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(terms - top[:, None]).sum(axis=1))


def _forward(found: np.ndarray, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of every beginning of the words, and the scores of all pieces."""
    scores = np.where(found >= 0, log_p[found], -np.inf)
    total = np.full(found.shape[:2], -np.inf)
    total[:, 0] = 0
    for end in range(1, found.shape[1]):
        reach = min(end, found.shape[2])
        total[:, end] = _log_sum(total[:, end - reach:end][:, ::-1] + scores[:, end, :reach])
    return total, scores


def word_log_probabilities(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lattice: Lattice) -> np.ndarray:
    """Natural logarithm of the probability of every word, over all its segmentations."""
    result, sizes = np.zeros(len(starts)), ends - starts
    for part in _groups(sizes):
        found, last = _edges(data, starts[part], sizes[part], lattice)
        result[part] = _forward(found, lattice.log_p)[0][np.arange(len(part)), last]
    return result


def expected_pieces(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, lattice: Lattice
) -> np.ndarray:
    """Expected number of times each piece is used in ``counts`` copies of the words."""
    result, sizes = np.zeros(len(lattice.pieces)), ends - starts
    for part in _groups(sizes):
        found, last = _edges(data, starts[part], sizes[part], lattice)
        before, scores = _forward(found, lattice.log_p)
        rows = np.arange(len(part))
        after = np.full(before.shape, -np.inf)
        after[rows, last] = 0
        for begin in range(before.shape[1] - 2, -1, -1):
            reach = min(found.shape[2], before.shape[1] - 1 - begin)
            step = np.arange(reach)
            rest = after[:, begin + 1:begin + 1 + reach] + scores[:, begin + 1 + step, step]
            after[:, begin] = np.where(last == begin, 0, _log_sum(rest))
        for length in range(1, found.shape[2] + 1):
            own = found[:, length:, length - 1]
            inside = before[:, :-length] + scores[:, length:, length - 1] + after[:, length:] - before[rows, last][:, None]
            weight = np.exp(inside) * counts[part][:, None]
            used = (own >= 0) & (weight > 0)
            result += np.bincount(own[used], weight[used], len(result))
    return result
