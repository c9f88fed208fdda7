"""Byte-pair merging of many words at once in padded NumPy matrices.

Words are bucketed by length, one matrix row per word. In every round each
row merges its leftmost pair of lowest rank; ranks come from a hash table of
symbol pairs, and only the two pairs beside a merge are looked up again. Rows
close the gap a merge leaves, so a matrix loses a column per round, and rows
without a pair to merge are finished and leave it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

PAD = 0xFFFF
NEVER = np.int32(2**31 - 1)
LONG_ROW = 256
WIDTH_STEP = 4


class PairTable:
    """Hash table from a pair of symbols to the rank of its merge and the merged symbol.

    Symbols are numbers below 65535. Slots are probed one after another.
    """

    def __init__(self, pairs: Iterable[tuple[int, int, int, int]]):
        left, right, rank, merged = np.array(list(pairs), np.int64).reshape(-1, 4).T
        self.bits = max(4, int(8 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NEVER, np.int32)
        self.merged = np.zeros(1 << self.bits, np.int32)
        keys = left << 16 | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == -1]
            taken, first = np.unique(slots[free], return_index=True)
            won = free[first]
            self.keys[taken], self.ranks[taken], self.merged[taken] = keys[won], rank[won], merged[won]
            todo = np.setdiff1d(todo, won, assume_unique=True)
            full = todo[self.keys[slots[todo]] != keys[todo]]
            slots[full] = (slots[full] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of every pair; rank ``NEVER`` if it has no merge."""
        keys = (left.astype(np.int64) << 16 | right).ravel()
        slots = self._slot(keys)
        there = self.keys[slots]
        lost = np.flatnonzero((there != keys) & (there != -1))
        while len(lost):
            slots[lost] = (slots[lost] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[lost]]
            lost = lost[(there != keys[lost]) & (there != -1)]
        ranks = np.where(self.keys[slots] == keys, self.ranks[slots], NEVER)
        return ranks.reshape(left.shape), self.merged[slots].reshape(left.shape)


def _merge_matrix(ids: np.ndarray, table: PairTable) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Merge the rows of a padded matrix; yields (row numbers, finished rows)."""
    rows = np.arange(len(ids))
    ranks, merged = table.find(ids[:, :-1], ids[:, 1:])
    while ids.shape[1] > 1:
        place = ranks.argmin(axis=1)
        line = np.arange(len(ids))
        going = ranks[line, place] != NEVER
        if not going.all():
            yield rows[~going], ids[~going]
            rows, ids, ranks, merged, place = rows[going], ids[going], ranks[going], merged[going], place[going]
            line = line[:len(rows)]
        if not len(rows):
            return
        ids[line, place] = merged[line, place]
        # Close the gap: what stood right of the merged pair moves one column left.
        columns = np.arange(ids.shape[1] - 1)
        ids = np.take_along_axis(ids, columns + (columns > place[:, None]), axis=1)
        if ids.shape[1] == 1:
            break
        columns = columns[:-1]
        source = columns + (columns >= place[:, None])
        ranks, merged = np.take_along_axis(ranks, source, axis=1), np.take_along_axis(merged, source, axis=1)
        for side in (place - 1, place):
            inside = np.flatnonzero((side >= 0) & (side < ids.shape[1] - 1))
            at = side[inside]
            ranks[inside, at], merged[inside, at] = table.find(ids[inside, at], ids[inside, at + 1])
    yield rows, ids


def _merge_long(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge one long row; equal pairs merge together when none of the new pairs comes before them."""
    while len(ids) > 1:
        ranks, merged = table.find(ids[:-1], ids[1:])
        lowest = ranks.min()
        if lowest == NEVER:
            break
        places = np.flatnonzero(ranks == lowest)
        # In a run of overlapping pairs every second one merges.
        run = np.flatnonzero(np.append(True, np.diff(places) != 1))
        length = np.diff(np.append(run, len(places)))
        places = places[(np.arange(len(places)) - np.repeat(run, length)) % 2 == 0]
        for chosen in (places, places[:1]):
            new = ids.copy()
            new[chosen] = merged[chosen]
            new = np.delete(new, chosen + 1)
            at = chosen - np.arange(len(chosen))
            beside = np.unique(np.concatenate([at - 1, at]))
            beside = beside[(beside >= 0) & (beside < len(new) - 1)]
            if not len(beside) or table.find(new[beside], new[beside + 1])[0].min() >= lowest:
                break
        ids = new
    return ids


def merge_words(symbols: np.ndarray, offsets: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word of a flat symbol array cut by n + 1 offsets; returns the same form."""
    sizes = np.diff(offsets)
    rows, lengths, ready = [np.flatnonzero(sizes == 1)], [np.ones((sizes == 1).sum(), np.int64)], [symbols[offsets[:-1][sizes == 1]]]
    for i in np.flatnonzero(sizes > LONG_ROW):
        ready.append(_merge_long(symbols[offsets[i]:offsets[i + 1]], table))
        rows.append(np.array([i]))
        lengths.append(np.array([len(ready[-1])]))
    widths = np.where((sizes > 1) & (sizes <= LONG_ROW), -(-sizes // WIDTH_STEP) * WIDTH_STEP, 0)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        filled = np.arange(width) < sizes[chosen, None]
        ids = np.full((len(chosen), width), PAD, np.int32)
        ids[filled] = symbols[(offsets[chosen, None] + np.arange(width))[filled]]
        for done, matrix in _merge_matrix(ids, table):
            rows.append(chosen[done])
            lengths.append((matrix != PAD).sum(axis=1))
            ready.append(matrix[matrix != PAD])
    row, length, flat = np.concatenate(rows), np.concatenate(lengths), np.concatenate(ready)
    merged = np.zeros(len(sizes), np.int64)
    merged[row] = length
    ends = np.concatenate(([0], np.cumsum(merged)))
    result = np.empty(len(flat), np.int32)
    result[np.repeat(ends[row] - (np.cumsum(length) - length), length) + np.arange(len(flat))] = flat
    return result, ends
