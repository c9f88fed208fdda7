"""UTF-8 text columns as flat byte arrays.

Arrow hands a batch of texts to Python as one byte buffer with offsets. The
helpers here expose that buffer to NumPy, in slices of bounded size, so that
memory follows the slice and not the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
MEMO_BLOCK = 16384


def give_back_memory() -> None:
    """Return freed memory to the system; a Python worker lives on after its task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated UTF-8 bytes of the texts and their n + 1 offsets; null is empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    content = values.buffers()[2]
    data = np.frombuffer(content, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return data, offsets - first


def slices(lengths: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs [start, stop) of at most ``limit`` bytes; a longer row stands alone."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start row, stop row, bytes, offsets) for slices of a text column."""
    give_back_memory()
    data, offsets = flat_bytes(texts)
    for start, stop in slices(np.diff(offsets), limit):
        yield start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]


def sliding(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one integer; zeros follow the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    return np.ndarray((len(data),), "<u8", padded, 0, (1,)).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def binary_parts(data: bytes | np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """Array of the parts of a byte buffer between n + 1 offsets."""
    content = data if isinstance(data, bytes) else np.ascontiguousarray(data)
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    )


class Memo:
    """Computed columns of strings that occur again and again.

    ``compute`` gets an array of distinct strings and returns arrays of equal
    length. Results are kept for later calls, for ``limit`` strings at most;
    the strings met first are kept, which include the common ones. At most ``block``
    strings are computed at once.
    """

    def __init__(self, compute: Callable[[pa.Array], list[pa.Array]], limit: int, block: int = MEMO_BLOCK):
        self.compute, self.limit, self.block = compute, limit, block
        self.keys = pa.array([], pa.large_binary())
        self.columns: list[pa.Array] = []

    def look_up(self, strings: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Row numbers, one per string, into the returned arrays."""
        coded = strings.cast(pa.large_binary()).dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.keys)
        missing = pc.filter(coded.dictionary, pc.is_null(found))
        place = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        columns = self.columns
        if len(missing) or not columns:
            place[place < 0] = len(self.keys) + np.arange(len(missing))
            parts = [self.compute(missing.slice(i, self.block)) for i in range(0, max(1, len(missing)), self.block)]
            new = [pa.concat_arrays(column) for column in zip(*parts)]
            columns = [pa.concat_arrays([a, b]) for a, b in zip(columns, new)] if columns else new
            room = min(self.limit, len(self.keys) + len(missing)) - len(self.keys)
            if room > 0 or not self.columns:
                self.keys = pa.concat_arrays([self.keys, missing.slice(0, room)])
                self.columns = [pa.concat_arrays([c.slice(0, len(self.keys))]) for c in columns]
        return place[coded.indices.to_numpy()], columns


SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every run of bytes outside ``breaks``, by default ASCII white space."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~breaks[data]
    start, end = inside.copy(), np.zeros(len(data) + 1, bool)
    start[1:] &= ~inside[:-1]
    end[1:] = inside[:-1] & ~inside[1:]
    # A word ends with its text, even if the next text goes on without white space.
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[inside[joints] & inside[joints - 1]]
    start[joints] = end[joints] = True
    starts = np.flatnonzero(start)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return starts, np.flatnonzero(end), owner


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span of bytes, taken in blocks of eight."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    blocks = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    left = ends - starts
    hashes = left.astype(np.uint64)
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        block = blocks[at]
        last = left < 8
        block[last] &= (np.uint64(1) << (8 * left[last]).astype(np.uint64)) - np.uint64(1)
        hashes[rows] = mix(hashes[rows] * np.uint64(0x9E3779B97F4A7C15) + block)
        more = np.flatnonzero(left > 8)
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


def coded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Text number and dictionary code of every run of bytes that are not ASCII white space."""
    parts = pc.ascii_split_whitespace(binary_parts(data, offsets, pa.large_string()))
    owner, words = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy()), parts.flatten()
    filled = pc.not_equal(words, "")  # blanks at either end of a text leave an empty part
    return owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()
