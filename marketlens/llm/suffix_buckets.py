"""Classes of equal substrings by bucket-pointer refinement.

Suffix sorting with bucket pointers: suffixes start in buckets by their first
eight bytes. A bucket is then refined by the buckets of the suffixes a fixed
offset further on, so the known common prefix doubles with every step; the
refined buckets serve the next step. Suffixes alone in their bucket are
finished and take no further part. Sorting stops at the wanted depth.
"""

from __future__ import annotations

import numpy as np

from marketlens.llm.text import sliding

FIRST_BYTES = 8


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the values, and for every value the place of the first one equal to it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.repeat(first, np.diff(np.append(first, len(values))))
    return order, ranks


def substring_classes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Class numbers of the substrings of ``depth`` bytes at ``starts``; equal strings share one.

    Every start must leave ``depth`` bytes before the end of the data, and
    ``depth`` must be at least eight. The data may hold up to a quarter of 2^31 bytes.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    # Offsets of later suffixes whose buckets refine each step, last step first.
    known, steps = FIRST_BYTES, []
    while known < depth:
        steps.append(min(known, depth - known))
        known += steps[-1]
    # Only suffixes that some wanted substring leads to are sorted at each step.
    wanted = np.zeros(len(data) + 1, bool)
    wanted[starts] = True
    needed = [wanted]
    for step in reversed(steps):
        more = needed[0].copy()
        more[step:] |= needed[0][:-step]
        needed.insert(0, more)
    places = np.flatnonzero(needed[0])
    bucket = np.zeros(len(data) + 1, np.int32)
    _, bucket[places] = _ranks(sliding(data)[places])
    size = np.bincount(bucket[places], minlength=len(data) + 1)
    for step, mask in zip(steps, needed[1:]):
        places = np.flatnonzero(mask)
        open_places = places[size[bucket[places]] > 1]
        if not len(open_places):
            break
        old = bucket[open_places]
        _, ranks = _ranks((old.astype(np.uint64) << np.uint64(32)) | bucket[open_places + step].astype(np.uint64))
        # Refined buckets are numbered anew, apart from those of finished suffixes.
        bucket += np.int32(len(open_places))
        bucket[open_places] = ranks
        size = np.bincount(bucket[places])
    return bucket[starts].astype(np.int64)
