"""Content-defined chunks: texts cut where a rolling hash says so, so that insertions don't shift later cuts.

A gear hash runs over the bytes; it depends on the last WINDOW bytes only. Cutting is normalised: up to the normal
size a cut needs more zero bits than after it, which keeps most sizes near it.
"""

from __future__ import annotations

import numpy as np

from keyloom.llm import text_arrays as ta

WINDOW = 16
#: A random 32-bit number for each byte.
GEAR = (ta.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunks(data: np.ndarray, offsets: np.ndarray, normal: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the chunks of all texts in data, and each text's offsets in the chunks.

    Chunks have WINDOW bytes at least, but for a text's last one, and 4 * normal at most. Cuts depend on
    the text alone, not on those around it.
    """
    size = len(data)
    if not size:
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    gear = GEAR[data]
    step = 1
    while step < WINDOW:
        gear[step:] += gear[:-step] << np.uint32(step)
        step *= 2
    bits = int(np.log2(normal))
    most = 4 * normal
    at = np.arange(size + most + 1)
    after = {}
    for zeros in (bits, bits - 2):  # the next place, from each on, where the hash allows a cut
        places = np.full(len(at), 2**62)
        allowed = np.flatnonzero(gear >> np.uint32(32 - zeros) == 0)
        places[allowed] = allowed
        after[zeros] = np.minimum.accumulate(places[::-1])[::-1]
    here = at[:size]
    early, late = after[bits][here + WINDOW - 1], after[bits - 2][here + normal]
    cut = np.where(early < here + normal, early, np.where(late < here + most - 1, late, here + most - 1)) + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    cut = np.minimum(cut, ends)
    starts = [now := offsets[:-1][offsets[:-1] < offsets[1:]]]
    while len(now):  # all texts go on by one chunk
        following = cut[now]
        now = following[following < ends[now]]
        starts.append(now)
    starts = np.sort(np.concatenate(starts))
    return np.append(starts, size), np.searchsorted(starts, offsets)
