"""Texts of an Arrow batch as flat numpy arrays: their bytes, words, word hashes and word shingles.

Every function works on whole arrays, so a task spends its time in numpy and not in a loop
over words. Hashes are 64 bits wide and depend on the bytes only: the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: the space and the controls from tab to carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Each byte with A-Z turned to a-z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Bytes of text whose arrays are held at once.
SLICE_BYTES = 4_000_000
#: The same where a text takes many times its size while it is at work.
SMALL_SLICE_BYTES = 1_000_000
LONG_WORD = 512
_EVEN_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES, most_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in larger ones, each closed once it has ``most`` bytes or ``most_rows`` rows."""
    held, size, rows = [], 0, 0
    for batch in batches:
        held.append(batch)
        size, rows = size + batch.nbytes, rows + batch.num_rows
        if size >= most or rows >= most_rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size, rows = [], 0, 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in pieces of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after the other, and the offsets where each text begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the offsets of each text's words. No word spans two texts. between: the bytes that separate words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, taken eight at a time."""
    blocks = np.lib.stride_tricks.as_strided(np.concatenate([data, np.zeros(8, np.uint8)])[: len(data) + 8].view(np.uint8), (len(data) + 1, 8), (1, 1))
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64) + _ODD)
    todo = np.arange(len(starts))
    long = np.flatnonzero(lengths > LONG_WORD)
    if len(long):
        todo = np.flatnonzero(lengths <= LONG_WORD)
    at = 0
    while len(todo):
        block = np.ascontiguousarray(blocks[starts[todo] + at]).view(np.uint64).ravel()
        left = lengths[todo] - at
        out[todo] = mix((out[todo] ^ (block & _EVEN_BYTES[np.minimum(left, 8)])) * _ODD)
        at += 8
        todo = todo[left > 8]
    for i in long:
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def shingles(hashes: np.ndarray, word_offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of `width` words of each text, and each text's offsets in them.

    A text of fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    counts = np.diff(word_offsets)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(word_offsets[:-1] - offsets[:-1], sizes)
    room = np.repeat(np.minimum(counts, width), sizes)
    out = mix(room.astype(np.uint64))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        word = padded[at + k]
        if k:
            word = np.where(room > k, word, np.uint64(0))
        out = (out ^ word) * _ODD
        out ^= out >> np.uint64(32)
    return mix(out), offsets


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each text sorted and without repeats, and the new offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][offsets[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def reduced(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float = 0) -> np.ndarray:
    """ufunc (np.add, np.maximum) over each text's values; empty: what a text without values gets."""
    out = np.full(len(offsets) - 1, empty, np.result_type(values, type(empty)))
    full = offsets[:-1] < offsets[1:]
    if full.any():
        out[full] = ufunc.reduceat(values, offsets[:-1][full])
    return out
