"""Whole texts as flat byte arrays, for vectorised work inside Arrow tasks.

Arrow already stores a column of strings as one byte buffer and an array of
offsets. These helpers hand that buffer to numpy in slices of whole documents,
so a task's temporary memory depends on the slice size and the longest single
text, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # the arrays made from them take many times as much

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (9, 10, 11, 12, 13, 32)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACE_BYTES)] = True

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of whole documents.

    ``offsets`` has one entry more than ``rows``; text i is
    ``bytes[offsets[i]:offsets[i + 1]]``. Null texts are empty. A slice holds
    at most ``slice_bytes`` of text, or one document that is longer.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column_values = batch.column(batch.schema.get_field_index(column))
        texts = column_values.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield batch.slice(first, last - first), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each document's
    first word (one entry more than documents). Words never span documents."""
    inside = ~IS_SPACE[data]
    starts_here, ends_here = inside.copy(), np.empty(len(data), bool)
    if len(data):
        starts_here[1:] &= ~inside[:-1]
        ends_here[:-1] = inside[:-1] & ~inside[1:]
        ends_here[-1] = inside[-1]
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(data))]
        starts_here[borders] = inside[borders]
        ends_here[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each word now starts.

    Consecutive words of a document are then one stretch of bytes.
    """
    sizes = ends - starts
    before = np.arange(len(starts))
    joined = np.full(int(sizes.sum()) + len(starts), 32, np.uint8)
    inside = data[~IS_SPACE[data]]
    joined[np.arange(len(inside)) + np.repeat(before, sizes)] = inside
    return joined, np.cumsum(sizes) - sizes + before


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: its bytes, drawn at random from a fixed
    table, times powers of an odd number by place in the word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    powers = np.full(int(sizes.max()), HASH_BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    hashes = np.add.reduceat(HASH_BYTES[data[~IS_SPACE[data]]] * powers[place], first)
    return mixed(hashes)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (in place)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i; 0 where empty."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), np.result_type(values.dtype, np.float64)
                      if values.dtype.kind == "f" else np.int64)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        totals[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=totals.dtype)
    return totals


def gram_hashes(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket in [0, 2**bits) of the ``size`` bytes that end at each byte.

    The first ``size - 1`` positions mix in fewer bytes; callers that score
    documents separately treat grams over a border as ordinary noise-free
    grams by masking them with ``gram_mask``.
    """
    key = np.zeros(len(data), np.uint64)
    for back in range(size):
        shifted = data if back == 0 else data[:-back]
        key[back:] |= shifted.astype(np.uint64) << np.uint64(8 * back)
    key *= np.uint64(0x9E3779B97F4A7C15)
    return (key >> np.uint64(64 - bits)).astype(np.int64)


def gram_mask(length: int, offsets: np.ndarray, size: int) -> np.ndarray:
    """True where a gram of ``size`` bytes ending there lies in one document."""
    whole = np.ones(length, bool)
    for back in range(size - 1):
        at = offsets[:-1] + back
        whole[at[at < np.minimum(offsets[1:], length)]] = False
    return whole
