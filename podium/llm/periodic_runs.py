"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that no neighbouring word extends. It counts when it has at least
``MIN_WORDS`` words and ``MIN_REPEATS`` whole periods.

Short periods are found by comparing every word with the one q places on, for
each q. For longer ones, scale P looks for periods over P / 2 and up to P: every
P words in a row get one number, and each window of P / 2 + 1 such numbers
marks its smallest. Inside a run the marks come back at period distance, so
two equal marks in a row give a place and a period to try, and comparing words to
both sides gives the whole run. A stretch of P words cannot recur in a run
before a whole period has passed, and a run of four periods holds two equal
windows; thus no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.text import HASH_BASE, joined_words, mixed, text_slices, word_bounds

MIN_WORDS = 6
MIN_REPEATS = 4
SCANNED_PERIODS = 16
STEP = 256


def word_numbers(joined: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The same number for equal words, and only for them (words as ``joined_words`` gives them)."""
    bounds = np.append(firsts, len(joined)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(firsts), [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _windowed(values: np.ndarray, size: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The least (or greatest) of every ``size`` values in a row: two running ones over blocks."""
    blocks = np.full(-(-len(values) // size) * size, fill, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return pick(behind[:count], ahead[size - 1:size - 1 + count])


def _marks(values: np.ndarray, size: int) -> np.ndarray:
    """Places whose value is the least of some window of ``size`` values."""
    least = _windowed(values, size, np.minimum, np.iinfo(np.uint64).max)
    edge = np.zeros(size - 1, np.uint64)
    return np.flatnonzero(_windowed(np.concatenate([edge, least, edge]), size, np.maximum, 0) == values)


def _reach(words: np.ndarray, place: int, period: int, way: int) -> int:
    """How many words from ``place`` on (way 1) or before it (way -1) equal the one ``period`` later."""
    found, step = 0, STEP
    while True:
        if way > 0:
            low, high = place + found, min(place + found + step, len(words) - period)
        else:
            low, high = max(place - found - step, 0), place - found
        if low >= high:
            return found
        differ = np.flatnonzero(words[low:high] != words[low + period:high + period])
        if len(differ):
            return found + int(differ[0] if way > 0 else high - low - 1 - differ[-1])
        found, step = found + high - low, step * 2


def _scanned(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all long enough stretches with this period."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= max(MIN_WORDS, MIN_REPEATS * period)
    return starts[long], ends[long]


def _seeded(words: np.ndarray, grams: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Runs with a period over ``scale / 2`` and up to ``scale``; ``grams`` numbers the ``scale`` words from each place."""
    marks = _marks(grams, scale // 2 + 1)
    order = np.argsort(grams[marks], kind="stable")
    marks, values = marks[order], grams[marks[order]]
    periods = np.diff(marks)
    seeds = np.flatnonzero((values[1:] == values[:-1]) & (periods > scale // 2) & (periods <= scale))
    done: dict[int, int] = {}
    for place, period in sorted(zip(marks[seeds].tolist(), periods[seeds].tolist())):
        if place < done.get(period, 0):
            continue
        start = place - _reach(words, place, period, -1)
        until = place + _reach(words, place, period, 1)
        done[period] = until + 1
        if until + period - start >= max(MIN_WORDS, MIN_REPEATS * period):
            yield start, until + period, period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """start, end, period of every run, by start, then period. No text has more than ``longest`` words."""
    found = []
    for period in range(1, min(SCANNED_PERIODS, longest // MIN_REPEATS) + 1):
        starts, ends = _scanned(words, period)
        found.append(np.column_stack([starts, ends, np.full(len(starts), period)]))
    scale, size, power = SCANNED_PERIODS * 2, 1, HASH_BASE
    grams = mixed(words.astype(np.uint64) + np.uint64(1))
    while longest >= MIN_REPEATS * (scale // 2 + 1):
        while size < scale:
            grams = grams[:-size] * np.uint64(power) + grams[size:]
            size, power = size * 2, power * power % (1 << 64)
        found.append(np.array(list(_seeded(words, grams, scale)), np.int64).reshape(-1, 3))
        scale *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)  # the same stretch, with a multiple of its period
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        starts, ends, first_words = word_bounds(data, offsets)
        joined, firsts = joined_words(data, starts, ends)
        counts = np.diff(first_words)
        # A word of its own after every text keeps runs inside it.
        borders = first_words[1:] + np.arange(len(counts))
        words = np.empty(len(firsts) + len(counts), np.int64)
        inside = np.ones(len(words), bool)
        inside[borders] = False
        words[borders] = -1 - np.arange(len(counts))
        words[inside] = word_numbers(joined, firsts)
        runs = find_runs(words, int(counts.max(initial=0)))

        shift = np.append(0, borders[:-1] + 1)
        owner = np.searchsorted(borders, runs[:, 0])
        drops = np.zeros(len(words) + 1, np.int64)
        np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
        np.add.at(drops, runs[:, 1], -1)
        kept = (np.cumsum(drops)[:-1] == 0)[inside]
        sizes = np.diff(np.append(firsts, len(joined)))
        text = joined[np.repeat(kept, sizes)]
        kept_bytes = np.append(0, np.cumsum(np.where(kept, sizes, 0)))[first_words]
        run_bounds = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - shift[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
            ["start", "length", "period"])
        # Each kept word carries one space; the last one of a text is cut off below.
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(counts), [None, pa.py_buffer(kept_bytes.astype(np.int64)), pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(run_bounds), spans), texts.cast(pa.binary())],
            ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs (start, length, period), collapsed_text.

    Words are separated by ASCII white space and numbered from 0; runs come by
    start, then period. ``collapsed_text`` joins by one space the words that no
    run holds after its first period. A null or empty text has no words, no runs and
    an empty collapsed text. Extra columns are ignored; repeated rows stay.
    Texts are read whole, and one at a time when they are long.
    """
    found = docs.select("doc_id", "text").mapInArrow(
        _documents, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.selectExpr("doc_id", "n_words", "runs", "rtrim(cast(collapsed as string)) as collapsed_text")
