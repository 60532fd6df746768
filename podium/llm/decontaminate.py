"""Benchmark passages inside documents, found despite small edits.

A passage with at most k edits leaves at least one of k + 1 pieces of the
benchmark item untouched. All pieces are therefore searched exactly, in one
pass over each text, and only the places around a hit are measured with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ERROR_RATE = 0.07
MIN_CHARS = 40
BLOCK_CHARS = 4_000_000
WHOLE_WORDS = -1  # error budget of an item that must occur unchanged, as whole words
UNSPACED = "\u2e80"  # Chinese and Japanese characters begin here


def normalise(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


class ItemIndex:
    """The pieces of a block of benchmark items, and patterns to verify them."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float, min_chars: int):
        pieces = defaultdict(list)
        self.items = []
        for item_id, text in items:
            budget = int(error_rate * len(text)) if len(text) >= min_chars else WHOLE_WORDS
            number = len(self.items)
            self.items.append((item_id, text, budget))
            count = max(budget, 0) + 1
            for i in range(count):
                start, end = i * len(text) // count, (i + 1) * len(text) // count
                pieces[text[start:end]].append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item_id, distance, end) of the best place of every item in a normalised text."""
        if not self.items:
            return
        around = defaultdict(set)
        for end, (size, places) in self.automaton.iter(text):
            for number, start in places:
                around[number].add(end + 1 - size - start)
        for number, begins in around.items():
            item_id, item, budget = self.items[number]
            whole = next((b for b in sorted(begins) if b >= 0 and text.startswith(item, b) and (
                budget != WHOLE_WORDS or _stands_alone(text, b, b + len(item)))), None)
            if whole is not None:
                yield item_id, 0, whole + len(item)
            if whole is not None or budget == WHOLE_WORDS:
                continue
            best = (budget + 1, 0)
            for first, last in _joined(sorted(begins), len(item) + 2 * budget):
                low = max(0, first - budget)
                distance, end = best_distance(item, text[low:last + len(item) + budget])
                best = min(best, (distance, low + end))
            if best[0] <= budget:
                yield item_id, *best


def _stands_alone(text: str, start: int, end: int) -> bool:
    """True unless the part cuts through a word. Scripts without spaces between words have no such borders."""
    joined = lambda at: 0 < at < len(text) and all(c.isalnum() and c < UNSPACED for c in text[at - 1:at + 1])
    return not joined(start) and not joined(end)


def _joined(begins: list[int], reach: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of starts that lie within ``reach``."""
    first = last = begins[0]
    for begin in begins[1:]:
        if begin - last > reach:
            yield first, last
            first = begin
        last = begin
    yield first, last


def best_distance(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and that part's end."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)  # columns where the distance rises or falls by one
    best = (score, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(across | up)), up & across
        score += 1 if rise & top else -1 if fall & top else 0
        rise, fall = (rise << 1) & full, (fall << 1) & full
        level = equal | down
        up, down = fall | (full & ~(level | rise)), rise & level
        if score < best[0]:
            best = (score, end)
    return best


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...], error_rate: float, min_chars: int) -> ItemIndex:
    return ItemIndex(items, error_rate, min_chars)


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """Normalised benchmark items, in blocks of about BLOCK_CHARS characters."""
    usable = items.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // BLOCK_CHARS + 1
    for block in range(count):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        texts = sorted((r.item_id, normalise(r.text)) for r in rows)
        yield tuple((i, t) for i, t in texts if t)


def benchmark_matches(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, item_id, distance and end for every item that a document holds.

    A document holds an item if a part of its normalised text is within
    ``error_rate`` times the item's length of edits; ``end`` is where that part
    ends. Items under ``min_chars`` characters must occur unchanged and as
    whole words, since edits would make them match by chance; null and blank
    ones match nothing. Items are a stated query set:
    they are searched in blocks of bounded size, each against all documents.
    """
    found = None
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)  # at most about BLOCK_CHARS characters

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = _index(shared.value, error_rate, min_chars)
            for batch in batches:
                rows = [(doc_id.as_py(), *match) for doc_id, text in zip(batch.column(0), batch.column(1))
                        for match in index.matches(normalise(text.as_py() or ""))]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "distance", "end"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, distance long, end long")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns."""
    at = docs.columns.index("text")
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = _index(shared.value, error_rate, min_chars)
            for batch in batches:
                yield batch.filter(pa.array(
                    [next(index.matches(normalise(text.as_py() or "")), None) is None for text in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
