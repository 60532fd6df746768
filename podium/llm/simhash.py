"""Near-duplicate documents by SimHash and a byte-position index.

A fingerprint has eight bytes. Two that differ in at most four bits share at
least four bytes in place, so each fingerprint is filed under every choice of
four positions with the bytes it has there: whoever reaches that tally of
shared bytes meets in at least one list, and nobody else does. Lists are short
unless texts are near copies, and a list yields only the links that hold its
members together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from podium.llm.components import connected_components
from podium.llm.storage import TEXT_ROWS, written
from podium.llm.text import LOWER_ASCII, joined_words, segment_sums, text_slices, word_bounds

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BYTES = 8
SMALL_LIST = 6


def simhash_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and 64-bit fingerprint (a signed long) of every text.

    A-Z are lower-cased; shingles of ``shingle_words`` words, joined by one
    space and repeated ones included, are hashed with XXH64. A bit is set if
    it is set in over half of the hashes. A text with fewer words is one
    shingle; one without words, or null, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(_fingerprints(data, offsets, shingle_words).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.uint64)
    text, starts_new = joined_words(data, starts, ends)
    ends_new = starts_new + (ends - starts)
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    from_word = np.repeat(first[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    to_word = np.minimum(from_word + shingle_words, np.repeat(first[1:], shingles)) - 1
    text, digest = LOWER_ASCII[text].tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], SEED) for a, b in zip(starts_new[from_word].tolist(), ends_new[to_word].tolist())),
        np.dtype("<u8"), len(from_word))
    set_bits = segment_sums(np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little"), bounds)
    majority = 2 * set_bits > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]


def _postings(fingerprints: DataFrame) -> DataFrame:
    """(slot, fingerprint): a slot is a choice of positions with their bytes."""
    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    slots = []
    for number, chosen in enumerate(combinations(range(BYTES), BYTES - MAX_BITS)):
        slot = F.lit(number).cast("long")
        for i in chosen:
            slot = F.shiftleft(slot, 8).bitwiseOR(byte[i])
        slots.append(slot)
    return fingerprints.select(F.explode(F.array(*slots)).alias("slot"), "fingerprint")


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what is near within each slot; rows come sorted by slot."""
    held_slots, held = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        slots = np.concatenate([held_slots, batch.column(0).to_numpy()])
        values = np.concatenate([held, batch.column(1).to_numpy()])
        done = int(np.searchsorted(slots, slots[-1])) if len(slots) else 0
        held_slots, held = slots[done:], values[done:]
        yield from _linked(slots[:done], values[:done])
    yield from _linked(held_slots, held)


def _linked(slots: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not len(slots):
        return
    starts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(slots)]]))
    left, right = [], []
    for apart in range(1, SMALL_LIST):
        at = np.flatnonzero((slots[apart:] == slots[:-apart]) & (np.repeat(sizes, sizes)[:-apart] <= SMALL_LIST))
        near = np.bitwise_count((values[at] ^ values[at + apart]).view(np.uint64)) <= MAX_BITS
        left.append(values[at[near]])
        right.append(values[at[near] + apart])
    for at in np.flatnonzero(sizes > SMALL_LIST):
        a, b = _forest(values[starts[at]:starts[at] + sizes[at]])
        left.append(a)
        right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _forest(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest: each value is compared with those not yet reached."""
    waiting, left, right = values, [], []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count((waiting ^ at).view(np.uint64)) <= MAX_BITS
            found = waiting[near]
            if len(found):
                left.append(np.full(len(found), at))
                right.append(found)
                reached += found.tolist()
                waiting = waiting[~near]
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``MAX_BITS`` bits are
    linked; component_id is the smallest identifier reachable over links, the
    document's own included. Texts without words are linked like others. An
    empty table gives an empty result; extra columns are ignored.
    """
    marked = written(simhash_fingerprints(docs, shingle_words), "fingerprints", TEXT_ROWS)
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = _postings(distinct.select("fingerprint")).repartition("slot").sortWithinPartitions("slot").mapInArrow(
        _links, "a long, b long")
    roots = connected_components(links)
    members = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = members.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest ``doc_id``.

    Repeated rows with that identifier stay as they are. All columns are kept.
    """
    kept = near_duplicate_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
