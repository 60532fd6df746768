"""Passages that repeat across documents, found with FM-indexes.

A passage is a window of consecutive words. Documents are cut where windows
change their anchor, the word group with the smallest hash inside them: equal
windows have equal anchors, so the stretches of one anchor hold every copy of
its windows, wherever the documents lie. Stretches whose anchor occurs in one
document only are left out. Of equal stretches, the smallest identifier sends
its words to the shard of the anchor, so copies cost no traffic; each shard
builds an FM-index over its stretches (a wavelet matrix over the
Burrows-Wheeler transform) and streams them through backward search, which
gives every window the smallest identifier that holds it. A shard builds one
index after another, each over a bounded number of words.

An anchor with very many different stretches, such as a common phrase, would
need an index of any size. Its windows are grouped by their hashes instead.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from podium.llm.storage import written
from podium.llm.text import HASH_BASE, joined_words, mixed, text_slices, word_bounds, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
STRETCH_WINDOWS = 64  # at most, also where words repeat on and on
INDEXED_STRETCHES = 1 << 15  # different ones of an anchor, at most
INDEX_BYTES = 1 << 23  # of stretches, after which the next anchor begins a new index


class FmIndex:
    """Backward search in a sequence of small numbers (0 separates stretches).

    Suffixes are sorted by their first ``depth`` symbols only, which is all a
    search for patterns of that length needs.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        order, rank, reach = np.argsort(symbols, kind="stable"), symbols.astype(np.int64), 1
        while reach < depth:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            reach *= 2
        self.suffixes = order
        self.planes = []  # from the highest bit: packed bits, ones before each 64 of them, zeros in all
        level = symbols[order - 1]
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (level >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate([ones, np.zeros(64 - len(ones) % 64 + 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.planes.append((bit, packed, before, len(ones) - int(ones.sum())))
            level = np.concatenate([level[~ones], level[ones]])
        self.size = len(symbols)
        counts = np.bincount(symbols)
        self.shift = np.cumsum(counts) - counts - self._follow(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions of the transform lie after sorting by ``symbol``'s bits."""
        for bit, packed, before, zeros in self.planes:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def repeated(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``patterns`` that occur more than once, and their suffix ranges.

        Every row must occur; one whose end is already unique is not searched further.
        """
        rows, low, high = np.arange(len(patterns)), np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for column in patterns.T[::-1]:
            symbol = column[rows]
            low, high = self.shift[symbol] + self._follow(symbol, np.stack([low, high]))
            again = high - low > 1
            rows, low, high = rows[again], low[again], high[again]
        return rows, low, high


def _anchors(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window that lies in one document."""
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    groups = np.zeros(len(words) - ANCHOR_WORDS + 1, np.uint64)
    for i in range(ANCHOR_WORDS):
        groups = groups * np.uint64(HASH_BASE) + words[i:len(groups) + i]
    groups = mixed(groups)
    lowest = groups[:len(words) - WINDOW_WORDS + 1].copy()
    for i in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(lowest, groups[i:len(lowest) + i], out=lowest)
    document_end = np.repeat(first[1:], np.diff(first))[:len(lowest)]
    inside = np.flatnonzero(np.arange(len(lowest)) + WINDOW_WORDS <= document_end)
    return inside, lowest[inside]


@dataclass
class Cuts:
    """The stretches of some documents: neighbouring windows with one anchor."""

    document: np.ndarray
    anchor: np.ndarray
    begin: np.ndarray  # first word
    end: np.ndarray  # after the last word
    content: np.ndarray  # a hash of the words

    @classmethod
    def of(cls, words: np.ndarray, first: np.ndarray) -> Cuts:
        window, anchor = _anchors(words, first)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)])[:len(anchor)])
        counts = np.diff(np.append(new, len(window)))
        if counts.max(initial=0) > STRETCH_WINDOWS:
            new = np.flatnonzero((np.arange(len(window)) - np.repeat(new, counts)) % STRETCH_WINDOWS == 0)
            counts = np.diff(np.append(new, len(window)))
        begin, end = window[new], window[new + counts - 1] + WINDOW_WORDS
        return cls(np.searchsorted(first, begin, side="right") - 1, anchor[new], begin, end, cls._contents(words, begin, end))

    @staticmethod
    def _contents(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        # Sums of words times powers of an odd number; dividing by the first power makes them independent of the place.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(HASH_BASE, len(words)), dtype=np.uint64)])
        return mixed((sums[end] - sums[begin]) * _powers(pow(HASH_BASE, -1, 1 << 64), len(words))[begin])

    def windows(self, words: np.ndarray, chosen: np.ndarray) -> Cuts:
        """Every window of the chosen stretches as a stretch of its own."""
        counts = (self.end - self.begin)[chosen] - WINDOW_WORDS + 1
        begin = np.repeat(self.begin[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return Cuts(np.repeat(self.document[chosen], counts), np.repeat(self.anchor[chosen], counts), begin, begin + WINDOW_WORDS,
                    self._contents(words, begin, begin + WINDOW_WORDS))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _listed(values: np.ndarray, document: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value is in the list of its document."""
    owner = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
    return np.isin(values ^ mixed(document.astype(np.uint64)), lists.flatten().to_numpy().view(np.uint64) ^ mixed(owner))


def _document_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, anchor and content of each stretch."""
    for rows, data, offsets in text_slices(batches):
        starts, ends, first = word_bounds(data, offsets)
        cuts = Cuts.of(word_hashes(data, starts, ends), first)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(cuts.document)), pa.array(cuts.anchor.view(np.int64)), pa.array(cuts.content.view(np.int64))],
            ["doc_id", "anchor", "content"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch with a shared anchor; its words only where the document is to send them.

    Stretches of crowded anchors come as single windows without words.
    """
    for rows, data, offsets in text_slices(batches):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        cuts, packed = Cuts.of(words, first), words.tobytes()

        def found(cuts: Cuts, single: bool, sends: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(cuts.anchor.view(np.int64)), pa.array(cuts.content.view(np.int64)), rows.column(0).take(pa.array(cuts.document)),
                 pa.array((cuts.begin - first[cuts.document]).astype(np.int32)), pa.array(np.full(len(sends), single)),
                 pa.array([packed[8 * a:8 * b] if s else None
                           for a, b, s in zip(cuts.begin.tolist(), cuts.end.tolist(), sends.tolist())], pa.binary())],
                ["anchor", "content", "doc_id", "first_window", "single", "words"])

        shared = _listed(cuts.anchor, cuts.document, rows.column(2))
        indexed = Cuts(*(part[shared] for part in (cuts.document, cuts.anchor, cuts.begin, cuts.end, cuts.content)))
        yield found(indexed, False, _listed(indexed.content, indexed.document, rows.column(3)))
        crowded = _listed(cuts.anchor, cuts.document, rows.column(4))
        if crowded.any():
            windows = cuts.windows(words, crowded)
            yield found(windows, True, np.zeros(len(windows.begin), bool))


def index_runs(batches: Iterator[pa.RecordBatch], most_bytes: int = INDEX_BYTES) -> Iterator[pa.Table]:
    """Cut rows in order of anchor and content into runs of whole anchors, each stretch once."""
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content = batch["anchor"].to_numpy(), batch["content"].to_numpy()
        next_anchor = np.append(last is None or last[0] != anchor[0], anchor[1:] != anchor[:-1])
        new = next_anchor | np.append(last is None or last[1] != content[0], content[1:] != content[:-1])
        last = anchor[-1], content[-1]
        batch, borders = batch.filter(pa.array(new)), np.flatnonzero(next_anchor[new])
        if size >= most_bytes and len(borders):
            yield pa.Table.from_batches([*held, batch[:borders[0]]]).combine_chunks()
            held, size, batch = [], 0, batch[borders[0]:]
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in index_runs(batches):
        yield from _search(run)


def _search(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For every stretch of an index, the smallest doc_id that holds each of its windows."""
    stretches, owners = table["words"].to_pylist(), table["doc_id"].to_numpy()
    sizes = np.array([len(s) // 8 for s in stretches])
    words = np.frombuffer(b"".join(stretches), np.uint64)
    at = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
    symbols = np.zeros(len(words) + len(sizes), np.int64)
    symbols[at] = np.unique(words, return_inverse=True)[1] + 1
    index = FmIndex(symbols, WINDOW_WORDS)
    counts = sizes - WINDOW_WORDS + 1
    bounds = np.concatenate([[0], np.cumsum(counts)])
    begins = np.repeat(np.cumsum(sizes + 1) - sizes - 1 - bounds[:-1], counts) + np.arange(bounds[-1])
    owner_at = np.repeat(owners, sizes + 1)[index.suffixes]
    lowest = np.repeat(owners, counts)
    for part in range(0, len(begins), 1 << 15):
        rows, low, high = index.repeated(symbols[begins[part:part + (1 << 15), None] + np.arange(WINDOW_WORDS)])
        if len(rows):
            range_low, one, which = np.unique(low, return_index=True, return_inverse=True)
            edges = np.stack([range_low, high[one]], axis=1).reshape(-1)  # ranges of equally long patterns never overlap
            lowest[part + rows] = np.minimum.reduceat(np.append(owner_at, owner_at[-1]), edges)[::2][which]
    for start in range(0, len(sizes), 10_000):
        end = min(start + 10_000, len(sizes))
        yield pa.RecordBatch.from_arrays(
            [table["anchor"].slice(start, end - start).combine_chunks(), table["content"].slice(start, end - start).combine_chunks(),
             pa.ListArray.from_arrays(pa.array((bounds[start:end + 1] - bounds[start]).astype(np.int32)),
                                      pa.array(lowest[bounds[start]:bounds[end]]))], ["anchor", "content", "holders"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id and windows: first words of all windows that a smaller doc_id holds too."""
    texts = docs.select("doc_id", "text")
    cuts = texts.mapInArrow(_document_cuts, "doc_id long, anchor long, content long")
    around, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy("doc_id")
    shared = cuts.repartition("anchor").withColumn("copy", F.row_number().over(same)) \
        .select("*", F.min("doc_id").over(around).alias("lowest"), F.max("doc_id").over(around).alias("highest"),
                (F.count_if(F.col("copy") == 1).over(around) > INDEXED_STRETCHES).alias("crowded")) \
        .filter("lowest <> highest") \
        .groupBy("doc_id").agg(F.expr("collect_set(anchor) filter (where not crowded)").alias("anchors"),
                               F.expr("collect_set(content) filter (where not crowded and copy = 1)").alias("sent"),
                               F.expr("collect_set(anchor) filter (where crowded)").alias("crowded"))
    stretches = written(texts.join(shared, "doc_id").mapInArrow(
        _stretches, "anchor long, content long, doc_id long, first_window int, single boolean, words binary"), "shared-stretches")
    indexed = stretches.filter("words is not null").select("anchor", "content", "doc_id", "words") \
        .repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(
            _search_shard, "anchor long, content long, holders array<long>")
    found = indexed.union(stretches.filter("single").groupBy("anchor", "content").agg(F.array(F.min("doc_id")).alias("holders")))
    matched = stretches.drop("single", "words").join(found, ["anchor", "content"]).select(
        "doc_id", F.expr("transform(filter(sequence(0, size(holders) - 1), i -> holders[i] < doc_id), i -> i + first_window)").alias("w"))
    return matched.filter("size(w) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("w")).alias("windows"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    A word is removed if a window of ``WINDOW_WORDS`` consecutive words covers
    it that also occurs in a document with a smaller ``doc_id``. Windows are
    judged on the input. Kept words are joined by one space. Null texts have no
    words; repeated rows are treated alike; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            starts, ends, first = word_bounds(data, offsets)
            text, at = joined_words(data, starts, ends)
            change = np.zeros(len(starts) + 1, np.int64)
            lists = rows.column(2)
            begins = np.repeat(first[:-1], [len(w or ()) for w in lists.to_pylist()]) + lists.flatten().to_numpy(zero_copy_only=False)
            np.add.at(change, begins.astype(np.int64), 1)
            np.add.at(change, begins.astype(np.int64) + WINDOW_WORDS, -1)
            kept = np.cumsum(change)[:-1] == 0
            sizes = np.diff(np.concatenate([at, [len(text)]]))
            text_kept, kept_before = text[np.repeat(kept, sizes)].tobytes(), np.concatenate([[0], np.cumsum(np.where(kept, sizes, 0))])
            counts = np.concatenate([[0], np.cumsum(kept)])
            texts = [text_kept[a:max(a, b - 1)].decode() for a, b in zip(kept_before[first[:-1]].tolist(), kept_before[first[1:]].tolist())]
            n_words = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n_words), pa.array(n_words - (counts[first[1:]] - counts[first[:-1]])), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    marked = docs.select("doc_id", "text").join(repeated_windows(docs), "doc_id", "left")
    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")
