"""Phrases whose words occur together far more often than apart, per language.

A phrase can only be frequent where all shorter ones in it are, so candidates
grow word by word. Each length has one pass over the texts that counts
hashes of phrases; frequent ones are marked in a set of bits whose size is
fixed. One more pass then counts the words themselves of all phrases that are marked.
Two phrases with one mark cost some rows more, never a wrong count, and the number
of passes does not depend on how many phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from podium.llm.storage import written
from podium.llm.text import LOWER_ASCII, joined_words, mixed, text_slices, word_bounds, word_hashes
from podium.operators.ranking import top_n_per_group

MARK_BYTES = 16 << 20
BLOCK_BITS = 15  # bitmap_construct_agg fills 2 ** 15 bits at a time
NO_LANGUAGE = "und"
PIECE_END = 10

# Lower case; tabs become spaces, and what ends a piece becomes a line feed.
CLEAN = LOWER_ASCII.copy()
CLEAN[9] = 32
CLEAN[list(b".,;:!?\n\v\f\r")] = PIECE_END


class Words:
    """The words of some documents: each is followed by one space, or by a line feed where its piece ends."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        data = CLEAN[data]
        starts, ends, first_words = word_bounds(data, offsets)
        self.bytes, self.starts = joined_words(data, starts, ends)
        self.ends = np.append(self.starts[1:], len(self.bytes)) - 1
        piece = np.cumsum(data == PIECE_END, dtype=np.int32)[starts]
        last = np.ones(len(starts), bool)
        last[:-1] = piece[1:] != piece[:-1]
        last[first_words[1:][first_words[1:] > 0] - 1] = True
        self.bytes[self.ends[last]] = PIECE_END
        # How many words are left in the piece, this one included.
        closing = np.flatnonzero(last)
        self.left = closing[np.searchsorted(closing, np.arange(len(starts)))] + 1 - np.arange(len(starts)) if len(starts) else starts
        languages = rows.column(rows.schema.get_field_index("lang")).dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(first_words))
        self.hashes = word_hashes(data, starts, ends)
        self.language_hashes = np.array([xxhash.xxh64_intdigest(lang) for lang in self.languages], np.uint64)

    def codes(self, size: int, begins: np.ndarray) -> np.ndarray:
        """Hashes of language and phrase, for the ``size`` words from each of the words ``begins`` on."""
        codes = self.language_hashes[self.language[begins]]
        for nth in range(size):
            codes = mixed(codes + self.hashes[begins + nth])
        return codes.view(np.int64)

    def marked(self, size: int, marks: np.ndarray) -> np.ndarray:
        """For each word, whether the phrase of ``size`` words that begins there is marked."""
        begins = np.flatnonzero(self.left >= size)
        place = self.codes(size, begins) % (8 * len(marks))
        found = np.zeros(len(self.left), bool)
        found[begins] = marks[place >> 3] >> (place & 7) & 1
        return found

    def tally(self, size: int, begins: np.ndarray) -> pa.RecordBatch:
        """lang, size, phrase, seen: the distinct phrases of ``size`` words from the words ``begins`` on."""
        _, one, seen = np.unique(self.codes(size, begins), return_index=True, return_counts=True)
        begins = begins[one]
        low, high = self.starts[begins], self.ends[begins + size - 1]
        bounds = np.append(0, np.cumsum(high - low))
        text = self.bytes[np.arange(bounds[-1]) + np.repeat(low - bounds[:-1], high - low)]
        phrases = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(text)).cast(pa.string())
        languages = pa.array(self.languages, pa.string()).take(pa.array(self.language[begins]))
        return pa.RecordBatch.from_arrays([languages, pa.repeat(size, len(begins)).cast(pa.int32()), phrases, pa.array(seen)],
                                          ["lang", "size", "phrase", "seen"])


def mark_frequent(docs: DataFrame, size: int, min_count: int, shorter: np.ndarray) -> np.ndarray:
    """Marks of all phrases of ``size`` words that occur ``min_count`` times in ``docs`` (lang, text), and of few others.

    ``shorter`` has the marks of phrases with one word less; for two words it is not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(*part)
            likely = words.left >= size
            if size > 2:
                known = np.append(words.marked(size - 1, shared.value), False)
                likely &= known[:-1] & known[1:]
            codes, seen = np.unique(words.codes(size, np.flatnonzero(likely)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(seen)], ["code", "seen"])

    often = docs.mapInArrow(hashes, "code long, seen long").groupBy("code").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= min_count)
    place = F.pmod("code", F.lit(8 * len(shorter)))
    blocks = often.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bit")).groupBy(
        "block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = np.zeros(len(shorter), np.uint8)
    for block, bits in blocks.collect():  # together as large as the marks
        at = block << BLOCK_BITS - 3
        marks[at:at + len(bits)] = np.frombuffer(bits, np.uint8)[:len(marks) - at]
    return marks


def count_phrases(docs: DataFrame, marks: list[np.ndarray]) -> DataFrame:
    """lang, size, phrase, seen: occurrences of all words and of marked phrases in ``docs`` (lang, text), overlaps included.

    ``marks`` are those of phrases of two words, of three, and so on. Phrases are words in lower case joined by one space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(*part)
            yield words.tally(1, np.arange(len(words.left)))
            for size, marked in enumerate(shared.value, 2):
                yield words.tally(size, np.flatnonzero(words.marked(size, marked)))

    return docs.mapInArrow(tallies, "lang string, size int, phrase string, seen long").groupBy(
        "lang", "size", "phrase").agg(F.sum("seen").alias("seen"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
                 mark_bytes: int = MARK_BYTES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``top`` phrases of each language.

    A phrase has 2 to ``max_words`` words within a piece of text (pieces end at
    ``.,;:!?`` and line ends) and occurs ``a >= min_count`` times. Cut in two parts that occur
    ``l`` and ``r`` times, it scores ``1000000 * a * a / (l * r)``, rounded down; the
    cut with the lowest score counts, then the first. ``n`` is the number of words
    in the language. Phrases inside a longer one that has at least ``covered_percent`` of
    their occurrences are left out. Ties rank by ``a``, then by the phrase's bytes.

    A null language is ``und``; null and empty texts have no words. Repeated rows
    count as often as they occur, extra columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    marks = []
    for size in range(2, max_words + 1):
        marks.append(mark_frequent(docs, size, min_count, marks[-1] if marks else np.zeros(mark_bytes, np.uint8)))
    parts = written(count_phrases(docs, marks).filter((F.col("size") == 1) | (F.col("seen") >= min_count)), "phrase-counts")
    words, counted = parts.filter("size = 1"), parts.filter("size > 1").select("lang", "phrase", "seen")

    cut = counted.withColumn("words", F.split("phrase", " ")).withColumn("cut", F.expr("explode(sequence(1, size(words) - 1))"))
    cut = cut.selectExpr("lang", "phrase", "seen as a", "cut", "array_join(slice(words, 1, cut), ' ') as head",
                         "array_join(slice(words, cut + 1, size(words)), ' ') as tail")
    exact = "cast({} as decimal(16, 0))".format
    scored = cut.join(parts.selectExpr("lang", "phrase as head", "seen as l"), ["lang", "head"]).join(
        parts.selectExpr("lang", "phrase as tail", "seen as r"), ["lang", "tail"]).withColumn(
        "score", F.expr(f"1000000 * {exact('a')} * {exact('a')} div ({exact('l')} * {exact('r')})"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = counted.withColumn("words", F.split("phrase", " ")).filter("size(words) > 2").selectExpr(
        "lang", "seen", "words", "explode(sequence(2, size(words) - 1)) as length").selectExpr(
        "lang", "seen", "words", "length", "explode(sequence(1, size(words) - length + 1)) as start").selectExpr(
        "lang", "seen", "array_join(slice(words, start, length), ' ') as phrase")
    around = inner.groupBy("lang", "phrase").agg(F.max("seen").alias("around"))
    free = best.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))
    total = words.groupBy("lang").agg(F.sum("seen").alias("n"))
    ranked = top_n_per_group(free.select("lang", "phrase", "a", "best.l", "best.r", "best.score"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
