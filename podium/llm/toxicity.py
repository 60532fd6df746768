"""Toxic passages as maximum-scoring segments.

Every byte gets the log-odds of the short letter sequence that ends there:
how much more often labelled toxic texts hold it than clean ones, with a
Dirichlet prior that pulls rare sequences to zero. Toxic passages are then the
maximal segments of positive total score. The best segment of a harmless text
follows an extreme-value law in the text's length, which turns scores into
comparable significances and, with the labels, into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from podium.llm.sampling import bounded_sample
from podium.llm.text import LOWER_ASCII, gram_hashes, gram_mask, text_slices

GRAM = 5
BITS = 18
PRIOR = 20.0
DRIFT = 0.6
CALIBRATION_PER_LABEL = 5000
SIGNIFICANT = 1e-3


@dataclass
class ToxicityModel:
    """Log-odds per bucket, the extreme-value law (rate and scale) of harmless
    texts, and the logistic curve from significance to probability."""

    log_odds: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def significance(self, best: np.ndarray, length: np.ndarray) -> np.ndarray:
        """-ln of the number of such segments expected in harmless text that long."""
        return self.rate * best - np.log(self.scale * np.maximum(length, 1))

    def evidence(self, scores: np.ndarray, counts: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Per text: the total significance of its significant segments or, without any, that of the best one.

        ``scores`` are the segments of all texts in a row, ``counts`` how many each has.
        """
        text = np.repeat(np.arange(len(counts)), counts)
        each, best = self.significance(scores, length[text]), self.significance(np.zeros(len(counts)), length)
        np.maximum.at(best, text, each)
        total = np.bincount(text, np.maximum(each, 0), len(counts))
        return np.where(total > 0, total, best)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -50, 50)))


def scored_bytes(data: np.ndarray, offsets: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Score of every byte; sequences over a document's border score as neutral."""
    buckets = gram_hashes(LOWER_ASCII[data], GRAM, BITS)
    return np.where(gram_mask(len(data), offsets, GRAM), log_odds[buckets], 0.0) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in one linear scan.

    These are the disjoint segments of positive total that no extension or
    part of theirs beats. Runs of equal sign are joined first. Each segment
    remembers the last one before it that starts at a lower total, so the
    search back skips what an earlier search has passed.
    """
    if not len(scores) or scores.max() <= 0:
        return []
    positive = scores > 0
    turns = np.flatnonzero(np.diff(positive)) + 1
    bounds = np.concatenate([[0], turns, [len(scores)]])
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple] = []  # start, end, total before start, total at end, place of the last one starting lower
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if not positive[start]:
            continue
        low, high = totals[start], totals[end]
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, end, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
    return [(a, b, high - low) for a, b, low, high, _ in found]


def toxic_log_odds(labelled: DataFrame) -> np.ndarray:
    """Log-odds of every bucket from all rows of ``labelled`` (text, toxic).

    Each task adds up its own texts; at most 2**BITS sums reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for rows, data, offsets in text_slices(batches):
            buckets = gram_hashes(LOWER_ASCII[data], GRAM, BITS)
            whole = gram_mask(len(data), offsets, GRAM)
            toxic = np.repeat(rows.column(1).to_numpy(zero_copy_only=False) == 1, np.diff(offsets))
            for label in (0, 1):
                totals[label] += np.bincount(buckets[whole & (toxic == label)], minlength=1 << BITS)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         ["bucket", "clean", "toxic"])

    sums = labelled.select("text", "toxic").mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, 1 << BITS))
    counts[:, sums["bucket"].to_numpy()] = [sums["clean"].to_numpy(), sums["toxic"].to_numpy()]
    share = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
    smoothed = np.log(counts + PRIOR * share[:, None]) - np.log(share)[:, None]
    return smoothed[1] - smoothed[0]


def _segments(docs: DataFrame, log_odds: np.ndarray, result, schema: str) -> DataFrame:
    """``result(rows, scores, counts, lengths)`` for every slice of documents: the scores of all their
    maximal segments in a row, how many each document has, and the documents' lengths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            scores = scored_bytes(data, offsets, log_odds)
            found = [[s for _, _, s in maximal_segments(scores[a:b])] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield result(rows, np.array([s for each in found for s in each]), np.array([len(f) for f in found]), np.diff(offsets))

    return docs.mapInArrow(run, schema)


def train_toxicity_model(labelled: DataFrame, per_label: int = CALIBRATION_PER_LABEL) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1; other rows are ignored).

    Log-odds come from all rows of three quarters of the identifiers, the
    calibration from a bounded sample of the last quarter, whose texts the
    log-odds have not seen.
    """
    usable = labelled.filter("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = ToxicityModel(toxic_log_odds(usable.filter(~apart)))
    def lists(rows: pa.RecordBatch, scores: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.RecordBatch.from_arrays([rows.column(2), pa.array(lengths), pa.ListArray.from_arrays(pa.array(bounds), pa.array(scores))],
                                          ["toxic", "length", "scores"])

    sample = _segments(bounded_sample(usable.filter(apart), "toxic", per_label).select("doc_id", "text", "toxic"), model.log_odds, lists,
                       "toxic int, length long, scores array<double>").toArrow()
    length, toxic = (sample[c].to_numpy().astype(float) for c in ("length", "toxic"))
    segments = [s.values.to_numpy() for s in sample["scores"]]
    best = np.array([s.max(initial=0.0) for s in segments])
    harmless = (toxic == 0) & (best > 0)
    if harmless.sum() > 1:
        # Gumbel law by moments on scores freed of the growth with ln(length).
        for _ in range(20):
            freed = best[harmless] - np.log(np.maximum(length[harmless], 1)) / model.rate
            model.rate = float(0.5 * model.rate + 0.5 * min(np.pi / (np.sqrt(6) * max(freed.std(), 1e-3)), 10.0))
        model.scale = float(np.exp(model.rate * freed.mean() - np.euler_gamma))
    if len(set(toxic)) == 2:
        counts = np.array([len(s) for s in segments])
        model.slope, model.intercept = _logistic(model.evidence(np.concatenate(segments), counts, length), toxic)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic fit, by Newton steps."""
    centre, spread = x.mean(), x.std() + 1e-9
    design = np.stack([(x - centre) / spread, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
        weights = weights - np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * weights)
    return float(weights[0] / spread), float(weights[1] - weights[0] * centre / spread)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every text; null and empty texts hold no
    passage and get the score of a text without one."""
    def chances(rows: pa.RecordBatch, *segments: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.probability(model.evidence(*segments)))], ["doc_id", "score"])

    return _segments(docs.select("doc_id", "text"), model.log_odds, chances, "doc_id long, score double")


def toxic_passages(docs: DataFrame, model: ToxicityModel, expected: float = SIGNIFICANT) -> DataFrame:
    """Every significant passage: doc_id, first_byte, end_byte, score, passage.

    A passage is significant if harmless text as long as the document holds
    fewer than ``expected`` such segments on average.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            scores, found = scored_bytes(data, offsets, model.log_odds), []
            for doc_id, a, b in zip(rows.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                for start, end, total in maximal_segments(scores[a:b]):
                    if model.significance(np.float64(total), np.float64(b - a)) > -np.log(expected):
                        start = max(0, start - GRAM + 1)
                        found.append((doc_id, start, end, total, data[a + start:a + end].tobytes().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, (
                    pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.string()))],
                ["doc_id", "first_byte", "end_byte", "score", "passage"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, first_byte long, end_byte long, score double, passage string")
