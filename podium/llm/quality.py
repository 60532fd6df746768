"""Text quality by ordinal regression on graded ratings.

A cumulative-link model gives every text one number from shared weights on
hashed text features, and places the grades on that line by ordered
thresholds: P(grade <= k) = logistic(threshold[k] - number). One set of
weights thus serves all grades, and a text gets an expected grade as well as
the probability of reaching any given grade.

The features describe how a text is written rather than what it says:
hashed sequences of letter classes (small, capital, digit, each sign), words
repeated at a short distance, and the lengths of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from podium.llm.sampling import bounded_sample
from podium.llm.text import gram_hashes, gram_mask, segment_sums, text_slices, word_bounds, word_hashes

BITS = 11
GRAM = 3
REPEAT_DISTANCES = (1, 2, 3)
SAMPLE_PER_GRADE = 2500

# Small letters and bytes beyond ASCII count as one class, capitals as another,
# digits as a third, white space as a fourth; every other sign stays itself.
LETTER_CLASS = np.arange(256, dtype=np.uint8)
LETTER_CLASS[97:123] = LETTER_CLASS[128:] = ord("a")
LETTER_CLASS[65:91] = ord("A")
LETTER_CLASS[48:58] = ord("0")
LETTER_CLASS[9:14] = ord(" ")

N_FEATURES = (1 << BITS) + len(REPEAT_DISTANCES)


@dataclass
class OrdinalModel:
    """Grades in order, one threshold between each two, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def at_most(self, position: np.ndarray) -> np.ndarray:
        """P(grade <= grades[k]) for every text and k; the last column is 1."""
        below = 1 / (1 + np.exp(-np.clip(self.thresholds - position[:, None], -50, 50)))
        return np.concatenate([below, np.ones((len(position), 1))], axis=1)

    def expected_grade(self, position: np.ndarray) -> np.ndarray:
        return np.diff(self.at_most(position), axis=1, prepend=0) @ self.grades

    def reaches(self, position: np.ndarray, grade: float) -> np.ndarray:
        """P(grade >= ``grade``)."""
        below = int(np.searchsorted(self.grades, grade))
        return np.ones(len(position)) if below == 0 else 1 - self.at_most(position)[:, below - 1]


def _repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each text's words equal to the word 1, 2 or 3 places before."""
    starts, ends, first = word_bounds(data, offsets)
    words, totals = word_hashes(data, starts, ends), np.maximum(np.diff(first), 1)
    shares = np.zeros((len(offsets) - 1, len(REPEAT_DISTANCES)))
    for i, apart in enumerate(REPEAT_DISTANCES):
        same = np.zeros(len(words))
        same[apart:] = words[apart:] == words[:-apart]
        shares[:, i] = segment_sums(same, first) / totals
    return shares


def positions(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The model's number for every text: feature shares times weights."""
    buckets = gram_hashes(LETTER_CLASS[data], GRAM, BITS)
    per_byte = np.where(gram_mask(len(data), offsets, GRAM), weights[buckets], 0.0)
    return segment_sums(per_byte, offsets) / np.maximum(np.diff(offsets), 1) + _repeats(data, offsets) @ weights[1 << BITS:]


def _features(docs: DataFrame) -> DataFrame:
    """grade and the non-zero feature shares of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            buckets = gram_hashes(LETTER_CLASS[data], GRAM, BITS)
            whole, repeats, places, shares = gram_mask(len(data), offsets, GRAM), _repeats(data, offsets), [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                row = np.concatenate([np.bincount(buckets[a:b][whole[a:b]], minlength=1 << BITS) / max(b - a, 1), repeats[i]])
                places.append(np.flatnonzero(row).astype(np.int32))
                shares.append(row[places[-1]].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(places, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                ["doc_id", "grade", "places", "shares"])

    return docs.select("doc_id", "text", F.col("grade").cast("double").alias("grade")).mapInArrow(
        run, "doc_id long, grade double, places array<int>, shares array<float>")


def train_quality_model(rated: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel | None:
    """Fit the model on ``rated`` (doc_id, text, grade).

    Grades are numbers, higher is better. About ``per_grade`` texts of each
    grade are drawn; only their features reach the driver. Rows without a
    grade are ignored. With fewer than two grades there is no model (None).
    """
    usable = rated.filter("grade is not null").select("doc_id", "text", "grade")
    rows = _features(bounded_sample(usable, "grade", per_grade)).orderBy("doc_id").toArrow()
    grades, wanted = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return None
    design = np.zeros((len(wanted), N_FEATURES), np.float32)
    for row, places, shares in zip(design, rows["places"], rows["shares"]):
        row[places.values.to_numpy()] = shares.values.to_numpy()
    scale = design.std(axis=0) + 1e-3
    thresholds, weights = fit_ordinal(design / scale, wanted, len(grades))
    return OrdinalModel(grades, thresholds, weights / scale)


def fit_ordinal(design: np.ndarray, wanted: np.ndarray, n_grades: int, steps: int = 300, rate: float = 0.02,
                penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and weights by Adam on the penalised mean log-likelihood.

    Every grade has the same total weight. Thresholds stay in order because
    they are a first value plus exponentials.
    """
    share = 1 / (n_grades * np.bincount(wanted, minlength=n_grades)[wanted])
    state = np.concatenate([[-0.5 * (n_grades - 2)], np.zeros(n_grades - 2), np.zeros(design.shape[1])])
    first, second = np.zeros_like(state), np.zeros_like(state)
    logistic = lambda v: 1 / (1 + np.exp(-np.clip(v, -50, 50)))
    for step in range(1, steps + 1):
        gaps, weights = np.exp(state[1:n_grades - 1]), state[n_grades - 1:]
        thresholds = state[0] + np.concatenate([[0], np.cumsum(gaps)])
        position = design @ weights.astype(np.float32)
        below = np.concatenate([[[0.0]] * len(wanted), logistic(thresholds - position[:, None]), [[1.0]] * len(wanted)], axis=1)
        low, high = below[np.arange(len(wanted)), wanted], below[np.arange(len(wanted)), wanted + 1]
        # Derivatives of -log(high - low) by the upper and the lower threshold.
        upper = -share * high * (1 - high) / np.maximum(high - low, 1e-9)
        lower = share * low * (1 - low) / np.maximum(high - low, 1e-9)
        by_threshold = (np.bincount(wanted, upper, n_grades)[:-1] + np.bincount(wanted, lower, n_grades)[1:])
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([[later[0]], later[1:] * gaps, design.T @ -(upper + lower).astype(np.float32) + penalty * weights])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        state = state - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return state[0] + np.concatenate([[0], np.cumsum(np.exp(state[1:n_grades - 1]))]), state[n_grades - 1:]


def _scores(model: OrdinalModel | None, grade: float, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if model is None:
        return np.full(len(offsets) - 1, np.nan), np.ones(len(offsets) - 1)
    found = positions(data, offsets, model.weights)
    return model.expected_grade(found), model.reaches(found, grade)


def score_quality(docs: DataFrame, model: OrdinalModel | None, grade: float) -> DataFrame:
    """``docs`` with expected_grade and good_chance, the probability of ``grade`` or better.

    Existing columns of these names are replaced. A null text is an empty one.
    Without a model every text has a null expected grade and a good_chance of 1.
    """
    kept = [c for c in docs.columns if c not in ("expected_grade", "good_chance")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            expected, chance = _scores(model, grade, data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(expected, from_pandas=True), pa.array(chance)],
                [*rows.schema.names, "expected_grade", "good_chance"])

    source = docs.select(kept)
    scores = [T.StructField("expected_grade", T.DoubleType()), T.StructField("good_chance", T.DoubleType())]
    return source.mapInArrow(run, T.StructType([*source.schema.fields, *scores]))
