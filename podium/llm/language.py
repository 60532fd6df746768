"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over byte embeddings; the strongest response of each filter in a window feeds
a softmax over the languages. The network is small enough to train in numpy on
a bounded sample, and runs over whole texts in batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from podium.llm.sampling import bounded_sample
from podium.llm.text import segment_sums, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 4
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 12
UNKNOWN = "und"


class ByteConvNet:
    """Embeddings, filters per width, and the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.weights = {"embedding": draw(256, EMBEDDING, scale=0.7),
                        "output": draw(FILTERS * len(WIDTHS), len(languages), scale=0.2),
                        "bias": np.zeros(len(languages), np.float32)}
        for width in WIDTHS:
            self.weights[width] = draw(width * EMBEDDING, FILTERS, scale=(width * EMBEDDING) ** -0.5)

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Filter responses (windows, positions, filters) of one width."""
        flat = self.weights["embedding"][windows.reshape(-1)].reshape(-1)
        out = np.zeros((windows.size, FILTERS), np.float32)
        for phase in range(width):  # positions phase, phase + width, ... are consecutive rows of memory
            rows = (windows.size - phase) // width
            part = flat[phase * EMBEDDING:(phase + rows * width) * EMBEDDING].reshape(rows, -1)
            out[phase::width][:rows] = part @ self.weights[width]
        return out.reshape(*windows.shape, FILTERS)[:, :windows.shape[1] - width + 1]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self._responses(windows, w).max(axis=1) for w in WIDTHS], axis=1)
        return self._log_softmax(np.maximum(pooled, 0) @ self.weights["output"] + self.weights["bias"])

    @staticmethod
    def _log_softmax(scores: np.ndarray) -> np.ndarray:
        scores = scores - scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> dict:
        """Gradient of the mean negative log-likelihood for each weight array."""
        peaks, pooled = [], []
        for width in WIDTHS:
            responses = self._responses(windows, width)
            peak = responses.argmax(axis=1)
            peaks.append(peak)
            pooled.append(np.take_along_axis(responses, peak[:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = np.exp(self._log_softmax(hidden @ self.weights["output"] + self.weights["bias"]))
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        back = (error @ self.weights["output"].T) * (hidden > 0)
        found = {"output": hidden.T @ error, "bias": error.sum(axis=0), "embedding": np.zeros((256, EMBEDDING), np.float32)}
        for i, width in enumerate(WIDTHS):
            signal = back[:, i * FILTERS:(i + 1) * FILTERS]
            at = peaks[i][:, :, None] + np.arange(width)
            seen = windows[np.arange(len(windows))[:, None, None], at]
            patches = self.weights["embedding"][seen].reshape(*signal.shape, -1)
            found[width] = np.einsum("bf,bfp->pf", signal, patches)
            spread = signal[:, :, None] * self.weights[width].T[None]
            np.add.at(found["embedding"], seen.reshape(-1), spread.reshape(-1, EMBEDDING))
        return found

    def fit(self, windows: np.ndarray, wanted: np.ndarray, epochs: int = EPOCHS, batch: int = 64,
            rate: float = 0.01, seed: int = 0) -> ByteConvNet:
        """Adam over shuffled batches."""
        rng, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(wanted))
            for at in range(0, len(order), batch):
                chosen, step = order[at:at + batch], step + 1
                for k, g in self.gradients(windows[chosen], wanted[chosen]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - np.float32(rate) * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
        return self


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows that cover every text, the first window of each text
    (one entry more than texts), and how many bytes each window holds."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // WINDOW), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    windows[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], lengths)] = data
    filled = np.full(first[-1], WINDOW)
    filled[first[1:] - 1] = lengths - (counts - 1) * WINDOW
    return windows.reshape(-1, WINDOW), first, filled


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteConvNet | None:
    """Fit the network on one window from each of a bounded sample of texts.

    ``labelled`` has doc_id, text and lang. About ``per_language`` texts of each
    language are drawn; the window's place in the text is drawn by hash. Rows
    with a null text or lang are ignored. Returns None if none is left.
    """
    usable = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - F.lit(WINDOW // 2), F.lit(1))) + 1
    rows = bounded_sample(usable, "lang", per_language).select(
        "doc_id", "lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("text")).orderBy("doc_id").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for window, row in zip(windows, rows):
        piece = row.text.encode()[:WINDOW]
        window[:len(piece)] = np.frombuffer(piece, np.uint8)
    return ByteConvNet(languages).fit(windows, np.array([languages.index(r.lang) for r in rows]))


def identify_languages(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """doc_id, lang_pred and score of every text.

    The windows' log-probabilities are averaged by the bytes they hold; score
    is the winner's probability. A text that is null or has no letter gives
    ``und`` with score 0, and so do all texts if there is no model.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, slice_bytes=1 << 19):
            letters = part.column(2).to_numpy(zero_copy_only=False)
            if model is None:
                names, scores = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
            else:
                windows, first, filled = windows_of(data, offsets)
                step = 1 << 12
                logs = np.concatenate([model.log_probabilities(windows[at:at + step]) for at in range(0, len(windows), step)])
                means = segment_sums(logs * filled[:, None], first) / np.maximum(np.diff(offsets), 1)[:, None]
                chances = np.exp(ByteConvNet._log_softmax(means))
                names = np.where(letters, np.array(model.languages, object)[chances.argmax(axis=1)], UNKNOWN)
                scores = np.where(letters, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
