"""Feature extraction for the two co-training views, and the linear classifier trained on each.

The ``content`` view uses a text's words and character distribution. The ``page`` view uses only source metadata and
layout, not the words themselves. Each view consists of a few numeric features (measures) and a set of hashed tokens.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from panelcast.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    row_sums,
    run_offsets,
    unpack_binary,
)
from panelcast.llm.repetition import SYMBOLS, find_repeated_words
from panelcast.llm.words import Words, slice_batches

VIEWS = ("content", "page")
TOKEN_BITS = 20
# Byte classes whose relative frequency in a text is used as a feature.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SYMBOLS,
    b"!?",
    b".,;:",
)
# Lowercases ASCII letters and replaces punctuation with spaces.
WORD_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Chi-square feature selection threshold. Drops tokens whose association with the label could easily be due to chance.
MIN_CHI_SQUARE = 16.0


def build_document_views(docs_df: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id`` with binary-packed ``<view>_measures`` and ``<view>_tokens`` for both views."""
    tags = (
        array(*(F.hash(lit(name), col(name)) for name in metadata_cols))
        .cast("array<int>")
        .alias("tags")
    )
    view_schema = ", ".join(
        f"{view}_measures binary, {view}_tokens binary" for view in VIEWS
    )
    return docs_df.select(col("doc_id").cast("long"), "text", tags).mapInArrow(
        _extract_view_features, f"doc_id long, {view_schema}"
    )


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on one view's standardised measures and indicators for its chi-square-selected tokens."""

    view: str
    centre: np.ndarray
    scale: np.ndarray
    measure_weights: np.ndarray
    tokens: np.ndarray
    token_weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, view: str, rows: pa.Table, labels: np.ndarray) -> ViewClassifier:
        measures, tokens, offsets = _unpack_view(view, rows)
        row_idx = np.repeat(np.arange(len(labels)), np.diff(offsets))
        doc_freq = np.bincount(tokens, minlength=2**TOKEN_BITS)
        deviation = np.bincount(tokens, labels[row_idx] - labels.mean(), 2**TOKEN_BITS)
        variance = labels.var() * doc_freq * (1 - doc_freq / len(labels))
        chi_square = np.maximum(np.abs(deviation) - 0.5, 0) ** 2 / (variance + 1e-9)
        is_significant = chi_square >= MIN_CHI_SQUARE
        vocab = np.flatnonzero(is_significant)
        in_vocab = is_significant[tokens]

        mean = measures.mean(axis=0)
        std = np.maximum(measures.std(axis=0), 1e-3)
        # Scale tokens by their chi-square so the L2 penalty shrinks strong tokens less than marginal ones.
        token_scale = np.minimum(chi_square[vocab] / (2 * MIN_CHI_SQUARE), 4)
        presence = PresenceMatrix(
            np.searchsorted(vocab, tokens[in_vocab]),
            counts_to_offsets(row_sums(in_vocab, offsets)),
            token_scale,
        )
        weights, bias = fit_logistic((measures - mean) / std, labels, presence=presence)
        return cls(
            view,
            mean,
            std,
            weights[: len(mean)],
            vocab,
            weights[len(mean) :] * token_scale,
            bias,
        )

    def calibrated(self, rows: pa.Table, labels: np.ndarray) -> ViewClassifier:
        """Return a copy calibrated by Platt scaling on ``rows``, which must be held out from training."""
        (slope,), intercept = fit_platt(self.log_odds(rows)[:, None], labels)
        weights = {
            "measure_weights": slope * self.measure_weights,
            "token_weights": slope * self.token_weights,
        }
        return replace(self, **weights, bias=slope * self.bias + intercept)

    def log_odds(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        measures, tokens, offsets = _unpack_view(self.view, rows)
        weights = np.zeros(2**TOKEN_BITS, np.float32)
        weights[self.tokens] = self.token_weights
        standardised = (measures - self.centre) / self.scale
        return (
            (standardised * self.measure_weights).sum(axis=1)
            + row_sums(weights.take(tokens), offsets)
            + self.bias
        )


@dataclass(frozen=True)
class PresenceMatrix:
    """CSR-style sparse matrix. ``columns`` lists each row's non-zero entries, each equal to its column's ``scale``."""

    columns: np.ndarray
    offsets: np.ndarray
    scale: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return row_sums((weights * self.scale).take(self.columns), self.offsets)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                self.columns, np.repeat(values, np.diff(self.offsets)), len(self.scale)
            )
            * self.scale
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_platt(log_odds: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit Platt scaling on columns of log-odds. Label smoothing prevents overconfidence on small samples."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    return fit_logistic(
        log_odds,
        np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)),
        0.1,
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float = 1.0,
    presence: PresenceMatrix | None = None,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with damped Newton steps until convergence. Return weights and bias.

    The columns of ``presence`` follow those of ``features``. Only Hessian-vector products are computed, so memory
    scales with the number of non-zero entries rather than quadratically with the number of columns.
    """
    presence = presence or PresenceMatrix(
        np.empty(0, np.int64), np.zeros(len(targets) + 1, np.int64), np.empty(0)
    )
    num_dense = features.shape[1]
    penalties = np.append(np.full(num_dense + len(presence.scale), l2_penalty), 0.01)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (
            features @ weights[:num_dense]
            + presence.times(weights[num_dense:-1])
            + weights[-1]
        )

    def transpose_matvec(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [values @ features, presence.transposed_times(values), [values.sum()]]
        )

    def hessian_matvec(variances: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            transpose_matvec(variances * compute_margins(direction))
            + penalties * direction
        )

    def loss(weights: np.ndarray) -> float:
        margins = compute_margins(weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    weights, improvement = np.zeros(len(penalties)), np.inf
    while improvement > 1e-6:
        probs = probability(compute_margins(weights))
        step = _solve_conjugate_gradient(
            partial(hessian_matvec, probs * (1 - probs)),
            transpose_matvec(targets - probs) - penalties * weights,
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights += step
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite linear system with the conjugate gradient method, to a relative residual of 1e-3."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    error = rhs @ rhs
    while error > 1e-6 * (rhs @ rhs):
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / error * direction
        error = residual @ residual
    return solution


def _unpack_view(
    view: str, rows: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    measures = (
        unpack_binary(rows[f"{view}_measures"], np.float32)[0]
        .reshape(len(rows), -1)
        .astype(np.float64)
    )
    return measures, *unpack_binary(rows[f"{view}_tokens"], np.uint32)


def _extract_view_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        columns = {"doc_id": batch["doc_id"]}
        for view, (measures, tokens, offsets) in zip(
            VIEWS,
            (
                _extract_content_features(batch, words),
                _extract_page_features(batch, words),
            ),
        ):
            row_offsets = np.arange(len(batch) + 1) * len(measures)
            columns[f"{view}_measures"] = pack_binary(
                np.column_stack(measures).astype(np.float32).ravel(), row_offsets
            )
            columns[f"{view}_tokens"] = pack_binary(
                (tokens % 2**TOKEN_BITS).astype(np.uint32), offsets
            )
        yield pa.record_batch(columns)


def _extract_content_features(
    batch: pa.RecordBatch, words: Words
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    normalised = Words(batch["text"], WORD_NORMALIZATION_TABLE)
    hashes = normalised.hashes()
    lengths = normalised.lengths()
    word_count = np.maximum(normalised.counts, 1)
    row_prefixes = np.arange(len(batch) + 1) << TOKEN_BITS
    tokens = np.sort(
        np.repeat(row_prefixes[:-1], normalised.counts)
        | (hashes >> 64 - TOKEN_BITS).astype(np.int64)
    )
    tokens = tokens[run_offsets(tokens)[:-1]]
    offsets = np.searchsorted(tokens, row_prefixes)
    measures = [
        np.sqrt(words.count_bytes(byte_class) / np.diff(words.bounds))
        for byte_class in BYTE_CLASSES
    ]
    measures += [
        normalised.per_text(lengths <= 3) / word_count,
        np.log1p(normalised.per_text(lengths) / word_count),
        np.log(np.diff(offsets) + 1) / np.log(word_count + 1),
        normalised.per_text(next(find_repeated_words(normalised, hashes, [5])))
        / word_count,
        word_count**-0.5,
    ]
    return measures, tokens, offsets


def _extract_page_features(
    batch: pa.RecordBatch, words: Words
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    line_text_idx, line_offsets, is_repeated = words.lines()
    text_offsets = np.searchsorted(line_text_idx, np.arange(len(batch) + 1))
    byte_count = np.diff(words.bounds)
    line_count = np.maximum(np.diff(text_offsets), 1)
    words_per_line = np.diff(line_offsets)
    ends_sentence = np.isin(
        words.data[words.ends[line_offsets[1:] - 1] - 1], list(b".?")
    )
    measures = [
        np.log(byte_count),
        byte_count**-0.5,
        np.log(line_count),
        np.log1p(words.counts / line_count),
    ]
    measures += [
        row_sums(mask, text_offsets) / line_count
        for mask in (is_repeated, ends_sentence, words_per_line <= 3)
    ]
    offsets = batch["tags"].offsets.to_numpy()
    return measures, batch["tags"].flatten().to_numpy(), offsets - offsets[0]
