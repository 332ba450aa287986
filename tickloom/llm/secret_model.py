"""A character-level convolutional network (CNN) that classifies candidates as secret or benign.

The input is a candidate value with its surrounding text. Convolution outputs are pooled
separately over the left context, the value and the right context, so the same string can be
classified as a key in one context and a build number in another.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import sizes_to_offsets, sanitise_text
from tickloom.llm.learning import Adam, Weights, init_weights, sigmoid, sum_by_row
from tickloom.llm.tables import bounded_sample

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 20, 40, 8

_ALPHABET = 128
_EMBEDDING = 8
_KERNEL = 4
_FILTERS = 32
_HIDDEN = 32
_INPUT_WIDTH = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
_CONV_POSITIONS = _INPUT_WIDTH - _KERNEL + 1
_VALUE_SLICE = slice(BEFORE_CHARS, BEFORE_CHARS + VALUE_CHARS)
_SEGMENT_SLICES = (
    slice(0, _VALUE_SLICE.start),
    _VALUE_SLICE,
    slice(_VALUE_SLICE.stop, _CONV_POSITIONS),
)
_TRAINING_BATCH = 64
_SCORING_BATCH = 512
_RATE = 0.01


class Candidate(NamedTuple):
    """A potential secret and its surrounding text."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    """Network weights, calibration parameters and the decision threshold."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(self.slope * _logits(self.weights, candidates) + self.intercept)


def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    confidence: float = 0.95,
    max_findings: int = 20_000,
    epochs: int = 10,
    max_value_chars: int = 400,
) -> SecretModel:
    """Fit on a sample of at most ``max_findings`` rows of before, value, after and ``is_secret``.

    The sample is split 60/20/20 for training, Platt scaling and threshold selection. The threshold
    is 0.5, or lower if needed to reach ``min_recall`` at the given ``confidence``. Unlabelled and
    duplicate rows are dropped, and null text is treated as empty. Sampled values are truncated to
    ``max_value_chars``; scanning always reads the full value.
    """
    text_cols = [
        F.right(sanitise_text("before"), F.lit(BEFORE_CHARS)).alias("before"),
        F.left(sanitise_text("value"), F.lit(max_value_chars)).alias("value"),
        F.left(sanitise_text("after"), F.lit(AFTER_CHARS)).alias("after"),
    ]
    labelled = (
        findings.select(*text_cols, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    rows = bounded_sample(labelled, max_findings).collect()
    if len({row.is_secret for row in rows}) < 2:
        raise InvalidConfig("the findings must include both secrets and look-alikes")
    candidates = [Candidate(*row[:3]) for row in rows]
    labels = np.array([row.is_secret for row in rows])
    train_end = 3 * len(rows) // 5
    calibration_end = 4 * len(rows) // 5

    weights = _fit_network(candidates[:train_end], labels[:train_end], epochs)
    slope, intercept = _fit_platt_scaling(
        _logits(weights, candidates[train_end:calibration_end]),
        labels[train_end:calibration_end],
    )
    probabilities = sigmoid(
        slope * _logits(weights, candidates[calibration_end:]) + intercept
    )
    threshold = recall_threshold(
        probabilities[labels[calibration_end:]], min_recall, confidence
    )
    return SecretModel(weights, slope, intercept, min(threshold, 0.5))


def recall_threshold(scores: np.ndarray, min_recall: float, confidence: float) -> float:
    """Return the highest threshold that meets ``min_recall`` under an exact binomial test.

    ``scores`` are the scores of true secrets. If there are too few to establish that recall, the
    threshold is 0 and every candidate is reported.
    """
    n, p_value, threshold = len(scores), 0.0, 0.0
    for n_missed, score in enumerate(np.sort(scores)):
        log_binomial_coef = (
            math.lgamma(n + 1)
            - math.lgamma(n_missed + 1)
            - math.lgamma(n - n_missed + 1)
        )
        log_outcome_prob = n_missed * math.log1p(-min_recall) + (
            n - n_missed
        ) * math.log(min_recall)
        p_value += math.exp(log_binomial_coef + log_outcome_prob)
        if p_value > 1 - confidence:
            break
        threshold = float(score)
    return threshold


def _windows(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return windows of character codes and their count per candidate. Long values span several."""
    rows, counts = [], []
    for before, value, after in candidates:
        text = (
            before[-BEFORE_CHARS:].rjust(BEFORE_CHARS)
            + value
            + after.ljust(AFTER_CHARS)
        )
        last_start = max(len(value) - VALUE_CHARS, 0)
        starts = [*range(0, last_start, VALUE_CHARS), last_start]
        for start in starts:
            stop = BEFORE_CHARS + min(start + VALUE_CHARS, len(value))
            rows.append(
                text[start:stop].ljust(_VALUE_SLICE.stop, "\0")
                + text[stop : stop + AFTER_CHARS]
            )
        counts.append(len(starts))
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _INPUT_WIDTH), np.array(counts, np.int64)


def _logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    """Return the maximum logit over each candidate's windows."""
    codes, counts = _windows(candidates)
    logits = np.empty(len(codes))
    for start in range(0, len(codes), _SCORING_BATCH):
        batch = slice(start, start + _SCORING_BATCH)
        logits[batch] = _forward(weights, codes[batch])[-1]
    return np.maximum.reduceat(logits, sizes_to_offsets(counts)[:-1])


def _forward(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    ngrams = np.lib.stride_tricks.sliding_window_view(codes, _KERNEL, axis=1)
    patches = (
        weights["embedding"].take(ngrams, axis=0).reshape(-1, _KERNEL * _EMBEDDING)
    )
    activations = patches @ weights["filters"] + weights["filter_bias"]
    activations = np.maximum(activations, 0).reshape(-1, _CONV_POSITIONS, _FILTERS)
    max_pooled = [activations[:, segment].max(axis=1) for segment in _SEGMENT_SLICES]
    pooled = np.hstack([*max_pooled, activations[:, _VALUE_SLICE].mean(axis=1)])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (
        ngrams,
        patches,
        activations,
        pooled,
        hidden,
        hidden @ weights["output"] + weights["bias"],
    )


def _gradients(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean logistic loss."""
    ngrams, patches, activations, pooled, hidden, logits = _forward(weights, codes)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    *d_max_pooled, d_mean = np.split(
        (d_hidden @ weights["hidden"].T)[:, None], len(_SEGMENT_SLICES) + 1, axis=2
    )
    d_activations = np.zeros_like(activations)
    for segment, d_max in zip(_SEGMENT_SLICES, d_max_pooled):
        max_indices = activations[:, segment].argmax(axis=1, keepdims=True)
        np.put_along_axis(d_activations[:, segment], max_indices, d_max, axis=1)
    d_activations[:, _VALUE_SLICE] += d_mean / VALUE_CHARS
    d_activations = (d_activations * (activations > 0)).reshape(-1, _FILTERS)
    d_embedded = (d_activations @ weights["filters"].T).reshape(-1, _EMBEDDING)
    return {
        "embedding": sum_by_row(ngrams, d_embedded, _ALPHABET),
        "filters": patches.T @ d_activations,
        "filter_bias": d_activations.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": hidden.T @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }


def _fit_network(
    candidates: Sequence[Candidate], labels: np.ndarray, epochs: int
) -> Weights:
    weights = init_weights(
        seed=1,
        embedding=((_ALPHABET, _EMBEDDING), 0.3),
        filters=((_KERNEL * _EMBEDDING, _FILTERS), 0.2),
        filter_bias=((_FILTERS,), 0.0),
        hidden=(((len(_SEGMENT_SLICES) + 1) * _FILTERS, _HIDDEN), 0.1),
        hidden_bias=((_HIDDEN,), 0.0),
        output=((_HIDDEN,), 0.2),
        bias=((1,), 0.0),
    )
    codes, counts = _windows(candidates)
    targets = np.repeat(labels, counts).astype(np.float32)
    rng = np.random.default_rng(1)
    optimiser = Adam(weights)
    order = np.concatenate([rng.permutation(len(codes)) for _ in range(epochs)])
    for start in range(0, len(order), _TRAINING_BATCH):
        batch = order[start : start + _TRAINING_BATCH]
        learning_rate = 2 * _RATE * (1 - start / len(order))
        optimiser.step(_gradients(weights, codes[batch], targets[batch]), learning_rate)
    return weights


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate logits to probabilities (Platt, 1999)."""
    n_positives = labels.sum()
    n_negatives = (~labels).sum()
    targets = np.where(
        labels, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
    )
    inputs = np.stack([logits, np.ones_like(logits)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])
