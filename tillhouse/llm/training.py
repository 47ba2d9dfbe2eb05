"""Shared classifier training utilities: bounded sampling of labelled texts, and optimizers."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Sequence
from itertools import cycle
from typing import IO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, to_valid_utf8

_SHINGLE_WORDS = 5
_LBFGS_HISTORY_SIZE = 8


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with their ``text``, 0/1 ``label`` and ``draw``.

    ``draw`` is a hash of ``doc_id`` and the lowest values are selected, so the sample is
    deterministic. Null ids, null labels and blank texts are dropped. Conflicting labels resolve
    to 1, and if an id has several texts, the one that sorts first is used.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_texts = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        labelled_texts.filter(F.col("text").rlike(r"\S"))
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"), F.xxhash64("doc_id").alias("draw"))
    )


def sample_deduplicated_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Deduplicate the output of ``sample_labelled_texts`` so near-duplicates don't bias training.

    One row is kept for each combination of label and MinHash of the text's shingles.
    """
    sample = sample_labelled_texts(docs, labels, label_col, max_rows)
    duplicate_groups = sample.groupBy(
        "label", let(F.split("text", r"\s+"), _min_hash).alias("min_hash")
    )
    deduplicated = duplicate_groups.agg(
        F.min_by("text", "draw").alias("text"), F.min("draw").alias("draw")
    )
    return deduplicated.drop("min_hash")


def _min_hash(words: Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
    )
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
    )
    return F.array_min(hashes)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - step / (n_steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-10)


def dot(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the inner product without BLAS, whose threads busy-wait between short calls."""
    return np.einsum("i,i", x, y)


def lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective``, which returns (loss, gradient), by L-BFGS starting from ``params``.

    The history is 16 times the size of ``params``, so it is stored in a temporary file.
    """
    loss, gradient = objective(params)
    with tempfile.NamedTemporaryFile(prefix="tillhouse-history-") as file:
        history = _LbfgsHistory(
            file, scale=1 / max(np.sqrt(dot(gradient, gradient)), 1.0)
        )
        for _ in range(max_steps):
            step = history.move_against(gradient)
            while True:
                expected_decrease = -dot(gradient, step)
                if not expected_decrease > 1e-9 * abs(loss):
                    return params
                new_loss, new_gradient = objective(params + step)
                if new_loss <= loss - 1e-4 * expected_decrease:
                    break
                step /= 4
            history.remember(step, new_gradient - gradient)
            params, loss, gradient = params + step, new_loss, new_gradient
    return params


class _LbfgsHistory:
    """File-backed ring buffer of recent steps and gradient deltas, read one vector at a time."""

    def __init__(self, file: IO[bytes], scale: float):
        self._file, self._scale = file, scale
        self._steps = deque(maxlen=_LBFGS_HISTORY_SIZE)
        self._slots = cycle(range(2 * _LBFGS_HISTORY_SIZE))

    def remember(self, step: np.ndarray, grad_delta: np.ndarray) -> None:
        """Store a correction pair if its curvature is positive, evicting the oldest when full."""
        if (curvature := dot(step, grad_delta)) > 0:
            self._steps.append((self._write(step), self._write(grad_delta), curvature))
            self._scale = curvature / dot(grad_delta, grad_delta)

    def move_against(self, gradient: np.ndarray) -> np.ndarray:
        """Compute the search direction using the L-BFGS two-loop recursion."""
        direction = -gradient
        alphas = []
        scratch = np.empty_like(gradient)
        for step_offset, grad_delta_offset, curvature in reversed(self._steps):
            alphas.append(dot(self._read(step_offset, scratch), direction) / curvature)
            direction -= alphas[-1] * self._read(grad_delta_offset, scratch)
        direction *= self._scale
        for step_offset, grad_delta_offset, curvature in self._steps:
            coefficient = (
                alphas.pop()
                - dot(self._read(grad_delta_offset, scratch), direction) / curvature
            )
            direction += coefficient * self._read(step_offset, scratch)
        return direction

    def _write(self, vector: np.ndarray) -> int:
        offset = self._file.seek(next(self._slots) * vector.nbytes)
        self._file.write(vector)
        return offset

    def _read(self, offset: int, out: np.ndarray) -> np.ndarray:
        self._file.seek(offset)
        self._file.readinto(out)
        return out
