"""Tests that toxicity training has low memory overhead. All texts are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm import toxicity
from tillhouse.llm.training import dot, lbfgs

MIB = 2**20


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase[:6], k=8)) for _ in range(100_000)]
    return pa.array([" ".join(rng.choices(words, k=n % 3 * 1000)) for n in range(900)])


def test_lbfgs_does_not_hold_history_in_memory():
    curvature = np.linspace(1, 100, 100_000)
    initial_point = np.zeros(100_000)

    def objective(point):
        gradient = curvature * (point - 1)
        return dot(gradient, point - 1) / 2, gradient

    solution, peak_bytes = measure_peak_memory(
        lambda: lbfgs(objective, initial_point, 60)
    )
    np.testing.assert_allclose(solution, 1, atol=1e-3)
    assert peak_bytes < 10 * initial_point.nbytes


def test_subword_bag_operations_use_bounded_memory(texts):
    bags, build_peak = measure_peak_memory(lambda: toxicity.SubwordBags(texts))
    embeddings = np.ones(2**toxicity.BUCKET_BITS)
    gradient = np.zeros(2**toxicity.BUCKET_BITS)
    averages, forward_peak = measure_peak_memory(lambda: bags.averages(embeddings))
    _, backward_peak = measure_peak_memory(lambda: bags.blame(averages, gradient))
    # Including its boundary markers, an eight-letter word has 8 + 7 + 6 + 5 subwords.
    assert bags.sizes.tolist() == [0, 26_000, 52_000] * 300
    assert averages.tolist() == [0, 1, 1] * 300 and gradient.sum() == pytest.approx(600)
    assert build_peak < 40 * MIB and max(forward_peak, backward_peak) < 4 * MIB


def test_document_frequencies_are_exact_and_use_bounded_memory(texts):
    batch = pa.record_batch({"text": texts[:100], "label": np.arange(100) % 2})
    expected = np.zeros((2, 2**toxicity.BUCKET_BITS), np.int64)
    for n in range(100):
        expected[
            n % 2, np.unique(toxicity.SubwordBags(texts[n : n + 1]).stems.members)
        ] += 1

    (counts,), peak_bytes = measure_peak_memory(
        lambda: list(toxicity._count_document_frequencies([batch]))
    )
    buckets = np.flatnonzero(expected.any(axis=0))
    assert counts.sort_by("bucket").to_pydict() == {
        "bucket": buckets.tolist(),
        "texts": expected.sum(axis=0)[buckets].tolist(),
        "toxic": expected[1, buckets].tolist(),
    }
    assert peak_bytes < 40 * MIB
