"""Size bands and hash segmentation of shingle sets for Jaccard candidate generation.

The symmetric difference of two similar sets has at most ``max_difference`` shingles. If all sets
are hashed into the same segments, each differing shingle changes one segment, so by the pigeonhole
principle two similar sets match on at least one of any ``max_difference + 1`` segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tillhouse.llm.words import TokenizedTexts

# Inclusive upper bound on set size per band. A pair is matched in the band of its larger set.
BAND_TOPS = np.ceil(4 * 1.6 ** np.arange(44)).astype(np.int64)
# Extra segments let a set skip the frequent keys caused by boilerplate or empty segments.
SEGMENTS_PER_DIFFERENCE = 1.5


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent``."""

    percent: int = 80
    words: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.words >= 1):
            raise ValueError("percent must be from 1 to 100, and words at least 1")

    def links(self, intersection_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets match, given their intersection size and summed sizes."""
        return (intersection_size > 0) & (
            100 * intersection_size >= self.percent * (size_sum - intersection_size)
        )

    def max_difference(self, size_sum):
        """Return the maximum symmetric difference of two matching sets. Accepts integer arrays."""
        return size_sum * (100 - self.percent) // (100 + self.percent)

    def segment_counts(self, bands: np.ndarray) -> np.ndarray:
        """Return the number of segments that each band splits the shingle hash space into."""
        min_segments = self.max_difference(2 * BAND_TOPS[bands]) + 1
        return np.ceil(SEGMENTS_PER_DIFFERENCE * min_segments).astype(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts for shingling, lowercasing ASCII letters only."""
    return TokenizedTexts(pc.ascii_lower(texts))


def distinct_per_text(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated values and the distinct count per text."""
    sorted_values = np.concatenate(
        [np.sort(text_values) for text_values in np.split(values, np.cumsum(lengths))]
    )
    text_indices = lengths_to_parent_indices(lengths)
    is_first = run_start_mask(sorted_values, text_indices)
    return sorted_values[is_first], np.bincount(
        text_indices[is_first], minlength=len(lengths)
    )


class SegmentedTexts(NamedTuple):
    """A block of texts, each replicated to its own band and those of possible larger matches.

    The first five arrays have one element per (text, band) pair, ``keys`` and ``fill`` one per
    segment, and the last two one per shingle of each pair. A segment's key is the sum of its
    shingle hashes and a hash of its band and index, so a shingle can be removed by subtraction.
    """

    text: np.ndarray
    size: np.ndarray
    band: np.ndarray
    is_own_band: np.ndarray
    segments: np.ndarray
    keys: np.ndarray
    fill: np.ndarray
    shingles: np.ndarray
    shingle_segment: np.ndarray


def segment_texts(texts: pa.Array, similarity: Similarity) -> SegmentedTexts:
    """Shingle and segment the texts. Texts with no words are not assigned to any band."""
    words = split_words(texts)
    windows = words.window_hashes(similarity.words), words.window_counts(
        similarity.words
    )
    shingles, sizes = distinct_per_text(*windows)
    own_bands = np.searchsorted(BAND_TOPS, sizes)
    band_counts = (
        np.searchsorted(BAND_TOPS, sizes * 100 // similarity.percent) - own_bands + 1
    )
    band_counts[sizes == 0] = 0
    text_indices = lengths_to_parent_indices(band_counts)
    band = concat_ranges(own_bands, band_counts)

    size = sizes[text_indices]
    segment_counts = similarity.segment_counts(band)
    shingles = shingles[concat_ranges(lengths_to_offsets(sizes)[text_indices], size)]
    local_segment = (shingles >> 33).view(np.int64) * np.repeat(
        segment_counts, size
    ) >> 31
    shingle_segment = (
        np.repeat(lengths_to_offsets(segment_counts)[:-1], size) + local_segment
    )
    keys = mix64(concat_ranges(band << 32, segment_counts))
    np.add.at(keys, shingle_segment, shingles)
    segment_sizes = np.bincount(shingle_segment, minlength=len(keys))
    is_own_band = band == own_bands[text_indices]
    return SegmentedTexts(
        text_indices,
        size,
        band,
        is_own_band,
        segment_counts,
        keys,
        segment_sizes,
        shingles,
        shingle_segment,
    )
