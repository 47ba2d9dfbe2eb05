"""Near-duplicate removal for a bounded training sample, using MinHash signatures (Broder)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    flatten_list_array,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.words import TokenizedTexts

_SHINGLE_WORDS = 5
_BANDS = 32
_HASHES = 4 * _BANDS
# Low enough that pairs with Jaccard similarity 0.8 have a false negative rate below 1e-6.
_SIMILARITY_THRESHOLD = 0.6


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``draw`` for each label and near-duplicate cluster.

    ``sample`` is the output of ``sample_labelled_texts``. Two texts are linked if their MinHash
    similarity meets the threshold, and clusters are the resulting connected components. Signatures
    (512 bytes per text) are collected to the driver; the texts are not.
    """
    signature = apply_text_udf(
        _compute_minhash_signatures, "array<int>", sample.text
    ).alias("signature")
    signature_table = (
        sample.select("draw", "label", signature).toArrow().sort_by("draw")
    )
    cluster_ids = _cluster_signatures(
        flatten_list_array(signature_table["signature"])[0].reshape(-1, _HASHES)
    )
    first_indices = np.unique(
        2 * cluster_ids + signature_table["label"].to_numpy(), return_index=True
    )[1]
    retained_keys = sample.sparkSession.createDataFrame(
        signature_table.select(["draw"]).take(first_indices)
    )
    return sample.join(F.broadcast(retained_keys), "draw", "left_semi")


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(pc.utf8_lower(texts))
    shingle_hashes = words.window_hashes(_SHINGLE_WORDS).astype(np.uint32)
    starts = lengths_to_offsets(words.window_counts(_SHINGLE_WORDS))[:-1]
    multipliers = mix64(np.arange(_HASHES)).astype(np.uint32) | 1
    min_hashes = [
        np.minimum.reduceat(shingle_hashes * multiplier, starts)
        for multiplier in multipliers
    ]
    return matrix_to_list_array(np.stack(min_hashes, axis=1).view(np.int32))


def _cluster_signatures(signatures: np.ndarray) -> np.ndarray:
    """Return a cluster id per signature, comparing unlinked pairs that share an LSH bucket."""
    cluster_ids = np.arange(len(signatures))
    for band in np.split(signatures.T, _BANDS):
        order = np.lexsort(band)
        starts = np.flatnonzero(run_start_mask(*band[:, order]))
        sizes = np.diff(starts, append=len(order))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            members = order[start : start + size]
            for member in members:
                candidates = members[cluster_ids[members] != cluster_ids[member]]
                if not len(candidates):
                    break
                similarity = (signatures[candidates] == signatures[member]).mean(axis=1)
                if len(matches := candidates[similarity >= _SIMILARITY_THRESHOLD]):
                    cluster_ids[np.isin(cluster_ids, cluster_ids[matches])] = (
                        cluster_ids[member]
                    )
    return cluster_ids
