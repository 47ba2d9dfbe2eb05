"""A text quality classifier: a small calibrated network over pooled random-indexing vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import flatten_list_array, matrix_to_list_array
from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.columns import to_valid_utf8, with_results
from tillhouse.llm.network import TwoLayerNetwork
from tillhouse.llm.random_indexing import WordVectors, learn_word_vectors
from tillhouse.llm.training import sample_deduplicated_texts
from tillhouse.llm.words import TokenizedTexts

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network. Uses 8 MiB by default, regardless of corpus size."""

    vectors: WordVectors
    network: TwoLayerNetwork

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``quality``, the probability that the full text is high quality, without a shuffle.

        Null texts and texts with no words score 0. The score depends only on the text, so duplicate
        rows score the same. An existing ``quality`` column is overwritten; all others are preserved.
        """
        return with_results(
            docs,
            quality=apply_text_udf(self._score_block, "double", to_valid_utf8(text)),
        )

    def _score_block(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        return pa.array(
            self.network.probabilities(self.vectors.pool(words)) * (words.counts > 0)
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000
) -> QualityModel:
    """Train word vectors on all documents and the network on up to ``max_rows`` labelled ones.

    ``labels`` has ``doc_id`` and a 0/1 label column; see ``sample_deduplicated_texts`` for null and
    duplicate handling. Without examples of both classes, all texts with words get the same score.
    """
    vectors = learn_word_vectors(docs)

    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            vectors.pool(TokenizedTexts(texts)).astype(np.float32)
        )

    sample = sample_deduplicated_texts(docs, labels, label, max_rows)
    features = sample.select(
        "draw",
        "label",
        apply_text_udf(extract_features, "array<float>", sample.text).alias("x"),
    )
    training_table = features.toArrow().sort_by("draw")
    inputs = flatten_list_array(training_table["x"])[0].reshape(-1, vectors.width)
    return QualityModel(
        vectors, TwoLayerNetwork(inputs, training_table["label"].to_numpy())
    )
