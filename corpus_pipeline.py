"""From raw documents to a shuffled, tokenized training corpus.

    python corpus_pipeline.py DATASET OUTPUT

The dataset is a directory with ``documents.parquet`` and ``labels.parquet``. The two classifiers
are trained on its labelled documents, and then score the documents that reach their stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import ByteBpe, encode_and_decode
from tillhouse.llm.columns import pack, packed_name, unpack, to_valid_utf8
from tillhouse.llm.jaccard.join import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.quality import QUALITY_THRESHOLD, train_quality_model
from tillhouse.llm.queries import read_table, get_tokenizer_path
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from tillhouse.memory import released_memory
from tillhouse.operators.frames import released_staging, stage
from tillhouse.session import build_session, eager_shuffle_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, preserving all columns. Null and empty texts are kept."""
    with released_memory(spark):
        model = train_toxicity_model(*_read_labelled_corpus(spark, sf_dir))
    scored_df = model.score(pack(docs), packed_name("text"))
    return unpack(scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including null and empty texts, preserving all columns."""
    with released_memory(spark):
        model = train_quality_model(*_read_labelled_corpus(spark, sf_dir))
    scored_df = model.score(pack(docs), packed_name("text"))
    return unpack(scored_df.filter(F.col("quality") >= QUALITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of exact or near duplicates, preserving all columns."""
    with released_memory(spark):
        return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch that rebalances the sources. Upsampled documents keep their ids."""
    columns = {name: packed_name(name) for name in ("doc_id", "source", "text")}
    with released_memory(spark):
        return unpack(mix_sources(pack(docs), **columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. A null text has no ids."""
    tokenizer = ByteBpe(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == to_valid_utf8().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on all documents, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with released_staging(), eager_shuffle_cleanup(spark):
        for stage_number, (_, transform) in enumerate(STAGES, start=1):
            docs = stage(
                transform(spark, docs, sf_dir), is_result=stage_number == len(STAGES)
            )
    return docs


def _read_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset).write.parquet(arguments.output)
