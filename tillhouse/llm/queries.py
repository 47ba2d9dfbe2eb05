"""Predefined queries that run each operator with default settings on a full dataset table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import ByteBpe, encode_and_decode
from tillhouse.llm.jaccard.join import similarity_groups
from tillhouse.llm.line_frequency import remove_frequent_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.quality import QUALITY_THRESHOLD, train_quality_model
from tillhouse.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from tillhouse.llm.token_files import TokenFiles
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from tillhouse.sources.folders import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, text without boilerplate, and ``kept`` flag."""
    docs = with_text_statistics(read_table(spark, data_dir, "documents"))
    passes_filters = F.expr("NOT (base_failed OR depleted)").alias("kept")
    columns = (
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_filters,
        "n_removed_lines",
        "clean_text",
    )
    return remove_frequent_lines(docs).select(*columns)


def grammar_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read back their locations and checksums."""
    files = TokenFiles(spark, scratch_path(spark, "tokens"))
    files.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return files.documents(with_ids=False)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash the token ids and decoded bytes with SHA-256."""
    tokenizer = ByteBpe(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        model.score(docs), is_held_out, F.col("quality"), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a third of the labels held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        model.score(docs), is_held_out, F.col("toxicity"), TOXICITY_THRESHOLD
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact duplicates and near-duplicates."""
    groups = similarity_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _select_predictions(
    scored_docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score"), predicted
    )
