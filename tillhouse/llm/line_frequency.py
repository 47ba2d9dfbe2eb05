"""Remove boilerplate lines (menus, footers, notices) by per-host document frequency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, pack, packed_name, unpack, to_valid_utf8
from tillhouse.operators.frames import released_staging, stage
from tillhouse.operators.lookup import salted_join
from tillhouse.session import eager_shuffle_cleanup


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and flagging documents with too little text left.

    A line is removed if it occurs in more than ``max_documents`` documents of its host. On a small
    host it is also removed if it occurs in more than ``max_share`` of the documents and in at least
    ``min_documents``. A document is flagged as ``depleted`` if it retains fewer than ``min_words``
    words or less than ``min_kept_share`` of its characters.
    """

    max_documents: int = 6
    max_share: float = 0.5
    min_documents: int = 3
    min_words: int = 20
    min_kept_share: float = 0.25


def normalize_line(line: Column) -> Column:
    """Lowercase, replace numbers with 0, and collapse punctuation and whitespace to one space."""
    collapsed = F.regexp_replace(
        F.lower(line), r"[^\p{L}\p{M}\p{N}]{2,}|[^\p{L}\p{M}\p{N} ]", " "
    )
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def remove_frequent_lines(
    docs: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    host: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove boilerplate lines, adding ``clean_text``, ``n_removed_lines`` and ``depleted``.

    Lines are compared by a 64-bit hash of ``normalize_line`` and counted across all documents.
    Lines with no letter or digit are neither counted nor removed. Counting shuffles only hashes,
    with frequent lines salted; each text is shuffled once, to join it with the line numbers to drop.

    All input rows are returned. Rows with the same id, host and text count as one document. Null
    hosts are grouped as one host, and ids may be null. Null text is treated as empty and so flagged
    as ``depleted``. Existing columns with an output name are overwritten; all others are preserved.
    """
    valid_text = to_valid_utf8(text)
    document_key = F.struct(
        F.xxhash64(doc_id).alias("id"), F.xxhash64(host, valid_text).alias("content")
    )
    keyed_docs = docs.select(document_key, F.xxhash64(host), valid_text).toDF(
        "document", "host", "text"
    )
    with released_staging(), eager_shuffle_cleanup(docs.sparkSession):
        lines_to_remove = stage(
            _find_frequent_lines(keyed_docs, thresholds), is_result=True
        )

    # Only duplicate rows share a join key here, and adaptive query execution handles that skew.
    joined = pack(docs, document=document_key).join(lines_to_remove, "document", "left")
    joined = joined.withColumn("text", to_valid_utf8(packed_name(text)))
    filtered_text = let(
        F.split("text", "\n"), lambda lines: _drop_lines(lines, F.col("numbers"))
    )
    cleaned = joined.withColumn("clean", F.nvl2("numbers", filtered_text, "text"))
    has_enough_words = F.col("clean").rlike(rf"^(?:\s*+\S++){{{thresholds.min_words}}}")
    has_enough_chars = F.length("clean") >= thresholds.min_kept_share * F.length("text")
    return unpack(
        cleaned,
        clean_text=F.col("clean"),
        n_removed_lines=F.coalesce(F.array_size("numbers"), F.lit(0)).cast("bigint"),
        depleted=~(has_enough_words & has_enough_chars),
    )


def _find_frequent_lines(docs: DataFrame, thresholds: LineThresholds) -> DataFrame:
    """Return the zero-based ``numbers`` of the frequent lines in each ``document`` that has any."""
    lines = docs.select(
        "document", "host", F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    hashed_lines = stage(
        lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn(
            "line", F.xxhash64(normalize_line(F.col("line")))
        )
    )
    doc_count = F.count_distinct("document").alias("count")
    host_counts = stage(hashed_lines.groupBy("host").agg(doc_count))
    candidate_lines = (
        hashed_lines.groupBy("host", "line")
        .agg(doc_count)
        .filter(
            F.col("count")
            >= min(thresholds.min_documents, thresholds.max_documents + 1)
        )
    )
    with_host_size = salted_join(
        candidate_lines,
        host_counts.toDF("host", "host_size"),
        ["host"],
        "line",
        host_counts,
    )
    max_doc_count = F.least(
        F.lit(thresholds.max_documents), thresholds.max_share * F.col("host_size")
    )
    frequent_lines = stage(with_host_size.filter(F.col("count") > max_doc_count))
    occurrences = salted_join(
        hashed_lines,
        frequent_lines,
        ["host", "line"],
        "document",
        frequent_lines,
        "left_semi",
    )
    return occurrences.groupBy("document").agg(F.collect_set("at").alias("numbers"))


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")
