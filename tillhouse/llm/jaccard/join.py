"""Group and deduplicate documents by the similarity of their shingle sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack, unpack, to_valid_utf8
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard.allocation import build_candidate_cells
from tillhouse.llm.jaccard.screening import compute_set_metadata, screen_candidates
from tillhouse.llm.jaccard.segments import Similarity
from tillhouse.llm.jaccard.verification import verified_links
from tillhouse.operators.frames import released_staging, stage
from tillhouse.operators.lookup import salted_join
from tillhouse.session import eager_shuffle_cleanup


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, ``n_shingles`` and ``component_id`` for each document.

    Each document is represented by its distinct shingles after ASCII lowercasing; a text shorter
    than the shingle size is a single shingle. ``component_id`` is the smallest id in the document's
    connected component of the similarity graph. There are no false negatives or false positives:
    hashes only generate candidates, which are then compared word for word. Exact duplicates are
    joined as one text, and candidate pairs are never materialized as rows.

    A text that is null or has no words has an empty set and matches nothing. Ids must be integers.
    Rows with a null id are dropped, and rows are deduplicated by id and text. If an id has several
    texts, each gets a row and their groups are merged. Other columns are ignored.
    """
    texts = docs.select(
        F.col(doc_id).cast("bigint"), to_valid_utf8(text), _hash_text(text)
    )
    texts = texts.toDF("doc_id", "text", "digest").filter("doc_id IS NOT NULL")
    with released_staging(), eager_shuffle_cleanup(docs.sparkSession):
        set_metadata = stage(compute_set_metadata(texts, similarity))
        unique_texts = set_metadata.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.first("bands").alias("bands"),
            F.count("*"),
        )
        # Assign each distinct text a surrogate key, since input ids may not be unique.
        renamed = unique_texts.toDF("digest", "first_id", "bands", "count")
        unique_texts = stage(
            renamed.withColumn("doc_id", F.monotonically_increasing_id())
        )
        edges = _build_similarity_edges(texts, unique_texts, similarity)

        components = connected_components(edges).toDF("first_id", "component")
        labels = unique_texts.select("digest", "first_id").join(
            components, "first_id", "left"
        )
        unique_docs = set_metadata.select("doc_id", "digest", "n_shingles").distinct()
        labelled = salted_join(unique_docs, labels, ["digest"], "doc_id", unique_texts)
        groups = labelled.selectExpr(
            "doc_id",
            "digest AS text_sha256",
            "n_shingles",
            "if(n_shingles = 0, doc_id, coalesce(component, first_id)) AS component_id",
        )
        return stage(groups, is_result=True)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``similarity_groups``, with all columns.

    Texts with no words are never treated as near-duplicates. Rows with a null id are dropped, and
    rows are deduplicated by id and text.
    """
    groups = similarity_groups(docs, similarity, doc_id, text)
    canonical = groups.filter("doc_id = component_id").select("doc_id", "text_sha256")
    packed = pack(
        docs, doc_id=F.col(doc_id).cast("bigint"), text_sha256=_hash_text(text)
    )
    dedup_window = Window.partitionBy(*canonical.columns).orderBy(F.lit(0))
    deduped = packed.withColumn("repeat", F.row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return unpack(deduped.join(canonical, canonical.columns, "left_semi"))


def _hash_text(text: str) -> Column:
    return F.unhex(F.sha2(to_valid_utf8(text), 256))


def _build_similarity_edges(
    texts: DataFrame, unique_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between ``first_id`` values that preserve the similarity graph's components."""
    screened = stage(
        screen_candidates(texts, unique_texts, similarity).join(
            unique_texts.drop("bands", "count"), "doc_id"
        )
    )
    join_keys = ["first_id", "digest"]
    with_text = screened.join(texts.withColumnRenamed("doc_id", "first_id"), join_keys)
    candidates = stage(with_text.dropDuplicates(join_keys).drop("digest"))
    return verified_links(
        build_candidate_cells(candidates, similarity), candidates, similarity
    )
