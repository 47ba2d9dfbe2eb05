"""Exact verification of candidate pairs, comparing words rather than hashes in bounded tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.jaccard.segments import Similarity, distinct_per_text, split_words
from tillhouse.operators.frames import stage
from tillhouse.operators.lookup import salted_join

# Target size of each side of a tile: its text bytes plus a fixed overhead per text.
TILE_BYTES = 2**21
_BYTES_PER_TEXT = 2**10
# A shingle is frequent if it occurs in more than 1 / divisor of a tile's sets.
_FREQUENT_SHINGLE_DIVISOR = 16


def verified_links(
    cells: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``first_id`` edges with the same connected components as the cells' matching pairs.

    Every set is first compared with its cell's leader, which resolves a group of near-duplicates
    with one comparison each. Probes are then compared with the other sets in their cell, skipping
    pairs that are already connected through the leader.
    """
    weights = texts.select(
        "doc_id", (F.octet_length("text") + _BYTES_PER_TEXT).alias("weight")
    )
    members = stage(cells.join(weights, "doc_id"))
    leaders = members.select(
        "leader", F.col("leader").alias("doc_id"), F.lit(1).alias("weight")
    )
    first_pass_sides = _build_join_side(leaders.distinct(), True, F.lit(0)).unionByName(
        _build_join_side(members, False, F.lit(0))
    )
    leader_edges = stage(_compare_sides(first_pass_sides, texts, similarity))

    leader_matches = leader_edges.select("leader", "doc_id", F.lit(1).alias("linked"))
    members = members.join(leader_matches, ["leader", "doc_id"], "left").fillna(
        {"linked": 0}
    )
    probes = _build_join_side(members.filter("is_probe"), True, F.col("linked"))
    # A probe not linked to the leader is already compared with every set, so linked probes skip it.
    is_unlinked_non_probe = F.expr("int(linked = 0 AND NOT is_probe)")
    candidates = _build_join_side(
        members, False, F.explode(F.sequence(F.lit(0), is_unlinked_non_probe))
    )
    probe_edges = _compare_sides(
        stage(probes.unionByName(candidates)), texts, similarity
    )
    return leader_edges.unionByName(probe_edges).select("first_id", "linked_to")


def _build_join_side(members: DataFrame, is_left: bool, match: Column) -> DataFrame:
    side = F.lit(is_left).alias("is_left")
    return members.select("leader", "doc_id", "weight", side, match.alias("match"))


def _compare_sides(
    sides: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the left and right sets of each (``leader``, ``match``) group, tile by tile."""
    is_left = F.col("is_left")
    keys = ["leader", "match"]
    grid_shapes = sides.groupBy(*keys).agg(
        F.ceil(F.sum(F.when(is_left, F.col("weight"))) / TILE_BYTES).alias("rows"),
        F.ceil(F.sum(F.when(~is_left, F.col("weight"))) / TILE_BYTES).alias("columns"),
        F.count("*").alias("count"),
        (F.min("doc_id") < F.max("doc_id")).alias("has_two"),
    )
    grid_shapes = stage(grid_shapes.filter("rows > 0 AND columns > 0 AND has_two"))
    bucketed = salted_join(
        sides, grid_shapes, keys, "doc_id", grid_shapes, "inner"
    ).selectExpr(
        *keys,
        "doc_id",
        "is_left",
        "pmod(hash(doc_id), if(is_left, rows, columns)) AS own",
        "if(is_left, columns, rows) AS copies",
    )
    replicated = bucketed.join(
        texts.select("doc_id", "first_id", "text"), "doc_id"
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    tiles = replicated.selectExpr(
        *keys,
        "if(is_left, own, other) AS row",
        "if(is_left, other, own) AS column",
        "doc_id",
        "first_id",
        "is_left",
        "text",
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity)

    schema = "leader bigint, doc_id bigint, first_id bigint, linked_to bigint"
    return tiles.groupBy(*keys, "row", "column").applyInArrow(compare, schema)


def _compare_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return a spanning forest of the matches between a tile's two sides, rooted at left sets."""
    words = split_words(tile["text"].combine_chunks())
    windows = words.window_ids(similarity.words), words.window_counts(similarity.words)
    shingles, sizes = distinct_per_text(*windows)
    doc_ids = tile["doc_id"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    roots = np.arange(len(doc_ids))
    for left_index, intersection_sizes in _count_intersections(
        shingles, sizes, is_left
    ):
        should_merge = np.zeros(len(doc_ids), bool)
        should_merge[
            roots[similarity.links(intersection_sizes, sizes + sizes[left_index])]
        ] = True
        roots[should_merge[roots]] = roots[left_index]
    linked_indices = np.flatnonzero(doc_ids != doc_ids[roots])
    matches = tile.select(["leader", "doc_id", "first_id"]).take(linked_indices)
    return matches.append_column(
        "linked_to", tile["first_id"].take(roots[linked_indices])
    )


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, is_left: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left set's index and its intersection size with each right set (0 for left sets).

    Rare shingles are looked up in an inverted index. Near-duplicates would scan every posting list
    in full for every set, so frequent shingles are counted with one matrix multiplication.
    """
    set_indices = lengths_to_parent_indices(sizes)
    left_indices = np.flatnonzero(is_left)
    is_frequent = np.bincount(shingles) * _FREQUENT_SHINGLE_DIVISOR > len(sizes)
    in_matrix = is_frequent[shingles]
    column_indices = np.cumsum(is_frequent) - 1
    incidence_matrix = np.zeros((len(sizes), is_frequent.sum()))
    incidence_matrix[set_indices[in_matrix], column_indices[shingles[in_matrix]]] = 1
    frequent_overlaps = incidence_matrix[left_indices] @ incidence_matrix[~is_left].T

    rare_shingles = shingles[~in_matrix]
    set_indices = set_indices[~in_matrix]
    set_offsets = lengths_to_offsets(np.bincount(set_indices, minlength=len(sizes)))
    is_right = ~is_left[set_indices]
    postings = set_indices[is_right][np.argsort(rare_shingles[is_right])]
    posting_lengths = np.bincount(rare_shingles[is_right], minlength=len(is_frequent))
    posting_offsets = lengths_to_offsets(posting_lengths)
    for left_index, frequent_overlap in zip(
        left_indices, frequent_overlaps, strict=True
    ):
        left_shingles = rare_shingles[
            set_offsets[left_index] : set_offsets[left_index + 1]
        ]
        intersection_sizes = np.bincount(
            postings[
                concat_ranges(
                    posting_offsets[left_shingles], posting_lengths[left_shingles]
                )
            ],
            minlength=len(sizes),
        )
        intersection_sizes[~is_left] += frequent_overlap.astype(np.int64)
        yield left_index, intersection_sizes
