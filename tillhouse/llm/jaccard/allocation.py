"""An inverted index of segments and their one-deletion neighbourhoods, with cost-based probing.

A set probes each segment at depth 0, 1 or 2. Depth 1 finds sets that match the segment exactly, and
depth 2 also finds those that differ by one shingle. Any set not found differs by at least the sum
of the depths, so there are no false negatives if that sum exceeds the maximum allowed difference.
Each depth increment, or *step*, costs the total length of the posting lists it reads, and every set
selects its cheapest steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    flatten_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.batches import iter_text_blocks
from tillhouse.llm.jaccard.segments import Similarity, segment_texts
from tillhouse.operators.frames import repartition_small_scan, stage
from tillhouse.operators.lookup import salted_join

_POSTINGS_SCHEMA = "key bigint, place int, doc_id bigint, slack int, oddness double"
# Three posting fields are bit-packed into ``place`` because the shuffle pads every column.
_PLACE_DECODE_EXPRS = (
    "place div 4 AS segment",
    "place div 2 % 2 + 1 AS max_depth",
    "place % 2 = 1 AS is_whole",
)


def build_candidate_cells(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Group candidates into *cells* without enumerating pairs.

    ``candidates`` is the output of ``screen_candidates`` with ``text`` added. The result has
    ``leader``, ``doc_id`` and ``is_probe`` columns. Posting lists with the same lowest-``oddness``
    set form a cell, whose leader is its most representative set. For any two similar sets, the
    larger either probes a cell where the other is a member or the leader, or is the leader of a
    cell containing the other.
    """
    sparse_bands = candidates.agg(F.collect_set("sparse_band")).first()[0]
    # Break ties consistently, or each posting list would create a cell for the same large group.
    leader_score = F.col("oddness") + F.xxhash64("doc_id") / 2.0**84
    scored = repartition_small_scan(candidates, "doc_id").withColumn(
        "oddness", leader_score
    )
    postings = stage(
        scored.mapInArrow(
            partial(_generate_postings, similarity, sparse_bands), _POSTINGS_SCHEMA
        )
    )
    key_stats = (
        postings.selectExpr("*", *_PLACE_DECODE_EXPRS)
        .groupBy("key")
        .agg(
            F.count("*").alias("count"),
            F.count_if("is_whole").alias("wholes"),
            F.min_by("doc_id", F.when(F.col("is_whole"), F.col("oddness"))).alias(
                "leader"
            ),
        )
    )
    key_stats = stage(key_stats.filter("wholes > 0 AND count > 1"))
    with_stats = salted_join(
        postings.drop("oddness"), key_stats, ["key"], "doc_id", key_stats, "inner"
    )
    shared_postings = stage(with_stats).selectExpr("*", *_PLACE_DECODE_EXPRS)

    probes = stage(_select_cheapest_probes(shared_postings))
    probed_keys = probes.select(
        "key", F.col("reads_wholes").alias("is_whole")
    ).distinct()
    unpivot_expr = "stack(2, true, wholes, false, count - wholes) AS (is_whole, count)"
    list_sizes = key_stats.selectExpr("key", unpivot_expr)
    members = salted_join(
        shared_postings,
        probed_keys,
        ["key", "is_whole"],
        "doc_id",
        list_sizes,
        "left_semi",
    )
    memberships = probes.select(
        "leader", "doc_id", F.lit(True).alias("is_probe")
    ).unionByName(members.select("leader", "doc_id", F.lit(False).alias("is_probe")))
    leaders = probes.select("leader", F.col("leader").alias("doc_id"), F.lit(False))
    cells = stage(
        _deduplicate_members(
            _merge_cells(stage(_deduplicate_members(memberships.union(leaders))))
        )
    )
    return _deduplicate_members(_recentre_cells(cells, shared_postings)).filter(
        "doc_id != leader"
    )


def _deduplicate_members(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("leader", "doc_id").agg(
        F.max("is_probe").alias("is_probe")
    )


def _merge_cells(cells: DataFrame) -> DataFrame:
    """Merge each cell into the largest cell that its leader probes.

    Near-duplicates that share an edit form many small cells, whose members would be compared in
    their group's main cell anyway.
    """
    sizes = stage(cells.groupBy("leader").count())
    probed = salted_join(cells.filter("is_probe"), sizes, ["leader"], "doc_id", sizes)
    targets = probed.groupBy("doc_id").agg(
        F.max_by("leader", F.struct("count", "leader"))
    )
    with_target = salted_join(
        cells, targets.toDF("leader", "home"), ["leader"], "doc_id", sizes
    )
    return with_target.withColumn("leader", F.coalesce("home", "leader"))


def _recentre_cells(cells: DataFrame, shared_postings: DataFrame) -> DataFrame:
    """Set each cell's leader to the member with the most segment matches against other sets.

    In a large group of near-duplicates almost every edit is shared, so ``oddness`` cannot tell the
    sets apart. The closer the leader is to the unedited text, the fewer sets fail to match it and
    must be compared with the whole group.
    """
    own_band_postings = shared_postings.filter("is_whole AND slack IS NOT NULL")
    match_counts = own_band_postings.groupBy("doc_id").agg(
        F.sum("wholes").alias("agreements")
    )
    centres = (
        cells.join(match_counts, "doc_id", "left")
        .groupBy("leader")
        .agg(
            F.max_by("doc_id", F.struct("agreements", "doc_id")).alias("centre"),
            F.count("*").alias("count"),
        )
    )
    centres = stage(centres)
    with_centre = salted_join(cells, centres, ["leader"], "doc_id", centres)
    return with_centre.withColumn("leader", F.col("centre"))


def _select_cheapest_probes(shared_postings: DataFrame) -> DataFrame:
    """Select each set's probes: a ``key``, and whether to read whole or one-deletion segments.

    A depth-2 step requires the depth-1 step, so its cost includes both. Zero-cost steps are always
    taken. Of the remaining steps, each set skips the ``slack`` most expensive.
    """
    lookups = shared_postings.filter("slack IS NOT NULL").selectExpr(
        "key",
        "is_whole",
        "leader",
        "doc_id",
        "segment",
        "slack",
        "max_depth",
        """stack(2, if(is_whole, 1, 2), true, wholes - int(is_whole),
                    2, false, if(is_whole, count - wholes, 0)) AS (depth, reads_wholes, found)""",
    )
    doc_window = Window.partitionBy("doc_id")
    depth_window = Window.partitionBy("doc_id", "segment").orderBy("depth")
    steps = lookups.filter(
        "depth <= max_depth AND (reads_wholes OR is_whole)"
    ).repartition("doc_id")
    with_cost = steps.withColumn("cost", F.sum("found").over(depth_window)).filter(
        "cost > 0"
    )
    cost_rank = F.dense_rank().over(
        doc_window.orderBy(F.desc("cost"), F.desc("depth"), "segment")
    )
    selected = with_cost.withColumn("dearness", cost_rank).filter(
        "dearness > slack AND found > 0"
    )
    return selected.select("key", "reads_wholes", "leader", "doc_id")


def _generate_postings(
    similarity: Similarity, sparse_bands: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield postings for each segment and its one-deletion variants.

    Sets probe only their own band. Empty segments have the longest posting lists, so they are
    indexed and probed only in sparse bands, where some set has too few other steps.
    """
    for block in iter_text_blocks(batches):
        sets = segment_texts(block["text"], similarity)
        bands, band_counts = flatten_list_array(block["bands"])
        is_candidate = np.isin(
            sets.text << 32 | sets.band,
            lengths_to_parent_indices(band_counts) << 32 | bands,
        )
        set_idx = lengths_to_parent_indices(sets.segments)
        depths = np.where(
            np.isin(sets.band, sparse_bands)[set_idx], 2, sets.fill.clip(max=2)
        )
        step_counts = np.bincount(set_idx, depths).astype(np.int64)
        slack = step_counts - similarity.max_difference(2 * sets.size) - 1

        segment_idx = np.concatenate([np.arange(len(sets.keys)), sets.shingle_segment])
        keys = np.concatenate(
            [sets.keys, sets.keys[sets.shingle_segment] - sets.shingles]
        )
        is_indexed = np.concatenate([depths >= 1, depths[sets.shingle_segment] == 2])
        set_idx = set_idx[segment_idx]
        keep_idx = np.flatnonzero(is_candidate[set_idx] & is_indexed)
        set_idx = set_idx[keep_idx]
        segment_idx = segment_idx[keep_idx]
        place_bits = concat_ranges(0, sets.segments) << 2 | (depths == 2) << 1
        yield pa.record_batch(
            {
                "key": keys[keep_idx].view(np.int64),
                "place": (place_bits[segment_idx] | (keep_idx < len(sets.keys))).astype(
                    np.int32
                ),
                "doc_id": block["doc_id"].take(sets.text[set_idx]),
                "slack": pa.array(
                    slack[set_idx], pa.int32(), mask=~sets.is_own_band[set_idx]
                ),
                "oddness": block["oddness"].take(sets.text[set_idx]),
            }
        )
