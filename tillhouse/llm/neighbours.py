"""Approximate nearest neighbours by inner product: random projection forest and exact reranking."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    flatten_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.batches import limit_arrow_batch_size
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.operators.frames import stage

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_ROWS_PER_LEAF = 32
_CALIBRATION_QUERIES = 128


@dataclass(frozen=True)
class SearchSettings:
    """Forest and task sizing settings.

    The hyperplanes are fitted on a random sample of at most ``sample_values`` scalars, which also
    bounds the forest's size. The target ``recall`` determines how many leaves a query visits. Each
    task scores a query block against a vector shard, each at most about ``tile_values`` scalars.
    """

    trees: int = 64
    sample_values: int = 2**20
    recall: float = 0.96
    tile_values: int = 2**22
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    All vectors are indexed. Each query traverses the forest once, then every shard scores its
    vectors in the visited leaves by exact inner product, in double precision. The number of leaves
    needed to reach ``settings.recall`` is first calibrated against brute-force search on 128 of
    the queries. A shard with too few candidates is scanned in full to fill the top ``k``.

    Ties are broken by the smaller id, and a query never matches its own id. Rows are dropped if the
    id or vector is null, or the vector is zero or contains a null or non-finite value. Shorter
    vectors are zero-padded. Rows are deduplicated, but an id with two distinct vectors keeps both.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    queries = stage(_filter_valid_vectors(queries, vec_id, embedding).distinct())
    vectors = stage(
        _limit_duplicate_vectors(
            _filter_valid_vectors(vectors, vec_id, embedding), k + 1
        )
    )
    shape_aggs = F.count("*"), F.max(F.size("vector"))
    (num_queries, num_vectors), max_lengths = zip(
        queries.agg(*shape_aggs).first(), vectors.agg(*shape_aggs).first()
    )
    if not num_queries or not num_vectors:
        return _select_top_k(spark.createDataFrame([], _MATCHES_SCHEMA), k)

    index = _Index(vectors, num_vectors, max(max_lengths), settings)
    visits = index.visits_for_recall(queries, k)
    return index.search(queries, num_queries, k, visits)


def _filter_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    typed = df.select(
        F.col(vec_id).cast("bigint"), F.col(embedding).cast("array<double>")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return typed.toDF("id", "vector").filter(F.isnotnull("id") & is_finite & is_nonzero)


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids per distinct vector; larger ids always lose the tie-break.

    Spark also applies this rank filter before the shuffle, so duplicates do not cause skew.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    top_ranked = vectors.withColumn("place", rank).filter(F.col("place") <= count)
    return top_ranked.drop("place").distinct()


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _Index:
    """A random projection forest and the indexed vectors with their assigned ``leaves``."""

    def __init__(
        self, vectors: DataFrame, count: int, dimensions: int, settings: SearchSettings
    ):
        self.dimensions = dimensions
        self.settings = settings
        self.cores = vectors.sparkSession.sparkContext.defaultParallelism
        self.shards = math.ceil(
            count * (dimensions + settings.trees) / settings.tile_values
        )
        sampled_vectors = self._draw(
            vectors, max(settings.sample_values // dimensions, 1)
        )
        sample = _to_matrix(sampled_vectors.toArrow()["vector"], dimensions)
        depth = max(len(sample) // _SAMPLE_ROWS_PER_LEAF, 1).bit_length() - 1
        self.forest = RandomProjectionForest(
            sample, settings.trees, depth, settings.seed
        )
        self.rows = stage(
            vectors.withColumn("leaves", self._per_vector(self.forest.leaves_of))
        )

    def visits_for_recall(self, queries: DataFrame, k: int) -> int:
        """Estimate the leaf visits needed to reach the target recall, using a sample of queries."""
        sampled_queries = stage(self._draw(queries, _CALIBRATION_QUERIES))
        ground_truth = self._score(
            sampled_queries, _CALIBRATION_QUERIES, k, 0
        ).withColumnRenamed("vec_id", "id")
        neighbour_leaves = (
            self.rows.join(F.broadcast(ground_truth), "id")
            .select("query_id", "leaves")
            .toArrow()
        )
        query_ids = neighbour_leaves["query_id"].to_numpy()
        leaves = flatten_list_array(neighbour_leaves["leaves"])[0].reshape(
            -1, self.forest.trees
        )

        query_table = sampled_queries.toArrow()
        traversals = map(
            self.forest.search, _to_matrix(query_table["vector"], self.dimensions)
        )
        searches = [
            (traversal, query_ids == query_id)
            for traversal, query_id in zip(traversals, query_table["id"].to_numpy())
        ]
        is_retrieved = np.zeros(len(leaves), bool)
        visits = 0
        step = self.forest.trees
        while visits == 0 or is_retrieved.sum() < self.settings.recall * len(
            is_retrieved
        ):
            for traversal, query_mask in searches:
                is_retrieved[query_mask] |= np.isin(
                    leaves[query_mask], list(islice(traversal, step))
                ).any(axis=1)
            visits += step
            step = math.ceil(visits / 8)
        return min(visits, self.forest.trees * self.forest.width)

    def search(self, queries: DataFrame, count: int, k: int, visits: int) -> DataFrame:
        """Return the top ``k`` from the first ``visits`` leaves for each of ``count`` queries."""
        num_partitions = max(
            self.cores, math.ceil(count * visits / self.settings.tile_values)
        )
        visited_leaves = self._per_vector(partial(_search_leaves, self.forest, visits))
        queries_with_leaves = queries.repartition(num_partitions, "id").withColumn(
            "leaves", visited_leaves
        )
        return self._score(queries_with_leaves, count, k, visits)

    def _score(self, queries: DataFrame, count: int, k: int, visits: int) -> DataFrame:
        """Score every query block against every shard. Hashing the ids keeps tiles balanced."""
        num_values = count * (self.dimensions + visits + k)
        num_blocks = max(
            math.ceil(num_values / self.settings.tile_values), self.cores // self.shards
        )

        def assign_tiles(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            bucketed = df.withColumn(
                bucket_col, F.pmod(F.hash("id"), F.lit(num_buckets))
            )
            return bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )

        def rerank(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _rerank(query_block, shard, dimensions, k)

        dimensions = self.dimensions
        left = assign_tiles(queries, "block", num_blocks, "shard", self.shards).groupBy(
            "block", "shard"
        )
        right = assign_tiles(
            self.rows, "shard", self.shards, "block", num_blocks
        ).groupBy("block", "shard")
        return _select_top_k(
            left.cogroup(right).applyInArrow(rerank, _MATCHES_SCHEMA), k
        )

    def _draw(self, df: DataFrame, count: int) -> DataFrame:
        return df.orderBy(F.xxhash64("id", F.lit(self.settings.seed))).limit(count)

    def _per_vector(self, leaf_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
        dimensions = self.dimensions

        @F.arrow_udf("array<int>")
        def compute_leaves(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                leaf_fn(_to_matrix(vectors, dimensions)).astype(np.int32)
            )

        return compute_leaves("vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def _search_leaves(
    forest: RandomProjectionForest, visits: int, queries: np.ndarray
) -> np.ndarray:
    return np.array(
        [np.fromiter(forest.search(query), np.int32, visits) for query in queries]
    )


def _rerank(queries: pa.Table, shard: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's top ``k`` in a shard from its ``leaves``, falling back to a full scan."""
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"], dimensions)
    vector_leaves, leaves_per_vector = flatten_list_array(shard["leaves"])
    visited_leaves = np.empty(0, np.int32)
    leaves_per_query = np.zeros(len(queries), int)
    if "leaves" in queries.column_names:
        visited_leaves, leaves_per_query = flatten_list_array(queries["leaves"])
    leaf_sizes = np.bincount(vector_leaves, minlength=visited_leaves.max(initial=0) + 1)
    leaf_members = lengths_to_parent_indices(leaves_per_vector)[
        np.argsort(vector_leaves)
    ]
    leaf_offsets = lengths_to_offsets(leaf_sizes)

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    query_rows = zip(
        queries["id"].to_numpy(), _to_matrix(queries["vector"], dimensions)
    )
    for (query_id, query), leaves in zip(
        query_rows, np.split(visited_leaves, np.cumsum(leaves_per_query))
    ):
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[
            leaf_members[concat_ranges(leaf_offsets[leaves], leaf_sizes[leaves])]
        ] = True
        candidates = (
            np.flatnonzero(is_candidate)
            if is_candidate.sum() > k
            else np.arange(len(ids))
        )
        candidates = candidates[ids[candidates] != query_id]
        # Unlike BLAS, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        min_score = np.partition(scores, -k)[-k] if len(candidates) > k else -np.inf
        candidates = candidates[scores >= min_score]
        scores = scores[scores >= min_score]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )
