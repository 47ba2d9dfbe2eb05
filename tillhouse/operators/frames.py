"""Helpers to materialize DataFrames, union them and conform them to a schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.folders import checkpoint_root, scratch_folder, unique_name

# Active ``released_staging`` scopes, outermost first.
_staging_scopes: ContextVar[tuple[ExitStack, ...]] = ContextVar(
    "staging_blocks", default=()
)


class Size(NamedTuple):
    """A row count and the estimated size in bytes in Spark's in-memory row format."""

    rows: int
    bytes: int


def materialize(df: DataFrame, is_result: bool = False) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint directory so that it survives executor loss.

    The files are deleted when the innermost ``released_staging`` scope, if any, exits. With
    ``is_result``, cleanup is deferred to that scope's parent.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    checkpointed = df.checkpoint()
    # Use Spark's own cleanup routine, which locates the checkpoint by RDD id.
    checkpoint_api = getattr(
        spark._jvm, "org.apache.spark.rdd.ReliableRDDCheckpointData"
    )
    rdd_id = checkpointed._jdf.logicalPlan().rdd().id()
    _register_cleanup(
        lambda: checkpoint_api.cleanCheckpoint(spark._jsc.sc(), rdd_id), is_result
    )
    return checkpointed


def stage(
    df: DataFrame, is_result: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``materialize``, but write Parquet, which is far smaller and allows column pruning.

    The files are partitioned by ``partition_by`` and deleted on application exit at the latest.
    """
    scratch = scratch_folder(df.sparkSession)
    name = unique_name("staged")
    path = scratch.claim(name)
    _register_cleanup(lambda: scratch.remove_own(name), is_result)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def released_staging() -> Iterator[None]:
    """Delete data staged or materialized within this scope on exit, including on error."""
    with ExitStack() as cleanup_stack:
        token = _staging_scopes.set((*_staging_scopes.get(), cleanup_stack))
        cleanup_stack.callback(_staging_scopes.reset, token)
        yield


def _register_cleanup(cleanup: Callable[[], object], is_result: bool) -> None:
    scopes = _staging_scopes.get()[:-1] if is_result else _staging_scopes.get()
    if scopes:
        scopes[-1].callback(cleanup)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, Size]:
    """Materialize ``df``, collecting its row count and estimated size in the same pass."""
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            # With offsets and padding, nested values take at most eight times their JSON size.
            row_bytes += 8 * F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
    observation = Observation()
    metric_exprs = F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    materialized = materialize(df.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized, Size(metrics["rows"], metrics["bytes"] or 0)


def task_count(scan: DataFrame) -> int:
    """Return the number of partitions in a scan without running a job."""
    return scan.rdd.getNumPartitions()


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few partitions so that expensive downstream work uses all cores."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, key)
        if task_count(scan) * 4 <= parallelism
        else scan
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Iterable[str] = ()
) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types.

    Missing ``optional`` columns are filled with null; any other missing column is an error.
    """
    missing_optional = set(optional) - set(df.columns)
    casts = []
    for field in schema:
        value = "NULL" if field.name in missing_optional else f"`{field.name}`"
        casts.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*casts)
