"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import constant_array
from tillhouse.operators.frames import stage
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.sequences import PrecedingSum, scan_aggregates

# monotonically_increasing_id stores the position within a partition in its low 33 bits.
_POSITION_BITS = 33


def with_row_numbers(
    df: DataFrame, output_col: str, order: Sequence[str | Column] = (), start: int = 1
) -> DataFrame:
    """Add bigint row numbers as ``output_col``, counting from ``start`` in the given order.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The
    rows are staged before the offsets are computed, so a retried task cannot renumber them. Without
    ``order`` there is no shuffle. End ``order`` with a unique column to keep the range partitions
    balanced and the numbering deterministic.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = stage(df.withColumn(output_col, F.monotonically_increasing_id()))
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)

    sizes = dict(staged.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = constant_array(accumulate(ordered_sizes, initial=start), "bigint")
    return staged.withColumn(output_col, offsets[partition_id] + position)


def with_file_row_numbers(scan: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of whole Parquet files from 1 by file and row index, without staging them."""
    indexed = scan.withColumns(
        {
            "_file": F.xxhash64("_metadata.file_path"),
            output_col: F.col("_metadata.row_index"),
        }
    )
    sizes = indexed.groupBy("_file").count()
    offsets = scan_aggregates(
        sizes, [], ["_file"], _before=PrecedingSum(F.col("count"))
    ).drop("count")
    joined = Lookup(offsets, ["_file"]).attach(indexed, output_col)
    return joined.withColumn(output_col, F.col("_before") + F.col(output_col) + 1).drop(
        "_file", "_before"
    )
