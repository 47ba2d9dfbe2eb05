"""Skew-tolerant running sums and lag/lead values over ordered groups of any size.

A standard window sorts each group in one task, which fails when one customer has a third of all
rows. Here the rows are range-partitioned and each partition evaluates its own window. A group that
spans partitions is split into chunks, whose results are combined using one summary row per chunk.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize, materialize_with_size
from tillhouse.operators.lookup import Lookup

ONE_TASK_ROWS = 50_000

ScanFunction = Callable[..., DataFrame]

_RANGE_COLUMN = "_range"
_CHUNK_COLUMN = "_piece"


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over the group's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class WindowMeasure(ABC):
    """A window function that can be computed per chunk of a group and then combined."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Apply the window function to one chunk's rows or to the summaries of all chunks."""

    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate that summarizes a chunk for the other chunks in its group."""
        return F.sum(self.value)

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Combine a row's chunk-local result with the nullable ``carry`` from the other chunks."""


class PrecedingSum(WindowMeasure):
    """The sum over the group's preceding rows; 0 for the first row."""

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        return F.sum(value).over(preceding_rows_window(keys, order))

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


class GroupTotal(WindowMeasure):
    """The sum over the whole group."""

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(value).over(
            preceding_rows_window(keys, order).rowsBetween(*unbounded_frame)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(carry, local)


class PreviousNonNull(WindowMeasure):
    """The last non-null value in the group's preceding rows. Requires a single order column."""

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        return F.last(value, ignorenulls=True).over(preceding_rows_window(keys, order))

    def summary(self, order: Sequence[str]) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.col(*order)))

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


class Lead(WindowMeasure):
    """The next row's value. Requires non-null values and a single order column."""

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        return F.lead(value).over(Window.partitionBy(*keys).orderBy(*order))

    def summary(self, order: Sequence[str]) -> Column:
        return F.min_by(self.value, *order)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed in ascending ``order`` within each group of ``keys``.

    With no keys, the whole table is one group. Spark then warns about an unpartitioned window,
    but that window contains only the summary rows.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    chunk_keys = [_RANGE_COLUMN, *keys]

    summaries = partitioned.groupBy(*chunk_keys).agg(
        *(measure.summary(order).alias(name) for name, measure in measures.items())
    )
    carry_df = summaries.select(
        F.struct(*chunk_keys).alias(_CHUNK_COLUMN),
        GroupTotal(F.lit(1)).over(F.lit(1), keys, [_RANGE_COLUMN]).alias("_pieces"),
        *(
            m.over(F.col(name), keys, [_RANGE_COLUMN]).alias(f"_{name}")
            for name, m in measures.items()
        ),
    ).filter("_pieces > 1")

    local_df = partitioned.withColumns(
        {name: m.over(m.value, chunk_keys, order) for name, m in measures.items()}
    )
    # At most two rows per partition are broadcast: only its first and last groups can extend past it.
    joined = local_df.withColumn(_CHUNK_COLUMN, F.struct(*chunk_keys)).join(
        F.broadcast(carry_df), _CHUNK_COLUMN, "left"
    )
    return joined.select(
        *rows.columns,
        *(
            m.combine(F.col(name), F.col(f"_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def scan_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``scan_groups``, but use a standard window for groups known to fit in one task."""
    return rows.withColumns(
        {
            name: m.combine(m.over(m.value, keys, order), F.lit(None))
            for name, m in measures.items()
        }
    )


def scan_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``scan_groups``, for typically small input: count it and skip the shuffle if small."""
    rows, size = materialize_with_size(rows)
    if size.rows > ONE_TASK_ROWS:
        return scan_groups(rows, keys, order, **measures)
    return scan_small_groups(rows.coalesce(1), keys, order, **measures)


def apply_by_group_size(
    rows: DataFrame,
    key: str,
    row_key: str,
    transform: Callable[[DataFrame, ScanFunction], DataFrame],
) -> DataFrame:
    """Apply a per-group ``transform`` to small and large groups, each with a suitable scan.

    Most rows then need only one shuffle, and only the large groups are range-partitioned.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_size"))
    large_groups = Lookup(sizes.filter(F.col("_size") > ONE_TASK_ROWS), [key])
    if large_groups.size.rows == 0:
        return transform(rows, scan_small_groups)
    with_sizes = large_groups.attach(rows, row_key)
    small_result = transform(
        with_sizes.filter("_size IS NULL").drop("_size"), scan_small_groups
    )
    return small_result.unionByName(
        transform(with_sizes.filter("_size > 0").drop("_size"), scan_groups)
    )
