"""Exact medians and quartiles. ``percentile`` would hold all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.operators.sequences import PrecedingSum, GroupTotal, scan_aggregates

_BLOCK_BITS = 12


def histogram_medians(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    with_total: bool = False,
) -> DataFrame:
    """Return each group's exact median of ``value_col`` as the double column ``output_col``.

    Each row of ``histogram`` represents ``count`` occurrences of a non-null value. If the total
    count is even, the two middle values are averaged. ``with_total`` adds that count as ``total``.
    """
    count = F.col("count")
    counts = histogram.select(*keys, value_col, count)
    cumulative = scan_aggregates(
        counts, keys, [value_col], below=PrecedingSum(count), total=GroupTotal(count)
    )
    median_bins = cumulative.filter(
        F.col("total").between(2 * F.col("below"), 2 * (F.col("below") + count))
    )
    groups = (
        median_bins.groupBy(*keys, "total")
        if with_total
        else median_bins.groupBy(*keys)
    )
    return groups.agg(F.avg(F.col(value_col).cast("double")).alias(output_col))


def quartile_edges(df: DataFrame, measures: Sequence[str]) -> dict[str, list[Fraction]]:
    """Return each integer measure's interpolated values at positions (n - 1) * k / 4, k = 0..4.

    If ``df`` is empty, every measure maps to an empty list.
    """
    histogram = df.unpivot([], list(measures), "measure", "value").groupBy(
        "measure", "value"
    )
    bins = _collect_quartile_bins(histogram.count(), ["measure"], ["value"])
    edges = {}
    for measure in measures:
        measure_bins = [bin_row for bin_row in bins if bin_row.measure == measure]
        edges[measure] = []
        for position in _quartile_positions(measure_bins):
            low, high = (
                _find_bin(measure_bins, round_fn(position)).value
                for round_fn in (floor, ceil)
            )
            edges[measure].append(low + (high - low) * (position % 1))
    return edges


def find_quartile_boundary_rows(
    df: DataFrame, measure: str, id_col: str
) -> list[tuple[int, int]]:
    """Return the last (value, id) of each of the first three quartiles, by ``measure`` then id.

    To avoid a global sort, rows are counted per value and id block, and only the three blocks that
    contain a boundary are collected. Unique integer ids keep those blocks small.
    """
    keyed = df.select(
        F.col(measure).alias("value"),
        F.shiftright(id_col, _BLOCK_BITS).alias("block"),
        id_col,
    )
    bins = _collect_quartile_bins(
        keyed.groupBy("value", "block").count(), [], ["value", "block"]
    )
    positions = [floor(position) for position in _quartile_positions(bins)[1:4]]
    boundary_bins = [_find_bin(bins, position) for position in positions]
    if not boundary_bins:
        return []
    in_boundary_bin = any_of(
        (F.col("value") == b.value) & (F.col("block") == b.block) for b in boundary_bins
    )
    candidates = sorted(keyed.filter(in_boundary_bin).collect())
    boundaries = []
    for position, bin_row in zip(positions, boundary_bins, strict=True):
        ids = [
            row_id
            for value, block, row_id in candidates
            if (value, block) == (bin_row.value, bin_row.block)
        ]
        boundaries.append((bin_row.value, ids[position - bin_row.below]))
    return boundaries


def _collect_quartile_bins(
    histogram: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Collect the bins at or adjacent to the five quartile positions (at most eight per group)."""
    count = F.col("count")
    below = F.col("below")
    last_index = F.col("total") - 1
    cumulative = scan_aggregates(
        histogram, keys, order, below=PrecedingSum(count), total=GroupTotal(count)
    )
    low, high = 4 * below - 3, 4 * (below + count) - 1
    return cumulative.filter(
        any_of((last_index * k).between(low, high) for k in range(5))
    ).collect()


def _quartile_positions(bins: Sequence[Row]) -> list[Fraction]:
    return [Fraction((bins[0].total - 1) * k, 4) for k in range(5)] if bins else []


def _find_bin(bins: Sequence[Row], position: int) -> Row:
    return next(
        bin_row for bin_row in bins if 0 <= position - bin_row.below < bin_row["count"]
    )
