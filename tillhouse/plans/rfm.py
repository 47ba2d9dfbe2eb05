"""Recency, frequency and monetary (RFM) quartile scoring and segmentation.

Raw purchases have no timestamp, so the reported number of previous purchases is a recency proxy.
Scoring needs only three thresholds per measure, which avoids ranking every customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DuplicateQuartilesError
from tillhouse.functions.conditions import first_match
from tillhouse.functions.times import purchase_time
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.operators.quantiles import quartile_edges, find_quartile_boundary_rows
from tillhouse.plans.scoring import customer_rollup, materialize_population
from tillhouse.session import run_concurrently

RFM_COLUMNS = ("r_score", "f_score", "m_score", "rfm_segment")

# (segment, minimum total score, allowed subscription statuses); the first match applies.
SEGMENTS = (
    ("Champions", 10, (True, False)),
    ("Loyal Subscribers", 8, (True,)),
    ("Loyal", 8, (False,)),
    ("Potential Loyalists", 6, (True, False)),
    ("At Risk", 4, (False,)),
)
DEFAULT_SEGMENT = "Hibernating"

_SKETCH_STEPS = 1000
_SKETCH_SIZE = 8000


@dataclass(frozen=True)
class RfmMeasures:
    """Names of the integer columns used for recency, frequency and monetary value."""

    recency: str = "previous_purchases"
    frequency: str = "freq_ordinal"
    monetary: str = "total_spend"


@dataclass(frozen=True)
class RfmThresholds:
    """Inclusive upper bounds of the first three quartiles. Customer id breaks frequency ties."""

    recency: Sequence[int]
    frequency: Sequence[tuple[int, int]]
    monetary: Sequence[int]


PROXY_MEASURES = RfmMeasures()


def compute_exact_thresholds(
    customers: DataFrame,
    measures: RfmMeasures = PROXY_MEASURES,
    require_distinct_edges: bool = True,
) -> RfmThresholds:
    """Compute exact quartile thresholds. By default, raise on duplicate quartile edges."""
    edges_by_measure, frequency = run_concurrently(
        customers.sparkSession,
        lambda: quartile_edges(customers, [measures.recency, measures.monetary]),
        lambda: find_quartile_boundary_rows(
            customers, measures.frequency, "customer_id"
        ),
    )
    for name, edges in edges_by_measure.items():
        if require_distinct_edges and len(set(edges)) < len(edges):
            formatted_edges = ", ".join(f"{float(edge):g}" for edge in edges)
            raise DuplicateQuartilesError(
                f"the quartile edges of {name} coincide: {formatted_edges}"
            )
    # Flooring is safe: for an integer x, x > edge is equivalent to x > floor(edge).
    recency, monetary = (
        [floor(e) for e in edges[1:4]] for edges in edges_by_measure.values()
    )
    return RfmThresholds(recency, frequency, monetary)


def compute_approx_thresholds(
    customers: DataFrame, measures: RfmMeasures = PROXY_MEASURES
) -> RfmThresholds:
    """Estimate thresholds to about 0.1% rank error using KLL sketches of 64-bit integers.

    The frequency measure must have low cardinality, as one sketch of ids is collected per value.
    """

    def approx_quantiles(name: str, steps: int) -> Column:
        ranks = F.expr(
            f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
        )
        sketch = F.kll_sketch_agg_bigint(name, _SKETCH_SIZE)
        return F.when(
            F.count(name) > 0, F.kll_sketch_get_quantile_bigint(sketch, ranks)
        )

    customer_count, recency, monetary = customers.agg(
        F.count("*"),
        approx_quantiles(measures.recency, 4),
        approx_quantiles(measures.monetary, 4),
    ).first()
    if customer_count == 0:
        return RfmThresholds([], [], [])
    groups = customers.groupBy(measures.frequency).agg(
        F.count("*"), approx_quantiles("customer_id", _SKETCH_STEPS)
    )
    frequency, cumulative_count = [], 0
    for value, size, id_quantiles in sorted(groups.collect()):
        group_ranks = (
            (customer_count * k / 4 - cumulative_count) / size for k in (1, 2, 3)
        )
        frequency += [
            (value, id_quantiles[round(r * _SKETCH_STEPS)])
            for r in group_ranks
            if 0 < r <= 1
        ]
        cumulative_count += size
    return RfmThresholds(recency[1:4], frequency, monetary[1:4])


def assign_segment(score_sum: Column, is_subscriber: Column) -> Column:
    """Return the segment for a total RFM score and subscription status."""
    cases = (
        ((score_sum >= min_score) & is_subscriber.isin(*allowed_statuses), name)
        for name, min_score, allowed_statuses in SEGMENTS
    )
    return first_match(cases, DEFAULT_SEGMENT)


def apply_thresholds(
    customers: DataFrame,
    thresholds: RfmThresholds,
    measures: RfmMeasures = PROXY_MEASURES,
) -> DataFrame:
    """Add the RFM scores and segment. Each score is 1 plus the number of thresholds exceeded."""
    frequency = F.col(measures.frequency)
    customer_id = F.col("customer_id")
    threshold_checks = {
        "r_score": [
            F.col(measures.recency) > threshold for threshold in thresholds.recency
        ],
        "f_score": [
            (frequency > value) | ((frequency == value) & (customer_id > last_id))
            for value, last_id in thresholds.frequency
        ],
        "m_score": [
            F.col(measures.monetary) > threshold for threshold in thresholds.monetary
        ],
    }
    scored = customers.withColumns(
        {
            name: sum((check.cast("int") for check in checks), F.lit(1))
            for name, checks in threshold_checks.items()
        }
    )
    score_sum = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn(
        "rfm_segment", assign_segment(score_sum, F.col("subscription_status"))
    )


def with_rfm(customers: DataFrame, measures: RfmMeasures = PROXY_MEASURES) -> DataFrame:
    """Add exact quartile scores and the RFM segment to a customer population."""
    return apply_thresholds(
        customers, compute_exact_thresholds(customers, measures), measures
    )


def with_frequency_rank(customers: DataFrame) -> DataFrame:
    """Add the rank underlying the frequency score, ordered by ordinal and then customer id."""
    return with_row_numbers(
        customers, "frequency_rank", ["freq_ordinal", "customer_id"]
    )


def observed_rfm(clean_feed: DataFrame) -> DataFrame:
    """Compute RFM segments from the last purchase time and purchase count observed in the feed."""
    rollup = customer_rollup(clean_feed, last_purchase_at=F.max(purchase_time()))
    customers = materialize_population(rollup).withColumn(
        "recency", F.unix_micros("last_purchase_at")
    )
    return with_rfm(customers, RfmMeasures("recency", "transaction_count")).select(
        "customer_id",
        "last_purchase_at",
        F.col("transaction_count").alias("purchases"),
        "total_spend",
        *RFM_COLUMNS,
    )
