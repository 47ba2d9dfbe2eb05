"""Hand-computed test cases for nightly loads, reprocessing, erasure and validated refreshes."""

from __future__ import annotations

import pytest

from tests.support import (
    executed_plans,
    make_raw_df,
    collect_sorted_rows,
)
from tillhouse.jobs.erasure import erase_customers
from tillhouse.jobs.nightly import nightly_load, release_rejected


def test_corrections_too_large_to_broadcast_do_not_shuffle_raw_rows(
    spark, warehouse, configure
):
    configure("spark.tillhouse.broadcastBytes", 100)
    warehouse.raw.replace(make_raw_df(spark, {}, {}))
    warehouse.corrected.replace(make_raw_df(spark, {"location": "Utah"}, {"row_id": 9}))
    with executed_plans(spark) as plans:
        assert collect_sorted_rows(warehouse.purchases(), "row_id", "location") == [
            (1, "Utah"),
            (2, "Ohio"),
        ]
    assert "hashpartitioning" not in plans[-1]
