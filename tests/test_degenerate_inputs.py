"""Tests that every query handles empty tables and every model handles edge-case data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.awkward_dataset import generate_edge_case_tables, write_dataset
from tests.support import purchases, make_customer_overrides
from tillhouse.queries import sql
from tillhouse.queries.catalog import QUERIES

EMPTY_INPUT_ROW_COUNTS = {
    "cleaning_gate": 8,
    "erase_customers": 5,
    "fact_null_profile": 1,
    "guarded_refresh": 3,
    "load_warehouse": 5,
    "not_null_check": 6,
    "provision_database": 7,
    "reset_warehouse": 58,
    "revenue_summary": 1,
    "unique_key_check": 9,
    "upstream_drift": 14,
    "validation_report": 18,
    "warehouse_acceptance": 8,
}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(spark, tmp_path, name):
    rows = QUERIES[name](spark, write_dataset(tmp_path, {})).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not sql.has_statement(name)]
)
def test_edge_case_rows_produce_finite_values(spark, tmp_path, name):
    result_df = QUERIES[name](
        spark, write_dataset(tmp_path, generate_edge_case_tables())
    )
    result_pdf = result_df.drop("given_rating").toArrow().to_pandas()
    assert len(result_pdf) > 0
    floats_pdf = result_pdf.select_dtypes("float")
    expected_nulls = pd.DataFrame(False, floats_pdf.index, floats_pdf.columns)
    if name == "release_rejected_transactions":
        # pandas casts integer columns with nulls to float. They must be null in exactly these rows.
        expected_nulls.loc[
            result_pdf.outcome != "loaded", floats_pdf.columns != "clv_proxy"
        ] = True
        expected_nulls.loc[
            result_pdf.rfm_segment.isna(), floats_pdf.columns == "clv_proxy"
        ] = True
    assert np.where(expected_nulls, floats_pdf.isna(), np.isfinite(floats_pdf)).all()


@pytest.mark.parametrize("name", ["churn_model", "future_spend_model", "promo_uplift"])
@pytest.mark.parametrize("count", [1, 12])
def test_models_fit_small_sample_of_similar_churned_customers(
    spark, tmp_path, name, count
):
    data_dir = write_dataset(
        tmp_path, {"raw_transactions": purchases(*make_customer_overrides(count))}
    )
    result_pdf = QUERIES[name](spark, data_dir).toArrow().to_pandas()
    assert len(result_pdf) == count
    assert np.isfinite(result_pdf.select_dtypes("float")).all(axis=None)
