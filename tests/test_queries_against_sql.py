"""Test that every deterministic query matches its reference SQL run in DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pytest
from duckdb import DuckDBPyConnection

from tests.awkward_dataset import generate_edge_case_tables, write_dataset
from tests.support import assert_same_table, connect_duckdb
from tillhouse.queries import sql
from tillhouse.queries.catalog import QUERIES
from tillhouse.schemas import CORRECTABLE_COLUMNS

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


def normalize_surrogate_keys(facts: pa.Table) -> pa.Table:
    """Reassign surrogate keys in row_id order, since new facts may receive them in any order."""
    key_index = facts.column_names.index("transaction_sk")
    return facts.sort_by("row_id").set_column(
        key_index, "transaction_sk", facts["transaction_sk"].sort()
    )


def normalize_loyalty_rounding(
    customers: pa.Table, conn: DuckDBPyConnection
) -> pa.Table:
    """Round up loyalty scores that are within 1e-9 of a rounding midpoint.

    The scores depend on a floating-point mean, so they could otherwise round either way.
    """
    midpoint_scores = conn.sql(f"""
        SELECT customer_id, (floor(unrounded_loyalty * 100) / 100)::DECIMAL(5, 2)
        FROM ({sql.load_statement("scored_customers")})
        WHERE abs(unrounded_loyalty * 100 % 1 - 0.5) < 1e-7
        """).fetchall()
    rows = customers.to_pylist()
    for row in rows:
        if (row["customer_id"], row["loyalty_score"]) in midpoint_scores:
            row["loyalty_score"] += Decimal("0.01")
    return pa.Table.from_pylist(rows, customers.schema)


def assert_matches_sql(
    actual: pa.Table, conn: DuckDBPyConnection, statement: str
) -> None:
    tables = [actual, conn.sql(statement).to_arrow_table()]
    if {"transaction_sk", "row_id"} <= set(actual.column_names):
        tables = [normalize_surrogate_keys(table) for table in tables]
    if "loyalty_score" in actual.column_names:
        tables = [normalize_loyalty_rounding(table, conn) for table in tables]
    assert_same_table(*tables)


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        )
    return request.getfixturevalue("dataset")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert_matches_sql(actual, connect_duckdb(data_dir), sql.load_statement(name))


def test_end_to_end_job_matches_ingest_followed_by_load(spark, data_dir):
    conn = connect_duckdb(data_dir)
    conn.sql(f"CREATE TABLE ingested AS {sql.load_statement('ingest_raw')}")
    conn.sql(
        "CREATE OR REPLACE VIEW raw_transactions AS"
        " SELECT * EXCLUDE (file_name, record_no) FROM ingested"
    )
    statement = f"""
        SELECT customer_id, customers.customer_sk, age_group, features.* EXCLUDE (customer_id),
            fact_rows, fact_revenue
        FROM ({sql.load_statement("dim_customer")}) AS customers
        JOIN ({sql.load_statement("customer_features")}) AS features USING (customer_id)
        JOIN ({sql.load_statement("resume_warehouse_load")}) USING (customer_id)
    """
    assert_matches_sql(
        QUERIES["csv_to_warehouse"](spark, data_dir).toArrow(), conn, statement
    )


def override_raw_transactions(data_dir: str, statement: str) -> DuckDBPyConnection:
    """Return a DuckDB connection with raw_transactions replaced by the statement's result."""
    conn = connect_duckdb(data_dir)
    conn.sql(f"CREATE TABLE other_rows AS {statement}")
    conn.sql("CREATE OR REPLACE VIEW raw_transactions AS FROM other_rows")
    for name in ("fact_transactions", "dim_customer", "dim_product", "dim_location"):
        conn.sql(f"CREATE TABLE {name} AS {sql.load_statement(name)}")
    for name in ("customer_features", "rejected_transactions"):
        conn.sql(f"CREATE TABLE {name} AS {sql.load_statement(name)}")
    return conn


def test_nightly_loads_match_full_load_and_preserve_surrogate_keys(spark, data_dir):
    actual = QUERIES["nightly_warehouse_load"](spark, data_dir).toArrow()
    all_purchases_sql = (
        f"SELECT * EXCLUDE (batch_id) FROM ({sql.load_statement('append_raw_batches')})"
    )
    statement = """
        SELECT row_id, purchase_amount_usd, review_rating, customer_id, age_group, item_purchased,
            category, state, ['Winter', 'Spring', 'Summer', 'Fall'][season_sk] AS season_name,
            clv_proxy, rfm_segment
        FROM fact_transactions JOIN dim_customer USING (customer_sk)
        JOIN dim_product USING (product_sk) JOIN dim_location USING (location_sk)
        JOIN customer_features USING (customer_id)
    """
    expected = (
        override_raw_transactions(data_dir, all_purchases_sql)
        .sql(statement)
        .to_arrow_table()
    )
    assert_same_table(actual.select(expected.column_names), expected)

    facts = actual.to_pandas()
    initial_customers = (
        connect_duckdb(data_dir)
        .sql(sql.load_statement("dim_customer"))
        .to_arrow_table()
        .to_pandas()
    )
    matched = facts.merge(initial_customers, on="customer_id")
    assert facts.transaction_sk.is_unique and matched.customer_sk_x.equals(
        matched.customer_sk_y
    )


def test_reprocessed_rejected_rows_match_full_load_of_corrected_data(spark, data_dir):
    actual = QUERIES["release_rejected_transactions"](spark, data_dir).toArrow()
    latest_exprs = ", ".join(
        f"arg_max({name}, correction_id) AS {name}" for name in CORRECTABLE_COLUMNS
    )
    coalesce_exprs = ", ".join(
        f"coalesce(fix.{n}, raw.{n}) AS {n}" for n in CORRECTABLE_COLUMNS
    )
    quarantined_sql = (
        f"SELECT row_id FROM ({sql.load_statement('rejected_transactions')})"
    )
    corrected_sql = f"""
        SELECT raw.* REPLACE ({coalesce_exprs}) FROM raw_transactions AS raw LEFT JOIN (
            SELECT row_id, {latest_exprs} FROM purchase_corrections
            WHERE row_id IN ({quarantined_sql}) GROUP BY row_id
        ) AS fix USING (row_id)
    """
    conn = override_raw_transactions(data_dir, corrected_sql)
    conn.register(
        "quarantined", connect_duckdb(data_dir).sql(quarantined_sql).to_arrow_table()
    )
    statement = """
        SELECT row_id, CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN season_sk IS NULL THEN 'unknown_season' ELSE 'loaded' END AS outcome,
            reason, season_sk, facts.purchase_amount_usd, facts.review_rating,
            clv_proxy, rfm_segment
        FROM quarantined JOIN raw_transactions USING (row_id)
        LEFT JOIN customer_features USING (customer_id)
        LEFT JOIN rejected_transactions USING (row_id)
        LEFT JOIN fact_transactions AS facts USING (row_id)
    """
    expected = conn.sql(statement).to_arrow_table()
    assert_same_table(actual.select(expected.column_names), expected)
    assert {"loaded", "rejected"} <= set(actual["outcome"].to_pylist())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "customer_history",
        "segment_value",
        "rfm_scores",
        "unique_key_check",
        "shipping_payment_mix",
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, tmp_path, name):
    data_dir = write_dataset(tmp_path, generate_edge_case_tables(seed=1))
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert_matches_sql(actual, connect_duckdb(data_dir), sql.load_statement(name))
