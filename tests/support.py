"""Helpers for building small test inputs and comparing results. All purchases are synthetic."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources import folders
from tillhouse.sources.dataset import RAW_TRANSACTIONS
from tillhouse.sources.tables import Table

DEFAULT_PURCHASE = {
    "customer_id": 1,
    "age": 30,
    "gender": "Female",
    "item_purchased": "Scarf",
    "category": "Accessories",
    "purchase_amount_usd": 20,
    "location": "Ohio",
    "size": "M",
    "color": "Moss",
    "season": "Fall",
    "review_rating": 4.0,
    "subscription_status": "No",
    "shipping_type": "Ground",
    "discount_applied": "No",
    "promo_code_used": "No",
    "previous_purchases": 3,
    "payment_method": "Cash",
    "frequency_of_purchases": "Monthly",
}
EXPORTED_AT = datetime(2025, 3, 2, 2, tzinfo=timezone.utc)
PURCHASED_AT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def purchases(*overrides: Mapping, first_row_id: int = 1) -> list[dict]:
    """Build one purchase per mapping of overrides to the defaults, with sequential row ids."""
    return [
        {"row_id": row_id, **DEFAULT_PURCHASE, **override}
        for row_id, override in enumerate(overrides, start=first_row_id)
    ]


def make_customer_overrides(count: int = 8) -> list[dict]:
    """Return overrides for distinct customers, by default enough to compute quartiles."""
    return [
        {"customer_id": n, "purchase_amount_usd": 10 * n, "previous_purchases": n}
        for n in range(1, count + 1)
    ]


def make_raw_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a DataFrame of raw purchases with row ids starting at 1."""
    return make_df(spark, RAW_TRANSACTIONS, purchases(*overrides))


def make_feed_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a single-batch feed DataFrame with row ids starting at 101."""
    feed_defaults = {
        "batch_id": 1,
        "exported_at": EXPORTED_AT,
        "purchased_at": PURCHASED_AT,
    }
    rows = purchases(
        *(feed_defaults | dict(override) for override in overrides), first_row_id=101
    )
    return make_df(spark, schemas.FEED, rows)


def make_export_csv(
    *overrides: Mapping, headers: Sequence[str] = tuple(schemas.EXPORT_HEADERS)
) -> str:
    """Build a CSV export of purchases. Unrecognized headers are used directly as column names."""
    buffer = io.StringIO()
    columns = [schemas.EXPORT_HEADERS.get(header, (header,))[0] for header in headers]
    records = ([row.get(column) for column in columns] for row in purchases(*overrides))
    csv.writer(buffer, lineterminator="\n").writerows([headers, *records])
    return buffer.getvalue()


def get_local_path(table: Table) -> Path:
    """Return the table's path on the local filesystem."""
    return Path(table.path.removeprefix("file:"))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_write(table: Table) -> AbstractContextManager:
    """Make writes to the table crash at commit, leaving uncommitted files on disk."""
    return mock.patch.object(table, "commit", side_effect=SimulatedCrash)


def simulate_new_run() -> AbstractContextManager:
    """Temporarily reset the set of folders created by this process, keeping scratch folders."""
    return mock.patch(
        "tillhouse.sources.folders._made_in_this_run", _get_scratch_folders()
    )


def _get_scratch_folders() -> set[str]:
    return {path for path in folders._made_in_this_run if "/scratch-" in path}


def read_rows_on_disk(folder: Path | str) -> list[dict]:
    """Read the rows of all Parquet files under a folder, including files no table references."""
    paths = Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Collect the physical plan of every query that runs inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    plans, start_id = [], run_marker_query()
    yield plans
    entries = (
        status_store.execution(execution_id)
        for execution_id in range(start_id + 1, run_marker_query())
    )
    executions = (
        entry.get()
        for entry in entries
        if entry.isDefined() and entry.get().jobs().nonEmpty()
    )
    plans.extend(execution.physicalPlanDescription() or "" for execution in executions)


def _nulls_first_sort_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_sort_key)


def collect_column(df: DataFrame, column: str, order_by: str = "row_id") -> list:
    """Collect one column's values, sorted by the `order_by` column."""
    return [value for _, value in collect_sorted_rows(df, order_by, column)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    row_pairs = zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    )
    mismatches = [
        (a, b)
        for a, b in row_pairs
        if not all(map(_values_match, a.values(), b.values()))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
