"""Process customer erasure requests and audit the deleted row counts and USD amounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConstraintError, DataError, IncompleteErasureError
from tillhouse.functions.literals import constant_array
from tillhouse.jobs.verify import require_tables
from tillhouse.operators.frames import released_staging, union_all
from tillhouse.operators.lookup import Lookup
from tillhouse.schemas import BIGINT, STRING, struct
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

AUDIT_SCHEMA = struct(
    table_name=STRING,
    customer_id=BIGINT,
    removed_rows=BIGINT,
    removed_usd=BIGINT,
    rows_left=BIGINT,
    usd_left=BIGINT,
)

_CUSTOMER_DATA_TABLES = (
    "raw",
    "rejected",
    "left_out",
    "corrected",
    "facts",
    "features",
    "predictions",
)


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete each requested ``customer_id`` from the published and working tables.

    All other data is unchanged, including keys and scores. For each audited table, the returned
    audit has one row per requested customer and one with a null id for all other customers. It is
    written before any deletes, so rerunning an interrupted erasure returns the same audit.

    Superseded directories written by this run are purged. If earlier runs left any, the erasure is
    still applied, but the job fails and lists them for an operator to delete. Tables owned by
    streaming jobs, extracts and published databases are not modified.
    """
    require_tables(warehouse)
    journal = warehouse.journal
    if (
        not journal.unfinished()
        and journal.loaded_raw_version() != warehouse.raw.version()
    ):
        raise DataError(
            f"the raw table of {warehouse.root} has rows that are not loaded yet"
        )
    entry = warehouse.begin("erasure")
    audit_table = warehouse.table("raw", "erasure_accounts", AUDIT_SCHEMA)
    with released_staging():
        targets = _ErasureTargets(warehouse, requests)
        audit_table.append(
            _build_erasure_audit(warehouse, targets), f"erasure-{entry.number}"
        )

        def erase(table: Table) -> None:
            if table.version():
                table.revise(targets.mark(table.read()).filter("listed IS NULL"))

        # Delete from the customer dimension last, since it is needed to identify the fact rows.
        run_concurrently(
            warehouse.spark,
            *(
                partial(erase, getattr(warehouse, role))
                for role in _CUSTOMER_DATA_TABLES
            ),
        )
        if (
            not targets.mark(warehouse.facts.read())
            .filter("listed IS NOT NULL")
            .isEmpty()
        ):
            raise ConstraintError("facts still point at an erased customer")
        erase(warehouse.customers)
    if warehouse.customer_sums.version():
        warehouse.customer_sums.recreate()
    journal.finish(entry, warehouse.raw.version())
    if unpurged_paths := warehouse.purge():
        raise IncompleteErasureError(
            f"erased rows remain until you delete {' '.join(unpurged_paths)}"
        )
    return audit_table.read_writes(audit_table.writes()[-1:])


class _ErasureTargets:
    """Lookups of the customers to erase, by customer id and by surrogate key."""

    def __init__(self, warehouse: Warehouse, requests: DataFrame):
        ids = (
            requests.selectExpr("customer_id", "customer_id AS listed")
            .dropna()
            .distinct()
        )
        self.by_id = Lookup(ids, ["customer_id"])
        members = self.by_id.attach(warehouse.customers.read(), "customer_sk", "inner")
        self._by_key = Lookup(members.select("customer_sk", "listed"), ["customer_sk"])

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``listed`` column with the customer id for rows to erase, and null otherwise."""
        lookup = self.by_id if "customer_id" in df.columns else self._by_key
        return lookup.attach(df, df.columns[0])


def _build_erasure_audit(warehouse: Warehouse, targets: _ErasureTargets) -> DataFrame:
    audited_tables = {
        "raw.transactions": (warehouse.raw, "purchase_amount_usd"),
        "rejected_transactions": (warehouse.rejected, "purchase_amount_usd"),
        "dim_customer": (warehouse.customers, "0"),
        "fact_transactions": (warehouse.facts, "purchase_amount_usd"),
        "customer_features": (warehouse.features, "clv_proxy"),
    }
    dfs = [
        targets.mark(table.read()).select(
            F.lit(name), "listed", F.lit(1), F.expr(usd_expr)
        )
        for name, (table, usd_expr) in audited_tables.items()
    ]
    group_keys = targets.by_id.table.select("listed").union(
        warehouse.spark.sql("SELECT NULL")
    )
    dfs.append(
        group_keys.select(
            F.explode(constant_array(audited_tables)), "listed", F.lit(0), F.lit(0)
        )
    )
    entries = union_all(
        df.toDF("table_name", "customer_id", "rows", "usd") for df in dfs
    )
    is_erased = F.isnotnull("customer_id").cast("int")
    is_retained = F.isnull("customer_id").cast("int")
    totals = entries.groupBy("table_name", "customer_id").agg(
        *(
            F.sum(metric) * flag
            for flag in (is_erased, is_retained)
            for metric in ("rows", "usd")
        )
    )
    return totals.toDF(*AUDIT_SCHEMA.names)
