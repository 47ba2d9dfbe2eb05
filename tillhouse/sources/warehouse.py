"""Warehouse layout: typed tables in the ``raw`` and ``analytics`` namespaces under one root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.errors import DataError
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.star import StarSchema
from tillhouse.sources.folders import Folder
from tillhouse.sources.journal import JournalEntry, Journal
from tillhouse.sources.tables import Table, TableWrite

NAMESPACES = ("raw", "analytics")


class Warehouse:
    """Provides access to the tables under ``root``. The constructor performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = Journal(Folder(spark, f"{self.root}/journal"))

        self.raw = self.table("raw", "transactions", schemas.RAW)
        self.rejected = self.table("raw", "rejected_transactions", schemas.REJECTED)
        self.export_verdicts = self.table(
            "raw", "export_verdicts", schemas.EXPORT_VERDICTS
        )
        self.left_out = self.table("raw", "left_out_of_fact", schemas.REJECTED)
        self.corrected = self.table("raw", "corrected_transactions", schemas.RAW)
        self.run_log = self.table("raw", "run_log", schemas.RUN_LOG)

        self.customers = self.table("analytics", "dim_customer", schemas.DIM_CUSTOMER)
        self.products = self.table("analytics", "dim_product", schemas.DIM_PRODUCT)
        self.locations = self.table("analytics", "dim_location", schemas.DIM_LOCATION)
        self.seasons = self.table("analytics", "dim_season", schemas.DIM_SEASON)
        self.facts = self.table("analytics", "fact_transactions", schemas.FACT)
        self.features = self.table("analytics", "customer_features", schemas.FEATURES)
        self.predictions = self.table(
            "analytics", "customer_predictions", schemas.PREDICTIONS
        )
        self.customer_sums = self.table(
            "analytics", "customer_sums", schemas.CUSTOMER_SUMS
        )
        self.rating_counts = self.table(
            "analytics", "rating_counts", schemas.RATING_COUNTS
        )

    def table(self, namespace: str, name: str, schema: StructType) -> Table:
        """Return a table in this warehouse. Lineage columns are optional on write."""
        return Table(
            self.spark, f"{self.root}/{namespace}/{name}", schema, schemas.LINEAGE.names
        )

    def create_namespaces(self) -> None:
        """Create any missing namespace folders."""
        for namespace in NAMESPACES:
            Folder(self.spark, f"{self.root}/{namespace}").create()

    def register_views(self) -> None:
        """Register a catalog view of each published table's snapshot, e.g. ``raw.transactions``."""
        for namespace, table in self.published_tables():
            location = table.path.rpartition("/")[0].replace("'", "\\'")
            paths = (path.replace("`", "``") for path in table.current_paths())
            query = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{path}`" for path in paths
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{table.name} AS {query}"
            )

    def star_tables(self) -> dict[str, Table]:
        """Return the star schema tables keyed by role, dimensions first."""
        roles = ("customers", "products", "locations", "seasons", "facts")
        return {role: getattr(self, role) for role in roles}

    def published_tables(self) -> list[tuple[str, Table]]:
        """Return the seven user-facing tables with their namespaces, in load order."""
        analytics_tables = [*self.star_tables().values(), self.features]
        return [
            ("raw", self.raw),
            *(("analytics", table) for table in analytics_tables),
        ]

    def working_tables(self) -> list[Table]:
        """Return the audit, running aggregate and prediction tables."""
        audit_tables = [
            self.export_verdicts,
            self.rejected,
            self.left_out,
            self.corrected,
        ]
        return [*audit_tables, self.customer_sums, self.rating_counts, self.predictions]

    def data_tables(self) -> list[Table]:
        """Return all published and working tables."""
        return [
            *(table for _, table in self.published_tables()),
            *self.working_tables(),
        ]

    def purge(self) -> list[str]:
        """Delete obsolete folders written by this run and return those left by earlier runs."""
        return [path for table in self.data_tables() for path in table.purge()]

    def purchases(self, writes: Sequence[TableWrite] | None = None) -> DataFrame:
        """Return the raw rows with corrections applied, optionally limited to ``writes``."""
        raw_df = self.raw.read() if writes is None else self.raw.read_writes(writes)
        if not self.corrected.version():
            return raw_df
        # Join only the corrected ids to the raw rows to avoid shuffling the raw table.
        corrected_df = self.corrected.read()
        id_lookup = Lookup(
            corrected_df.selectExpr("row_id", "true AS is_corrected").distinct(),
            ["row_id"],
        )
        flagged_df = id_lookup.attach(raw_df, "row_id")
        updates_df = (
            flagged_df.filter("is_corrected")
            .select("row_id")
            .join(corrected_df, "row_id")
        )
        return (
            flagged_df.filter("is_corrected IS NULL")
            .select(raw_df.columns)
            .unionByName(updates_df)
        )

    def require_finished_load(self, unless: str | None = None) -> None:
        """Raise ``DataError`` if a job is unfinished. ``unless`` exempts the job being resumed."""
        unfinished = self.journal.unfinished()
        if unfinished and unfinished.job != unless:
            raise DataError(
                f"the {unfinished.job} job on {self.root} stopped before the fact and the features"
                " were complete; run it again"
            )

    def begin(self, job: str) -> JournalEntry:
        """Record the start of a job that builds on stored tables. Fail if another is unfinished."""
        self.require_finished_load(unless=job)
        return self.journal.begin(job)

    def star(self) -> StarSchema:
        """Read the current star schema, failing if a job is unfinished."""
        self.require_finished_load()
        return self.unchecked_star()

    def unchecked_star(self) -> StarSchema:
        """Read the star schema without checking the journal, for the job that is updating it."""
        return StarSchema(
            **{role: table.read() for role, table in self.star_tables().items()}
        )
