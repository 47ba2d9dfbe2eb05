"""Rescore all customers from stored running sums, reading only new raw rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import cleaning, running_sums
from tillhouse.plans.features import build_population_features
from tillhouse.plans.scoring import materialize_population
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table, TableWrite
from tillhouse.sources.warehouse import Warehouse


class Rescoring:
    """Incrementally updates the warehouse's running sums and derives rating medians from them.

    Each write is tagged with the latest raw version it includes. The sums are fully rebuilt only
    when the raw table has been replaced or its corrections have changed.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._raw_writes = warehouse.raw.writes()
        first_version = self._raw_writes[0].number if self._raw_writes else 0
        self._basis = f"{first_version}.{warehouse.corrected.version()}."
        run_concurrently(
            warehouse.spark,
            partial(self._catch_up, warehouse.rating_counts, cleaning.rating_histogram),
            partial(
                self._catch_up, warehouse.customer_sums, running_sums.customer_sums
            ),
        )
        self.cleaner = cleaning.PurchaseCleaner(
            histogram=warehouse.rating_counts.read()
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Per-customer rollup of all purchases, including each customer's first ``row_id``."""
        sums = self._warehouse.customer_sums.read()
        return materialize_population(
            running_sums.build_rollup_from_sums(sums, self.cleaner.medians)
        )

    def loaded_medians(self) -> DataFrame:
        """Return the category medians as of the last load of the analytics tables."""
        counts = self._warehouse.rating_counts
        loaded_version = self._warehouse.journal.loaded_raw_version()
        loaded_writes = [
            write
            for write in counts.writes()
            if _parse_raw_version(write) <= loaded_version
        ]
        return cleaning.compute_category_medians(counts.read_writes(loaded_writes))

    def store_features(self) -> None:
        """Overwrite the feature table.

        A single new purchase can shift a median, bound or quartile and so change any customer's
        score. All existing customers are therefore updated in the same write as the inserts.
        """
        self._warehouse.features.revise(build_population_features(self.customers))

    def _catch_up(
        self, table: Table, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        valid_writes = [
            write
            for write in table.writes()
            if (write.tag or "").startswith(self._basis)
        ]
        watermark = max(map(_parse_raw_version, valid_writes), default=0)
        loaded_version = self._warehouse.journal.loaded_raw_version()
        # Aggregate loaded and pending rows separately so ``loaded_medians`` can skip pending ones.
        for max_version in (loaded_version, self._warehouse.raw.version()):
            if pending := [
                write
                for write in self._raw_writes
                if watermark < write.number <= max_version
            ]:
                valid_rows = self._warehouse.purchases(pending).filter(
                    F.isnull(cleaning.rejection_reason())
                )
                write_fn = table.append if watermark else table.replace
                watermark = pending[-1].number
                write_fn(aggregate(valid_rows), f"{self._basis}{watermark}")


def _parse_raw_version(write: TableWrite) -> int:
    return int(write.tag.rpartition(".")[2])
