"""Streaming jobs that clean purchases and load facts from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.conditions import all_not_null
from tillhouse.functions.numbers import try_stored_rating
from tillhouse.operators.dimensions import next_surrogate_key
from tillhouse.operators.frames import released_staging, stage
from tillhouse.operators.groups import filter_new_rows
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.plans import cleaning
from tillhouse.plans.star import KeyResolver, StarSchema
from tillhouse.schemas import BIGINT, FACT_KEYS, STRING, struct
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

CLEAN = struct(struct(row_id=BIGINT, batch_id=BIGINT), schemas.CLEAN_PURCHASE)
REJECTED = struct(schemas.FEED, reason=STRING)
FACTS = struct(
    **{f.name: f.dataType for f in schemas.FACT if f.name != "transaction_sk"}
)
UNMATCHED = struct(schemas.FEED, **dict.fromkeys(FACT_KEYS, BIGINT))


class CleanPurchases(StreamJob):
    """Deduplicates and cleans the feed, imputing ratings with category medians from ``history``."""

    name = "clean_purchases"

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        super().__init__(warehouse)
        self._cleaner = cleaning.PurchaseCleaner(history)
        self.clean = self.table("clean", CLEAN)
        self.rejected = self.table("rejected", REJECTED)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        batch_df = self.first_deliveries(batch_df, tag)
        run_concurrently(
            self.spark,
            lambda: self.clean.append(self._cleaner.clean(batch_df), tag),
            lambda: self.rejected.append(self._cleaner.rejected(batch_df), tag),
        )

    def result(self) -> DataFrame:
        return self.clean.read()


class FactLoad(StreamJob):
    """Loads feed rows whose four dimension keys resolve against ``star``.

    Unmatched rows are stored unchanged for retry. Only the keys determine whether a row loads:
    invalid flags and ratings are stored as null. The fact table allows a single writer, so loaded
    rows are staged in the job's own table until ``settle`` moves them to the fact table.
    """

    name = "fact_load"

    def __init__(self, warehouse: Warehouse, star: StarSchema):
        super().__init__(warehouse)
        self._keys = KeyResolver(star.tables())
        self.facts = self.table("facts", FACTS)
        self.parked = self.table("parked", UNMATCHED)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        facts_df, unmatched_df = self._resolve(self.first_deliveries(batch_df, tag))
        run_concurrently(
            self.spark,
            lambda: self.facts.append(facts_df, tag),
            lambda: self.parked.append(unmatched_df, tag),
        )

    def result(self) -> DataFrame:
        columns = ["row_id", *FACT_KEYS, "purchase_amount_usd"]
        loaded_df = self.facts.read().select(*columns, F.lit("loaded").alias("outcome"))
        return loaded_df.union(self.parked.read().select(*columns, F.lit("parked")))

    def settle(self) -> None:
        """Retry key lookups for unmatched rows and append all resolved rows to the fact table.

        Call this while the stream is stopped, on a job created with the current dimensions. Rows
        already in the fact table are skipped, so it is safe to rerun after a failure at any point.
        """
        existing_df = self.warehouse.star().facts
        pending_df = cleaning.deduplicate_by_row_id(
            self.parked.read().select(schemas.FEED.names)
        )
        matched_df, unmatched_df = self._resolve(pending_df)
        with released_staging():
            facts_df = stage(
                cleaning.deduplicate_by_row_id(
                    self.facts.read().unionByName(matched_df)
                )
            )
            next_key = next_surrogate_key(existing_df, "transaction_sk")
            new_df = filter_new_rows(facts_df, existing_df, "row_id")
            self.warehouse.facts.append(
                with_row_numbers(new_df, "transaction_sk", start=next_key)
            )
        run_concurrently(
            self.spark, self.facts.recreate, lambda: self.parked.replace(unmatched_df)
        )

    def _resolve(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into fully resolved facts and unmatched rows with their original values."""
        resolved_df = self._keys.resolve(
            cleaning.normalize(df.withColumn("sent", F.struct("*")))
        )
        has_all_keys = all_not_null(*FACT_KEYS)
        rating = try_stored_rating(F.col("review_rating"))
        facts_df = (
            resolved_df.filter(has_all_keys)
            .withColumn("review_rating", rating)
            .select(FACTS.names)
        )
        return facts_df, resolved_df.filter(~has_all_keys).select("sent.*", *FACT_KEYS)
