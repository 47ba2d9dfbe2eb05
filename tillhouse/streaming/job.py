"""Shared streaming job infrastructure: query lifecycle and exactly-once writes across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.frames import materialize, released_staging
from tillhouse.plans.cleaning import deduplicate_by_row_id
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

BATCH_BYTES_SETTING = "spark.tillhouse.bytesPerMicroBatch"
DEFAULT_BATCH_BYTES_PER_CORE = 2**29

AnyTable = TypeVar("AnyTable", bound=Table)


class RowLog(Table):
    """An append-only table whose tags end with each write's maximum ``row_id``.

    Row ids increase over time, so lookups of recent ids can skip older folders.
    """

    def add(self, df: DataFrame, tag: str) -> None:
        """Append a materialized ``df``, unless it is empty or this batch is already committed."""
        max_id = df.agg(F.max("row_id")).first()[0]
        if max_id is not None and not any(t.startswith(f"{tag}.") for t in self.tags()):
            self.append(df, f"{tag}.{max_id}")

    def since(self, df: DataFrame, tag: str) -> DataFrame:
        """Read rows at or above the minimum ``row_id`` in ``df``, excluding micro-batch ``tag``."""
        min_id = df.agg(F.min("row_id")).first()[0]
        entries = (
            (write, *write.tag.split("."))
            for write in self.writes()
            if min_id is not None
        )
        recent = [
            w
            for w, batch_tag, max_id in entries
            if batch_tag != tag and int(max_id) >= min_id
        ]
        return self.read_writes(recent).filter(F.col("row_id") >= min_id)


class StreamJob(ABC):
    """A streaming query that maintains tables under ``streams`` until the next warehouse setup.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch id. Writes
    are tagged with that id and tables skip committed tags, so each batch is written exactly once
    per table, wherever the job failed. The checkpoint is stored with the tables and tied to them.

    Duplicates and late data can arrive with unbounded delay, so no watermark could evict entries
    from Spark's state store. Jobs don't use it: each batch instead reads the stored ids in its
    range and the buckets it affects.
    """

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._life = f"{self.name}-{warehouse.journal.latest('setup')}"
        self._root = f"{warehouse.root}/streams/{self._life}"
        self._tables: list[Table] = []
        self.seen = self.table("seen", schemas.struct(row_id=schemas.BIGINT), RowLog)

    def watch(self, landing_path: str) -> DataFrame:
        """Return the default source: feed rows streamed from Parquet files in ``landing_path``."""
        return self.reader().schema(schemas.FEED).parquet(landing_path)

    def reader(self, limited: bool = True) -> DataStreamReader:
        """Return a stream reader for files of any age, capping bytes per batch if ``limited``."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        default_bytes = (
            DEFAULT_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
        return reader.option("maxBytesPerTrigger", max_bytes) if limited else reader

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations before the batch is stored."""
        return source

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch, passing ``tag`` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Consume it before the job processes another batch."""

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to ``writeStream.trigger``."""
        writer = self.transform(source).writeStream.foreachBatch(self._store_batch)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self._root}/checkpoint"
        )

    def catch_up(self, landing_path: str) -> None:
        """Process all available files in ``landing_path``, then stop."""
        self.start(self.watch(landing_path), availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: StructType, table_class: type[AnyTable] = Table
    ) -> AnyTable:
        """Register a table owned by this job. Its obsolete folders are purged after each batch."""
        table = table_class(self.spark, f"{self._root}/{name}", schema)
        self._tables.append(table)
        return table

    def first_deliveries(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Deduplicate by ``row_id`` within and across batches, and record the new ids as seen."""
        seen_df = self.seen.since(batch_df, tag)
        new_df = materialize(
            deduplicate_by_row_id(batch_df).join(seen_df, "row_id", "left_anti")
        )
        self.seen.add(new_df, tag)
        return new_df

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with released_staging():
            self.store(batch_df, f"{self._life}-{batch_id}")
        for table in self._tables:
            table.purge()
