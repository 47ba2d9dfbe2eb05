"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.dimensions import next_surrogate_key
from tillhouse.operators.frames import materialize, released_staging
from tillhouse.schemas import PURCHASE_COLUMNS
from tillhouse.sources.export_folder import ExportFolder
from tillhouse.sources.exports import ACCEPTED, Exports
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

# Feed ids continue from the raw table's, so streamed exports start far higher to avoid collisions.
FIRST_STREAMED_ROW_ID = 2**62


class ExportIngest(StreamJob):
    """Appends valid exports to the raw table and records each file's validation verdict.

    Files that already have a verdict are skipped, so the job can watch a folder that a batch
    ingest has already processed. ``layout`` is the ``ExportFolder`` class used to read it.
    """

    name = "export_ingest"

    def __init__(self, warehouse: Warehouse, layout: type[ExportFolder] = ExportFolder):
        super().__init__(warehouse)
        self._layout = layout
        self._folder: ExportFolder | None = None
        self._next_row_id = FIRST_STREAMED_ROW_ID

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Look up the maximum row id at startup to avoid scanning the raw table per micro-batch."""
        streamed_df = self.warehouse.raw.read().filter(
            F.col("row_id") >= FIRST_STREAMED_ROW_ID
        )
        self._next_row_id = max(
            next_surrogate_key(streamed_df, "row_id"), FIRST_STREAMED_ROW_ID
        )
        return super().start(source, **trigger)

    def watch(self, landing_path: str) -> DataFrame:
        """Stream the lines of files in ``landing_path``. Exports are never split across batches."""
        self._folder = self._layout(self.spark, landing_path)
        return self._folder.lines(self.reader(limited=self._folder.has_whole_files))

    def catch_up(self, landing_path: str) -> None:
        """Process the backlog, then validate remaining hidden files, which trigger no batch."""
        super().catch_up(landing_path)
        if self._folder.unread_files():
            with released_staging():
                exports = Exports(self._folder, self._folder.lines().limit(0))
                if not (verdicts_df := self._new_verdicts(exports)).isEmpty():
                    self.warehouse.export_verdicts.append(verdicts_df)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        raw_table = self.warehouse.raw
        exports = Exports(self._folder, batch_df)
        verdicts_df = self._new_verdicts(exports)
        if tag not in raw_table.tags():
            raw_table.append(exports.purchases(verdicts_df, self._next_row_id), tag)
            accepted_df = verdicts_df.filter(verdicts_df.verdict == ACCEPTED)
            self._next_row_id += accepted_df.agg(sum_or_zero("data_records")).first()[0]
        self.warehouse.export_verdicts.append(verdicts_df, tag)

    def result(self) -> DataFrame:
        return self.warehouse.raw.read().select(
            "file_name", "record_no", *PURCHASE_COLUMNS
        )

    def _new_verdicts(self, exports: Exports) -> DataFrame:
        existing_df = self.warehouse.export_verdicts.read()
        return materialize(
            exports.verdicts().join(existing_df, "file_name", "left_anti")
        )
