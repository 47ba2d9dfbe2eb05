"""Replay archived input into a landing folder for backfills and test runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.export_folder import ExportFolder
from tillhouse.sources.folders import Folder, scratch_folder, unique_name


class RestoredExports(ExportFolder):
    """Exports restored from the archive, each as a folder of ordered part files.

    Writing a single file would limit each export to one task, regardless of size. Folder names use
    URL-safe Base64 because an export's name may not be valid for the file system or Spark.
    """

    has_whole_files = False

    def deliver(self, archive_df: DataFrame) -> None:
        """Restore the archived exports in a staging folder, then move them into place atomically."""
        encoded_name = F.translate(
            F.base64(F.concat(F.lit("/"), "file_name")), "+/=\r\n", "-_"
        )
        partitioned_df = archive_df.repartitionByRange(
            "file_name", "record_id"
        ).withColumn("name", encoded_name)
        lines_df = partitioned_df.sortWithinPartitions("name", "record_id").select(
            "name", "csv_text"
        )
        scratch = scratch_folder(self.spark)
        staging_name = unique_name("delivery")
        writer = lines_df.write.partitionBy("name")
        writer.text(scratch.claim(staging_name), compression="none", lineSep="\n")
        Folder(self.spark, self.path).create()
        scratch.move(staging_name, f"{self.path}/{staging_name}")

    def unread_files(self) -> list[tuple[str, bool]]:
        """Return an empty list, since Spark only skips its own marker files here."""
        return []

    def place(self, path: Column) -> tuple[Column, Column]:
        """Extract the export name from the partition folder and the part number from the file name."""
        encoded_name = F.translate(
            F.regexp_extract(path, "/name=([^/]+)/", 1), "-_", "+/"
        )
        export_name = F.substr(F.unbase64(encoded_name).cast("string"), F.lit(2))
        return export_name, F.regexp_extract(path, r"/part-(\d+)[^/]*\z", 1).cast(
            "bigint"
        )


def split_export_archive(archive_df: DataFrame) -> list[DataFrame]:
    """Split the archive into two chunks by file name hash, keeping each export intact."""
    in_first_chunk = F.pmod(F.hash("file_name"), F.lit(2)) == 0
    return [archive_df.filter(in_first_chunk), archive_df.filter(~in_first_chunk)]


def split_feed(feed_df: DataFrame) -> list[DataFrame]:
    """Split the feed into two chunks at the midpoint of its ``batch_id`` range, earlier first."""
    min_batch_id, max_batch_id = feed_df.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    in_first_chunk = (
        F.col("batch_id") <= ((min_batch_id or 0) + (max_batch_id or 0)) // 2
    )
    return [feed_df.filter(in_first_chunk), feed_df.filter(~in_first_chunk)]
