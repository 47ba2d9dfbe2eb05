"""Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed by a ``_SUCCESS`` marker. A table
consists of its latest committed replace plus the committed appends after it. Files are immutable,
so a job can read the table it is replacing, and a failed job leaves the previous version
readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import conform_to_schema
from tillhouse.sources.folders import Folder

_FOLDER_NAME_PATTERN = re.compile(r"(\d{9})-(replace|append)(?:-([\w.-]+))?")


class TableWrite(NamedTuple):
    """Metadata for a single table write. ``kind`` is ``replace`` or ``append``."""

    folder: str
    number: int
    kind: str
    tag: str | None


class Table:
    """A versioned table with a declared schema. Writes resolve columns by name.

    A write can carry a ``tag`` identifying its load or batch, which lets a restarted job detect
    the writes it has already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        optional: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._optional = optional
        self._folder = Folder(spark, path)
        self._finished: set[TableWrite] = set()
        self.path = self._folder.path
        self.name = self.path.rpartition("/")[2]

    def read(self) -> DataFrame:
        """Return a snapshot unaffected by later writes, empty if nothing has been committed."""
        return self._read_paths(self.current_paths())

    def read_writes(self, writes: Sequence[TableWrite]) -> DataFrame:
        """Read the rows of the given writes, which may be uncommitted."""
        return self._read_paths([f"{self.path}/{write.folder}" for write in writes])

    def stored_schema(self) -> StructType:
        """Return the schema inferred from the stored Parquet files."""
        return self.spark.read.parquet(*self.current_paths()).schema

    def writes(self) -> list[TableWrite]:
        """Return the committed writes in the current snapshot, oldest first."""
        committed = []
        for write in reversed(self._started()):
            if write in self._finished or self._folder.has(f"{write.folder}/_SUCCESS"):
                self._finished.add(write)
                committed.append(write)
                if write.kind == "replace":
                    break
        return committed[::-1]

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if the table doesn't exist."""
        return max((write.number for write in self.writes()), default=0)

    def tags(self) -> list[str | None]:
        """Return the tags of the writes in the current snapshot."""
        return [write.tag for write in self.writes()]

    def draft(
        self, df: DataFrame, tag: str | None = None, kind: str = "replace"
    ) -> TableWrite:
        """Write ``df`` without committing it, so it can be validated before ``commit``."""
        return self._draft(
            conform_to_schema(df, self.schema, self._optional).write, kind, tag
        )

    def commit(self, draft: TableWrite) -> None:
        """Commit a draft by creating its ``_SUCCESS`` marker."""
        self._folder.touch(f"{draft.folder}/_SUCCESS")

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Atomically replace the table contents with ``df``."""
        self.commit(self.draft(df, tag))

    def revise(self, df: DataFrame) -> None:
        """Replace the table contents with corrected rows, preserving the original load's tag."""
        self.replace(df, *self.tags()[:1])

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, unless the current snapshot already has a write with this tag."""
        if tag is None or tag not in self.tags():
            self.commit(self.draft(df, tag, "append"))

    def recreate(self) -> None:
        """Replace the table with an empty one that has the declared schema."""
        self.replace(self._read_paths([]))

    def current_paths(self) -> list[str]:
        """Return the Parquet folders in the current snapshot."""
        return [f"{self.path}/{write.folder}" for write in self.writes()]

    def obsolete_paths(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes. Do not call during a write."""
        current = set(self.writes())
        return [
            f"{self.path}/{write.folder}"
            for write in self._started()
            if write not in current
        ]

    def purge(self) -> list[str]:
        """Delete obsolete folders written by this run and return those left by earlier runs.

        This invalidates DataFrames that were read before the latest replace.
        """
        return [
            path
            for path in self.obsolete_paths()
            if not self._folder.remove_own(path.removeprefix(f"{self.path}/"))
        ]

    def _draft(self, writer: DataFrameWriter, kind: str, tag: str | None) -> TableWrite:
        version = max((write.number for write in self._started()), default=0) + 1
        folder = f"{version:09d}-{kind}" + (f"-{tag}" if tag else "")
        if not _FOLDER_NAME_PATTERN.fullmatch(folder):
            raise ValueError(
                f"a tag may hold letters, digits, '_', '.' and '-', not {tag!r}"
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(self._folder.claim(folder))
        return TableWrite(folder, version, kind, tag)

    def _started(self) -> list[TableWrite]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            TableWrite(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(
                self.spark.range(0).select(), self.schema, self.schema.names
            ).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class BucketedTable(Table):
    """A table hash-partitioned into buckets on its first column, an integer key.

    An upsert rewrites only the affected buckets. The latest version of each bucket is a single
    Parquet folder, so no merge is needed on read. Blocks of adjacent keys share a bucket. The
    bucket count is fixed on first use to that session's number of shuffle partitions.
    """

    _NEIGHBOUR_BITS = 12
    _COUNT_MARKER = "_buckets-"

    def around(self, df: DataFrame) -> DataFrame:
        """Read all stored rows in the buckets that the keys in ``df`` map to."""
        buckets = {
            f"bucket={n}" for (n,) in df.select(self._bucket()).distinct().collect()
        }
        return self._read_paths(
            [p for p in self.current_paths() if p.split("/")[-1] in buckets]
        )

    def overwrite(self, df: DataFrame, tag: str) -> None:
        """Overwrite the affected buckets with ``df``, unless ``tag`` is already committed."""
        if tag not in self.tags():
            bucketed_df = conform_to_schema(df, self.schema).withColumn(
                "bucket", self._bucket()
            )
            writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket")
            self.commit(self._draft(writer, "append", tag))

    def current_paths(self) -> list[str]:
        """Return the latest folder for each bucket."""
        return list(
            {path.split("/")[-1]: path for path in self._bucket_paths()}.values()
        )

    def obsolete_paths(self) -> list[str]:
        """Return superseded buckets and writes with no current bucket, except the last commit."""
        current = set(self.current_paths())
        in_use = {path.split("/")[-2] for path in current} | {
            w.folder for w in self.writes()[-1:]
        }
        unused = [
            f"{self.path}/{w.folder}" for w in self._started() if w.folder not in in_use
        ]
        superseded = (path for path in self._bucket_paths() if path not in current)
        return unused + [path for path in superseded if path.split("/")[-2] in in_use]

    def _bucket_paths(self) -> list[str]:
        folders = (self._folder.child(write.folder) for write in self.writes())
        return [
            f"{f.path}/{name}"
            for f in folders
            for name in f.names()
            if "bucket=" in name
        ]

    def _bucket(self) -> Column:
        markers = [
            name for name in self._folder.names() if name.startswith(self._COUNT_MARKER)
        ]
        if not markers:
            markers = [
                self._COUNT_MARKER + self.spark.conf.get("spark.sql.shuffle.partitions")
            ]
            self._folder.touch(*markers)
        key_block = F.shiftright(
            F.col(self.schema.names[0]).cast("bigint"), self._NEIGHBOUR_BITS
        )
        return F.pmod(
            F.hash(key_block), F.lit(int(markers[0].removeprefix(self._COUNT_MARKER)))
        )
