"""Folder operations and shared scratch space on Spark's configured file system.

Only paths created by the current run are ever deleted.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_checkpoint_lock = threading.Lock()

_SCRATCH_FOLDER_NAME = f"scratch-{uuid.uuid4().hex}"
_made_in_this_run: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder: on a cluster, the other machines
    could not read it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            f"{Folder(spark, configured_dir).path}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Get or create this run's scratch folder under the checkpoint root. It is deleted on exit."""
    root = Folder(spark, checkpoint_root(spark))
    scratch = root.child(_SCRATCH_FOLDER_NAME)
    with _checkpoint_lock:
        if not root.is_own(_SCRATCH_FOLDER_NAME):
            root.claim(_SCRATCH_FOLDER_NAME)
            scratch.create()
            scratch._files.deleteOnExit(scratch._root)
    return scratch


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Reserve and return a unique path under ``scratch_folder``."""
    return scratch_folder(spark).claim(unique_name(prefix))


def unique_name(prefix: str) -> str:
    """Return ``prefix`` followed by a random UUID."""
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """Hadoop FileSystem wrapper for one folder. It never reads or writes file contents."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root_path)
        self.path = self._root.toString()

    def child(self, name: str) -> Folder:
        """Return the subfolder at the relative path ``name``."""
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file, which must not exist yet."""
        self._files.create(self._at(name), False).close()

    def claim(self, name: str) -> str:
        """Register ``name`` as owned by this run and return its full path. It must not exist yet."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        _made_in_this_run.add(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def is_own(self, name: str) -> bool:
        """Return whether this run owns the first component of the relative path ``name``."""
        return f"{self.path}/{name.partition('/')[0]}" in _made_in_this_run

    def remove_own(self, name: str) -> bool:
        """Recursively delete ``name`` if this run owns it. Return whether it was owned."""
        if not self.is_own(name):
            return False
        self._files.delete(self._at(name), True)
        _made_in_this_run.discard(f"{self.path}/{name}")
        return True

    def uri_prefix(self) -> str:
        """Return the URI path prefix of the folder's entries. For a file, use its parent folder."""
        folder = (
            self._root.getParent() if self._files.isFile(self._root) else self._root
        )
        return folder.toUri().getRawPath().rstrip("/") + "/"

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return sorted entry names, fetched from the JVM in bulk, or [] if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        jvm = self._spark._jvm
        statuses = self._files.listStatus(self._root)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size in bytes, including hidden files."""
        pending = [("", self._root)]
        while pending:
            prefix, folder = pending.pop()
            for status in self._files.listStatus(folder):
                entry_path = status.getPath()
                if status.isDirectory():
                    pending.append((f"{prefix}{entry_path.getName()}/", entry_path))
                else:
                    yield prefix + entry_path.getName(), status.getLen()

    def move(self, name: str, target: str) -> None:
        """Rename the relative path ``name`` to the full path ``target``, which must not exist."""
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._at(name), destination):
            raise OSError(f"cannot move {self.path}/{name} to {target}")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
