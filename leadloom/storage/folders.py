"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Maps each shared root to this process's scratch folder under it.
_scratch_roots: dict[str, str] = {}


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, which resolves to the same folder in any session and on any machine."""
        return self._file_system.makeQualified(self._location()).toString()

    @property
    def uri(self) -> str:
        """The percent-encoded `qualified_path`, for libraries other than Hadoop."""
        return self._file_system.makeQualified(self._location()).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden files and Spark's marker files."""
        if not self._file_system.exists(self._location()):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location())
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._file_system.exists((self / name)._location())

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._location())
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_path = (self / f"_draft-{uuid4().hex}")._location()
        final_path = (self / name)._location()
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._file_system.rename(temp_path, final_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location().getFileSystem(self.spark._jsc.hadoopConfiguration())


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique folder that all executors can access for the lifetime of the application.

    Scratch folders share a randomly named parent created by this process. Only that parent is deleted on exit.
    """
    root = _shared_root(spark)
    if root not in _scratch_roots:
        process_root = Folder(spark, root) / f"leadloom-{uuid4().hex}"
        process_root._file_system.mkdirs(process_root._location())
        process_root._file_system.deleteOnExit(process_root._location())
        _scratch_roots[root] = process_root.path
    return Folder(spark, _scratch_roots[root]) / f"{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a unique scratch folder and delete it when the `with` block exits."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._location(), True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
    return sc.getCheckpointDir()
