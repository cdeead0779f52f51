"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop path with the file system operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, as Spark's file sources report it."""
        return self._file_system.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the absolute path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since thousands of separate Py4J calls would take seconds.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._location)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{joined_paths[1:-1]}".split(f",{self.qualified()}/")[1:]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename this folder. Raise if the target exists, since Hadoop would nest it inside."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_name(self, prefix: str) -> Folder:
        """Generate a unique path inside this folder."""
        return self / f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"

    @contextmanager
    def staging(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary staging path, and delete anything left in it on exit."""
        staging_dir = (self / "_staging").new_name(prefix)
        try:
            yield staging_dir
        finally:
            staging_dir._file_system.delete(staging_dir._location, True)
