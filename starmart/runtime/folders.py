"""File system helpers for any storage Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, for marker and manifest files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._location.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others."""
        matches = self._files.globStatus(self._hadoop_path(self._location, pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file using `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self._location, f".pending-{uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.address}/{name} was created by another writer"
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        src, dst = (
            self._hadoop_path(self._location, entry) for entry in (name, new_name)
        )
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise OSError(f"Could not rename {name} to {new_name} in {self.address}")

    def create_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._hadoop_path(self._location, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the `with` block exits."""
        temp_dir = self.create_temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._hadoop_path(temp_dir), True)
