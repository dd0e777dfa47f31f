"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by path or URI, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._root, f".{uuid4().hex}.partial")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        final_path = self._to_path(self._root, name)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class TemporaryFolder(Folder):
    """A uniquely named temporary subdirectory, deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
