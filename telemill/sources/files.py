"""Small-file access through the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on any file system that the cluster is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def arrow_uri(self) -> str:
        """Return the equivalent URI for PyArrow."""
        return quote(self.qualified(), ":/@").replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def names(self) -> list[str]:
        """Return the sorted entry names in the directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self) -> None:
        """Delete the file, or the directory recursively."""
        if not self._system.delete(self._path, True) and self.exists():
            raise OSError(f"{self} could not be deleted.")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was created by another writer.")
