"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_file = StoragePath(self._spark, f"{self.path}.draft")
        temp_file.rewrite_text(text)
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"Could not create {self.path}")

    def rewrite_text(self, text: str) -> None:
        """Create or overwrite a small file in place."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the file or directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._path)
