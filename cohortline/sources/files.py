"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._system = self._path.getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and authority."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the recursive size in bytes, or 0 if the path does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """List the direct children of a small folder. The list is empty if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else ()
        return [status.getPath().getName() for status in statuses]

    def create(self, text: str, suffix: str = "") -> None:
        """Create or overwrite a small file, optionally appending ``suffix`` to its name."""
        stream = self._system.create(self._path.suffix(suffix), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file atomically, so readers see either the old or the new contents."""
        self.create(text, ".draft")
        temp_path = self._path.suffix(".draft")
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(temp_path, self._path, options)


class ManagedFolder(HadoopPath):
    """A folder created by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._system.mkdirs(self._path)
        self.location = location

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder recursively when the application exits."""
        self._system.deleteOnExit(self._path)
