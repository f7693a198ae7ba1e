"""Basic file operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper for listings and small text files. Never overwrites or deletes."""

    def __init__(self, spark: SparkSession, directory: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it: absolute, with a URI scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory. The path must exist."""
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def numbered_entries(self, directory: str) -> list[int]:
        """List a directory's numeric entry names in ascending order, ignoring other entries."""
        if not self.exists(directory):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]
        return sorted(int(name) for name in names if name.isascii() and name.isdigit())

    def create_text(self, path: str, text: str = "") -> None:
        """Create a text file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
