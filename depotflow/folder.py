"""Directory listings and small marker files on any Hadoop file system configured in Spark."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters such as ``[``, ``{`` and ``*`` so that Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class AppendOnlyFolder:
    """A directory that may not exist yet. Files are never overwritten or deleted through this class."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        return sorted(entry.getPath().getName() for entry in self._entries())

    def last_name(self, glob: str) -> str | None:
        """Return the last matching name in sort order, without fetching the other matches from the JVM."""
        matches = self._file_system.globStatus(
            self._to_path(literal_path(self.uri), glob)
        )
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        return self.read_file(name).decode()

    def read_file(self, name: str) -> bytes:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.has(name) and self._file_system.rename(
            temp_path, self._child(name)
        )

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def _entries(self):
        return self._file_system.listStatus(self._path) if self.exists() else ()
