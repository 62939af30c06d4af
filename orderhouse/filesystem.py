"""Basic file operations for any Hadoop-compatible file system available to the cluster."""

import uuid
from typing import Self

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None``."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file atomically. Never overwrites an existing file."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(target.uri)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)


class TemporaryFolder(Location):
    """A randomly named temporary directory. The library never deletes any other directory.

    It is deleted on leaving a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/orderhouse-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
