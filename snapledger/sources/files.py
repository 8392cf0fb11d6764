"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
"""Schema of Spark's binaryFile source. Files are opened only if ``content`` is used."""


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def is_visible(name: str) -> bool:
    """Apply Spark's hidden-file rule: a leading dot hides a name, as does an underscore except on partitions."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, including its scheme, independent of the working directory."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def entries(self) -> dict[str, bool]:
        """Map each entry name, sorted, to whether it is a folder. Empty if this folder is missing."""
        if not self.exists():
            return {}
        statuses = self._system.listStatus(self._at(""))
        return dict(
            sorted(
                (status.getPath().getName(), status.isDirectory())
                for status in statuses
            )
        )

    def names(self) -> list[str]:
        """Return the sorted names of the visible entries."""
        return list(filter(is_visible, self.entries()))

    def holds_file(self, pattern: str) -> bool:
        """Check recursively for a visible file matching the glob pattern, stopping at the first match."""
        files = self._system.listFiles(self._at(""), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if is_visible(name) and fnmatchcase(name, pattern):
                return True
        return False

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def move(self, name: str, target: str) -> None:
        """Move an entry to ``target``, a full path that must not already exist."""
        destination = self._path_class(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._at(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_name = unique_name("_draft")
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new folder with a random name, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{unique_name('scratch')}")

    def __enter__(self):
        self.make()
        return self

    def __exit__(self, *error: object) -> None:
        self._system.delete(self._at(""), True)
