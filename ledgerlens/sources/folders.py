"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def pending_twin(self) -> Folder:
        """Return a unique hidden sibling path for staging data before it is published here."""
        parent = self._system.makeQualified(self._location).getParent().toString()
        return Folder(self.spark, f"{parent.rstrip('/')}/_pending-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._location).depth()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in this directory; fail if it already exists."""
        stream = self._system.create((self / name)._location, False)
        stream.write(bytearray(text.encode()))
        stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_as(self, target: Folder) -> None:
        """Rename this fully written directory to `target`, which must not exist yet."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(f"could not publish {self.path} as {target.path}")
