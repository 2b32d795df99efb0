"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file with this name."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if the folder doesn't exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if the file already exists."""
        temp_path = self._child(f"draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder, created on construction and deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/tallyhouse-{label}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
