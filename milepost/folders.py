"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves consistently on every node."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder. Fails if it already exists, so it can also serve as a lock."""
        self._files.create((self / name)._handle, False).close()


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._handle)
        self._files.deleteOnExit(self._handle)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)
