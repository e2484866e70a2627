"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the cluster's shared storage: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._file_system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path, or 0 if it doesn't exist."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Never overwrites an existing file."""
        temp_path = self._path.getParent().suffix(f"/.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by someone else")


class TempFolder(Location):
    """A new temporary directory under `parent`, deleted on application exit. Nothing outside it is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def new_child(self) -> tuple[str, Callable[[], object]]:
        """Return a unique path in this directory and a callback that deletes it recursively."""
        child_path = self._path.suffix(f"/{uuid.uuid4().hex}")
        return child_path.toString(), lambda: self._file_system.delete(child_path, True)
