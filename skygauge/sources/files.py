"""Path utilities for any Hadoop-compatible file system that Spark reads and writes."""

from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal Hadoop FileSystem wrapper that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self}/{name}")

    def fresh(self, prefix: str = "") -> "OwnPath":
        """Return a new, unique path in this directory."""
        return OwnPath(self._spark, f"{self}/{prefix}{uuid4().hex}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local disk or mount, not HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def suffixes(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, sorted and with the prefix removed."""
        if not self.exists():
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        entries = self._files.listStatus(self._path, glob_filter)
        return sorted(
            entry.getPath().getName().removeprefix(prefix) for entry in entries
        )

    def move_to(self, target: "SharedPath") -> Self:
        """Move to ``target`` with a single rename. Raise rather than overwrite if it exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")
        return type(self)(self._spark, str(target))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> "OwnPath":
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self._spark, self._path.getParent().toString()).fresh(
            "_"
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return temp_path.move_to(self)


class OwnPath(SharedPath):
    """A file or directory created by this run. Only these paths can be deleted."""

    def remove(self) -> None:
        self._files.delete(self._path, True)
