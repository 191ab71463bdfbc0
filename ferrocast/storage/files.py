"""File utilities for any file system that Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.resolve()
        return fs.getFileStatus(path).isDirectory()

    def has_data(self) -> bool:
        """Check recursively for a non-empty, non-hidden file, stopping at the first match."""
        fs, path = self.resolve()
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if (
                SharedPath(self.spark, status.getPath().toString()).has_data()
                if status.isDirectory()
                else status.getLen()
            ):
                return True
        return False

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        fs, path = self.resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.location)

    def move_to(self, target: SharedPath) -> None:
        """Move the file or directory to ``target``, which must not already exist."""
        fs, path = self.resolve()
        if target.exists() or not fs.rename(path, target.resolve()[1]):
            raise OSError(f"Cannot move {self} to {target}")
