"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths refer to the same existing file or folder."""
    return not set(glob_paths(spark, path)).isdisjoint(glob_paths(spark, other_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_file_metadata(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of data files in each glob match."""
    file_metadata = []
    for path in glob_paths(spark, pattern):
        fs, hadoop_path = _resolve(spark, path)
        statuses = fs.listFiles(hadoop_path, True)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                file_metadata.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sorted(file_metadata)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class FolderManager:
    """Creates and tracks folders, and only deletes folders that it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> None:
        """Create a folder, raising ``FileExistsError`` if the path already exists."""
        fs, hadoop_path = _resolve(self._spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        self._created.add(path)

    @property
    def paths(self) -> set[str]:
        """The folders created by this manager and not yet deleted."""
        return set(self._created)

    def remove(self, path: str) -> None:
        """Delete a folder if it was created by this manager."""
        if path in self._created:
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.discard(path)

    def keep_only(self, paths: set[str]) -> None:
        """Delete all folders created by this manager, except ``paths``."""
        for path in self.paths - paths:
            self.remove(path)
