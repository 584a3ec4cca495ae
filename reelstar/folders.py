"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMIT_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


@contextmanager
def isolated_commit(spark: SparkSession) -> Iterator[None]:
    """Prevent an append in this context from committing orphaned files left by a killed application.

    Hadoop's committer publishes all completed task output under ``_temporary/<attempt>``, and every Spark
    application uses attempt 0. Without a unique attempt id, a restart would also commit the stale rows.
    """
    spark.conf.set(_COMMIT_ATTEMPT_KEY, str(1 + secrets.randbelow(2**31 - 1)))
    try:
        yield
    finally:
        spark.conf.unset(_COMMIT_ATTEMPT_KEY)


class StoragePath:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.getFileStatus(self._path).isFile()

    def folder_names(self) -> list[str]:
        """Return the sorted names of immediate subdirectories, or an empty list if this path does not exist."""
        if not self.exists():
            return []
        children = self._storage.listStatus(self._path)
        return sorted(
            child.getPath().getName() for child in children if child.isDirectory()
        )

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._storage.create(self._path, False).close()
