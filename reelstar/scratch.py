"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelstar.folders import StoragePath

_enclosing: ContextVar[StoragePath | None] = ContextVar(
    "enclosing_scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstar-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


class Scratch(StoragePath):
    """A uniquely named scratch directory under the shared root.

    When used as a context manager, the directory is deleted on exit. Otherwise it is kept so
    the caller can continue reading its results.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.name = f"{label}_{uuid.uuid4().hex}"
        super().__init__(
            spark, f"{_enclosing.get() or get_shared_root(spark)}/{self.name}"
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._storage.delete(self._path, True)

    @contextmanager
    def enclosing(self) -> Iterator[None]:
        """Nest scratch directories created in this context under this one, so they are deleted with it."""
        token = _enclosing.set(self)
        try:
            yield
        finally:
            _enclosing.reset(token)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as Parquet, giving downstream plans column pruning and accurate size statistics."""
        path = f"{self}/{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in a scratch directory that is kept after the call returns."""
    return Scratch(df.sparkSession, label).stage(df, "rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and preserving its partitioning."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
