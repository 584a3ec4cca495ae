"""Merge-on-read table for streaming upserts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelstar.operators.keys import last_per_key
from reelstar.sources.warehouse import Rewritable
from reelstar.tables import Table


class UpsertTable:
    """A table that returns the row from the latest micro-batch for each key.

    To avoid rewriting the whole Parquet table on every batch, each batch appends only its changed
    rows to ``<name>_updates``, and :meth:`read` deduplicates them by key. Compaction drops superseded
    rows every ``compact_every`` batches. Replaying a batch does not change read results.
    """

    def __init__(self, warehouse: Rewritable, table: Table, compact_every: int = 100):
        self._warehouse = warehouse
        self._columns = table.columns
        self._stored = replace(
            table, name=f"{table.name}_updates", ddl=f"{table.ddl}, batch_id bigint"
        )
        self._compact_every = compact_every
        warehouse.create(self._stored)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._warehouse.append(
            self._stored, updates_df.withColumn("batch_id", lit(batch_id))
        )
        if (batch_id + 1) % self._compact_every == 0:
            self._warehouse.replace(self._stored, self._newest())

    def read(self) -> DataFrame:
        return self._newest().select(*self._columns)

    def _newest(self) -> DataFrame:
        return last_per_key(
            self._warehouse.read(self._stored), self._stored.key, ["batch_id"]
        )
