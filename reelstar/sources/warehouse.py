"""Warehouse interfaces used by jobs, and an implementation backed by the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstar.folders import StoragePath, isolated_commit
from reelstar.operators.keys import anti_join
from reelstar.operators.pruning import time_literal
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.sources.revisions import (
    resolve_latest_partitions,
    list_partition_folders,
    parse_partition_value,
)
from reelstar.tables import STAR, Table

ROOT_PROPERTY = "reelstar.root"


class Readable(Protocol):
    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in schema order."""


class Warehouse(Readable, Protocol):
    """Single-writer tables with no enforced key constraints or cross-table transactions."""

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, without side effects."""

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, preserving any existing rows."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, resolving the table's columns by name."""

    def delete(
        self, table: Table, df: DataFrame, replacements: DataFrame | None = None
    ) -> None:
        """Delete rows matching the keys in ``df`` and insert ``replacements`` in one atomic operation."""


class Rewritable(Warehouse, Protocol):
    def replace(
        self, table: Table, df: DataFrame, cleared: Collection[str] = ()
    ) -> list[str]:
        """Replace the table, or the partitions in ``df`` and ``cleared``, and return the replaced partition values."""


def get_partition_values(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct values of the table's partition column in ``df``."""
    return [str(value) for (value,) in df.select(table.partition).distinct().collect()]


def append_missing(
    warehouse: Warehouse, table: Table, df: DataFrame, scope: Column | None = None
) -> None:
    """Idempotently append the rows whose key is not already in the table.

    ``scope`` is a predicate that every row of ``df`` must satisfy; existing rows outside it are not read.
    """
    warehouse.create(table)
    existing_df = warehouse.read(table)
    warehouse.append(
        table,
        anti_join(
            df, existing_df if scope is None else existing_df.where(scope), table.key
        ),
    )


def read_if_present(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table if it exists; otherwise return an empty DataFrame without creating it."""
    return (
        warehouse.read(table)
        if warehouse.exists(table)
        else table.empty(warehouse.spark)
    )


def sync_rows(
    warehouse: Warehouse, table: Table, existing_df: DataFrame, source_df: DataFrame
) -> None:
    """Sync ``existing_df``, a subset of the table, to match ``source_df`` in a single write.

    The write is an append unless rows need to be deleted.
    """
    existing_df = table.conform(existing_df)
    source_df = table.conform(source_df)
    stale_df = existing_df.subtract(source_df)
    new_df = source_df.subtract(existing_df)
    warehouse.create(table)
    if stale_df.isEmpty():
        warehouse.append(table, new_df)
    else:
        warehouse.delete(table, stale_df, new_df)


class CatalogWarehouse:
    """External Parquet tables under ``root``, registered in the session catalog as ``schema.table``.

    Data files are immutable. A rewrite goes to the next numbered directory under ``<table>.revisions``
    and is marked complete before the table or partition location is updated. An interruption at any
    point therefore leaves all rows readable, and a new session can recover the current state from
    storage alone, as can a :class:`TableFolder` on the same root.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.schema = schema
        self._files = TableFolder(spark, str(self.root))
        self._in_step: set[Table] = set()

    def name(self, table: Table) -> str:
        return f"{_identifier(self.schema)}.{_identifier(table.name)}"

    def exists(self, table: Table) -> bool:
        return (
            StoragePath(self.spark, self._files.path(table)).exists()
            or self._files.revisions(table).root.exists()
        )

    def create(self, table: Table) -> None:
        """Register the table if it is not in the catalog, and sync its catalog metadata with storage."""
        if table in self._in_step:
            return
        base_path = StoragePath(self.spark, self._files.path(table))
        if self.spark.catalog.tableExists(self.name(table)):
            self._check_is_ours(table)
        else:
            self._declare(table, base_path)
        if table.partition and list_partition_folders(base_path):
            self.spark.catalog.recoverPartitions(self.name(table))
        self._point_at(table, self._files.revisions(table).complete())
        self._in_step.add(table)

    def forget(self, table: Table) -> None:
        """Drop the table from the catalog. It is external, so its files are preserved."""
        self.create(table)
        self._in_step.remove(table)
        self.spark.sql(f"DROP TABLE {self.name(table)}")

    def read(self, table: Table) -> DataFrame:
        self.create(table)
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table)).select(*table.columns)

    def append(self, table: Table, df: DataFrame) -> None:
        insert_columns = sorted(
            table.columns, key=lambda column: column == table.partition
        )
        with self._changing(table), isolated_commit(df.sparkSession):
            # A micro-batch has its own session, which may have cached a stale table location.
            df.sparkSession.catalog.refreshTable(self.name(table))
            table.arrange(df).select(*insert_columns).write.insertInto(self.name(table))

    def delete(
        self, table: Table, df: DataFrame, replacements: DataFrame | None = None
    ) -> None:
        _delete_by_rewriting(self, table, df, replacements)

    def replace(
        self, table: Table, df: DataFrame, cleared: Collection[str] = ()
    ) -> list[str]:
        def write_revision(path: str) -> None:
            table.arrange(df).write.parquet(path, partitionBy=table.partition)
            for value in cleared:
                StoragePath(
                    self.spark, f"{path}/{table.partition}={value}"
                ).make_folder()

        with self._changing(table):
            return self._point_at(
                table, [self._files.revisions(table).add(write_revision)]
            )

    @contextmanager
    def _changing(self, table: Table) -> Iterator[None]:
        """Force a resync on next access if the write fails, since the catalog metadata may then be stale."""
        self.create(table)
        self._in_step.remove(table)
        yield
        self._in_step.add(table)

    def _declare(self, table: Table, base_path: StoragePath) -> None:
        base_path.make_folder()
        partition_clause = (
            f"PARTITIONED BY ({table.partition})" if table.partition else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_identifier(self.schema)} LOCATION {_text(self.root)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({table.ddl}) USING parquet {partition_clause} LOCATION {_text(base_path)} "
            f"TBLPROPERTIES ({_text(ROOT_PROPERTY)} = {_text(self.root)})"
        )

    def _check_is_ours(self, table: Table) -> None:
        root = (
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name(table)} ({_text(ROOT_PROPERTY)})"
            )
            .first()
            .value
        )
        if root != str(self.root):
            raise ValueError(
                f"The catalog's table {self.name(table)} does not belong to the warehouse in {self.root}."
            )

    def _point_at(self, table: Table, revisions: list[StoragePath]) -> list[str]:
        """Set the location of the table, or of each partition, to the latest of ``revisions`` that contains it."""
        if not revisions:
            return []
        alter_sql = f"ALTER TABLE {self.name(table)}"
        if not table.partition:
            self.spark.sql(f"{alter_sql} SET LOCATION {_text(revisions[-1])}")
            return []
        locations = {
            parse_partition_value(name): f"{layer}/{name}"
            for name, layer in resolve_latest_partitions(revisions).items()
        }
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        registered_partitions = {
            parse_partition_value(row.partition) for row in partition_rows
        }
        add_clauses = []
        for value, location in locations.items():
            partition_spec = f"PARTITION ({table.partition} = {_text(value)})"
            if value in registered_partitions:
                self.spark.sql(
                    f"{alter_sql} {partition_spec} SET LOCATION {_text(location)}"
                )
            else:
                add_clauses.append(f"{partition_spec} LOCATION {_text(location)}")
        if add_clauses:
            self.spark.sql(f"{alter_sql} ADD {' '.join(add_clauses)}")
        return list(locations)


class WarehouseCopy:
    """A copy-on-write clone of a warehouse, for testing a job without modifying the original.

    Cloning copies no data. The clone shares the rows of the original's four star schema tables until
    they are replaced, and all writes go to ``changes``.
    """

    def __init__(self, original: Readable, changes: Rewritable):
        self.spark = changes.spark
        self.original = original
        self.changes = changes
        self._replaced: dict[Table, set[str]] = {}

    def exists(self, table: Table) -> bool:
        return table in STAR or self.changes.exists(table)

    def create(self, table: Table) -> None:
        self.changes.create(table)

    def read(self, table: Table) -> DataFrame:
        changes_df = self.changes.read(table)
        if table not in STAR or (table in self._replaced and not table.partition):
            return changes_df
        original_df = self.original.read(table)
        if self._replaced.get(table):
            date_literals = ", ".join(
                f"DATE {_text(day)}" for day in sorted(self._replaced[table])
            )
            original_df = original_df.where(
                f"{table.partition} NOT IN ({date_literals})"
            )
        return original_df.unionByName(changes_df)

    def append(self, table: Table, df: DataFrame) -> None:
        self.changes.append(table, df)

    def delete(
        self, table: Table, df: DataFrame, replacements: DataFrame | None = None
    ) -> None:
        _delete_by_rewriting(self, table, df, replacements)

    def replace(
        self, table: Table, df: DataFrame, cleared: Collection[str] = ()
    ) -> list[str]:
        partitions = self.changes.replace(table, df, cleared)
        self._replaced.setdefault(table, set()).update(partitions)
        return partitions


def create_scratch_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """Create an empty warehouse in the shared scratch directory, with a unique schema name."""
    scratch = Scratch(spark, "reelstar_trial")
    return CatalogWarehouse(spark, str(scratch), scratch.name)


def create_warehouse_copy(original: Readable) -> WarehouseCopy:
    """Create a copy-on-write clone of ``original`` that writes to the shared scratch directory."""
    return WarehouseCopy(original, create_scratch_warehouse(original.spark))


def _delete_by_rewriting(
    warehouse: Rewritable,
    table: Table,
    delete_df: DataFrame,
    replacements: DataFrame | None,
) -> None:
    """Apply deletes and inserts by rewriting the affected date partitions, or the whole table if unpartitioned."""
    insert_df = (
        table.empty(warehouse.spark)
        if replacements is None
        else table.conform(replacements)
    )
    existing_df, partitions = warehouse.read(table), []
    if table.partition:
        partitions = get_partition_values(
            table,
            delete_df.select(table.partition).union(insert_df.select(table.partition)),
        )
        existing_df = existing_df.where(
            col(table.partition).isin(
                [time_literal(date.fromisoformat(day)) for day in partitions]
            )
        )
    if partitions or not (delete_df.isEmpty() and insert_df.isEmpty()):
        warehouse.replace(
            table,
            anti_join(existing_df, delete_df, table.key).unionByName(insert_df),
            partitions,
        )


def _identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
