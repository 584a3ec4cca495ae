"""Repair primary and foreign key violations, since the warehouse does not enforce these constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from reelstar.functions.fields import date_parts
from reelstar.operators.keys import anti_join
from reelstar.operators.pruning import prune_to_matching
from reelstar.scratch import stage
from reelstar.sources.warehouse import Rewritable, Warehouse
from reelstar.tables import DATES, FACTS, Table


def dropped_rows_table(table: Table) -> Table:
    """Define the quarantine table for ``table``, holding each distinct dropped row and its number of ``copies``."""
    return Table(
        f"{table.name}_dropped", f"{table.ddl}, copies bigint", key=tuple(table.columns)
    )


def deduplicate_table(table: Table, warehouse: Rewritable) -> DataFrame:
    """Keep the row with the fewest nulls per key, breaking ties by greatest value, and quarantine the rest.

    Dropped rows are saved before the table is modified. Partitions without duplicate keys are not
    rewritten. Returns the duplicate keys with the number of rows ``removed`` for each.
    """
    key_cols = list(table.key)
    existing = warehouse.read(table)
    values = struct(*table.values)
    non_null_count = expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in table.values)
    )
    candidates = existing.groupBy(*key_cols).agg(
        F.max(struct(non_null_count, values.alias("row")))["row"].alias("survivor"),
        (count("*") - 1).alias("removed"),
    )
    duplicate_keys = stage(candidates.where("removed > 0"), "repeated_keys")
    if not duplicate_keys.isEmpty():
        if table.partition:
            existing = prune_to_matching(existing, duplicate_keys, table.partition)
        row_counts = (
            existing.join(duplicate_keys, key_cols)
            .groupBy(*table.columns, "survivor")
            .count()
        )
        dropped_count = col("count") - (values == col("survivor")).cast("bigint")
        _quarantine_dropped_rows(
            table,
            row_counts.withColumn("copies", dropped_count).where("copies > 0"),
            warehouse,
        )
        survivors = duplicate_keys.select(*key_cols, "survivor.*")
        warehouse.replace(
            table,
            existing.join(duplicate_keys, key_cols, "left_anti").unionByName(survivors),
        )
    return duplicate_keys.select(*key_cols, "removed")


def _quarantine_dropped_rows(
    table: Table, dropped_rows: DataFrame, warehouse: Rewritable
) -> None:
    quarantine = dropped_rows_table(table)
    warehouse.create(quarantine)
    warehouse.append(
        quarantine,
        quarantine.conform(dropped_rows).subtract(warehouse.read(quarantine)),
    )


def add_missing_members(
    dimension: Table, warehouse: Warehouse, source_rows: DataFrame
) -> DataFrame:
    """Append a row for each fact foreign key missing from ``dimension``, and return the keys still unresolved.

    Date attributes are derived from the key. Movies and directors come from ``source_rows``, which has one row per
    key. Unmatched keys are skipped: loads are insert-only, so a placeholder would permanently block the real row.
    """
    fact_keys = warehouse.read(FACTS).select(*dimension.key).distinct()
    missing = anti_join(fact_keys, warehouse.read(dimension), dimension.key)
    rows = (
        missing.withColumns(date_parts())
        if dimension is DATES
        else missing.join(source_rows, list(dimension.key))
    )
    warehouse.append(dimension, rows)
    return anti_join(fact_keys, warehouse.read(dimension), dimension.key)
