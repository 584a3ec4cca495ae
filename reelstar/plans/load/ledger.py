"""Row-level lineage: record the source run of each appended row.

The ledger is a write-ahead log: an attempt records its new keys before appending them. If it is interrupted, even
mid-append, the next writer first deletes that attempt's keys that are missing from their target tables. The ledger
therefore holds exactly the appended keys, and can be used to compute audit counts and to withdraw a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelstar.functions.fields import run_date
from reelstar.operators.keys import anti_join, union_all
from reelstar.operators.pruning import TimeRange, prune_to_matching
from reelstar.plans.extract.star import select_table_rows, union_star_tables
from reelstar.plans.load.journal import STOPPED, Journal
from reelstar.scratch import Scratch
from reelstar.sources.warehouse import (
    Readable,
    Warehouse,
    append_missing,
    read_if_present,
)
from reelstar.tables import AUDIT, FACTS, LEDGER, OPENING_AUDIT, STAR, Table


def to_ledger_entries(inserts: DataFrame) -> DataFrame:
    """Convert star schema rows with ``run_ts`` and ``attempt`` columns to the ledger schema."""
    return LEDGER.conform(inserts.withColumn("id_tiempo", run_date())).fillna(0)


def write_ledger_keys(inserts: DataFrame, journal: Journal) -> None:
    """Record the keys that the journal's next attempt is about to append."""
    journal.warehouse.append(
        LEDGER,
        to_ledger_entries(inserts.withColumn("attempt", lit(journal.next_attempt))),
    )


def reconcile_ledger(journal: Journal) -> None:
    """Delete keys that the last attempt recorded but did not append. Earlier attempts are already reconciled.

    If the warehouse has no ledger, save its existing audit counts as the opening audit, then create the ledger.
    """
    warehouse = journal.warehouse
    is_last_attempt = col("attempt") == journal.last_start
    if warehouse.exists(AUDIT) and not warehouse.exists(LEDGER):
        append_missing(warehouse, OPENING_AUDIT, warehouse.read(AUDIT))
    warehouse.create(LEDGER)
    span = TimeRange.of_gathered(journal.in_state(STOPPED).where(is_last_attempt))
    if not span:
        return
    unconfirmed = warehouse.read(LEDGER).where(
        span.days().covers("id_tiempo") & is_last_attempt
    )
    orphaned = (
        anti_join(
            select_table_rows(table, unconfirmed),
            read_rows_in_span(table, span, warehouse),
            table.key,
        )
        for table in STAR
    )
    with Scratch(warehouse.spark, "ledger") as scratch:
        warehouse.delete(LEDGER, scratch.stage(union_all(orphaned), "lost"))


def read_ledger_keys(
    runs: DataFrame, span: TimeRange, warehouse: Warehouse
) -> DataFrame:
    """Read the ledger rows for ``runs``, scanning only the days in ``span``."""
    return prune_to_matching(
        read_if_present(warehouse, LEDGER).where(span.days().covers("id_tiempo")),
        runs,
        "run_ts",
        span,
    )


def read_ledger_keys_since(attempt: int, warehouse: Warehouse) -> DataFrame:
    """Read the ledger rows for ``attempt`` and all later attempts."""
    return read_if_present(warehouse, LEDGER).where(col("attempt") >= attempt)


def read_rows_in_span(table: Table, span: TimeRange, warehouse: Readable) -> DataFrame:
    """Read the stored rows that runs in ``span`` could match: a full dimension, or the facts for those days."""
    stored = warehouse.read(table)
    return stored.where(span.days().covers("id_tiempo")) if table is FACTS else stored


def with_stored_values(
    keys: DataFrame, warehouse: Readable, *extra_columns: str
) -> DataFrame:
    """Left join each ``table_name`` and key to its stored values, keeping ``extra_columns``. Unmatched keys get nulls."""
    span = TimeRange.of(select_table_rows(FACTS, keys), "id_tiempo")

    def join_stored_rows(table: Table) -> DataFrame:
        table_keys = select_table_rows(table, keys).select(*table.key, *extra_columns)
        return table_keys.join(
            read_rows_in_span(table, span, warehouse), list(table.key), "left"
        )

    return union_star_tables(
        {table: join_stored_rows(table) for table in STAR}, *extra_columns
    )
