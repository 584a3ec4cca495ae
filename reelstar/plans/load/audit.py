"""Audit the staged and inserted row counts for each loaded run and table.

Inserted counts are derived from the keys recorded in the ledger, so they reconcile with each table's growth
regardless of how often or where loads were interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, greatest, lit

from reelstar.operators.keys import union_all
from reelstar.operators.pruning import materialize_with_range
from reelstar.plans.extract.star import offers
from reelstar.sources.warehouse import Warehouse, sync_rows, read_if_present
from reelstar.tables import (
    AUDIT,
    DATES,
    DIRECTORS,
    FACTS,
    MOVIES,
    OPENING_AUDIT,
    STAR,
    Table,
)

# Deduplication columns within a run. A run has one document per movie and person, which determines all other columns.
_DISTINCT_COLUMNS = {
    MOVIES: ("id_pelicula", "titulo", "anio", "puntuacion"),
    DIRECTORS: ("id_director", "nombre"),
    DATES: (),
    FACTS: ("id_pelicula",),
}


def count_staged_rows(enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """Return partial ``rows_staged`` counts that sum to the distinct candidate rows per run and table, including zeros."""

    def count_for_table(table: Table) -> DataFrame:
        distinct_rows = (
            offers(table, enriched, runs)
            .select("run_ts", *_DISTINCT_COLUMNS[table])
            .distinct()
        )
        return distinct_rows.groupBy("run_ts").agg(
            lit(table.name).alias("table_name"), count("*").alias("rows_staged")
        )

    table_names = explode(lit([table.name for table in STAR])).alias("table_name")
    return union_all(
        [
            runs.select("run_ts", table_names, lit(0).alias("rows_staged")),
            *map(count_for_table, STAR),
        ]
    )


def write_audit(
    runs: DataFrame,
    staged_counts: DataFrame,
    ledger_keys: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the audit rows for ``runs`` with totals from ``staged_counts`` and ``ledger_keys``, and return them.

    A run missing from ``staged_counts`` is left with no audit rows.
    """
    opening_audit, existing_audit = (
        read_if_present(warehouse, table).join(runs, "run_ts", "left_semi")
        for table in (OPENING_AUDIT, AUDIT)
    )
    partial_counts = [
        staged_counts,
        ledger_keys.selectExpr(*AUDIT.key, "1 AS rows_inserted"),
        opening_audit.drop("rows_staged"),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy(*AUDIT.key)
        .agg(*(F.sum(column).alias(column) for column in AUDIT.values))
    )
    audit_counts = totals.where("rows_staged IS NOT NULL").fillna(0)
    # A late-arriving response can invalidate a candidate row after it was inserted. It still counts as staged.
    audit, _ = materialize_with_range(
        audit_counts.withColumn("rows_staged", greatest(*AUDIT.values))
    )
    sync_rows(warehouse, AUDIT, existing_audit, audit)
    return audit
