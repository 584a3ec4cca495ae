"""Catch-up loads for new runs, interrupted loads, late-arriving responses and entries beyond a previous row limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelstar.functions.fields import run_date
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import greatest_per_key
from reelstar.operators.pruning import TimeRange, materialize_with_range
from reelstar.plans.extract.documents import (
    filter_requested_responses,
    extract_first_directors,
)
from reelstar.plans.extract.enrichment import ENTRY_KEY
from reelstar.plans.extract.star import select_table_rows
from reelstar.plans.load.incremental import load_runs, get_pending_runs
from reelstar.plans.load.journal import NEW, Journal
from reelstar.plans.load.ledger import read_ledger_keys_since, read_rows_in_span
from reelstar.plans.load.retraction import finish_withdrawals
from reelstar.scratch import Scratch, stage
from reelstar.sources.landing import TableFolder
from reelstar.sources.warehouse import Warehouse, read_if_present
from reelstar.tables import FACTS, MEASURES, RAW_DETAIL, REJECTS, RUNS


def load_pending(
    landing: TableFolder,
    warehouse: Warehouse,
    *,
    limited: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load all pending runs from the landing zone into the warehouse, and return their outcomes."""
    finish_withdrawals(landing, warehouse)
    return load_runs(
        get_pending_runs(landing, warehouse, limited=limited),
        warehouse,
        limited=limited,
        strict=strict,
    )


def backfill_runs(
    landing: TableFolder, warehouse: Warehouse, limit: int | None = None
) -> DataFrame:
    """Backfill runs loaded with a lower limit up to ``limit`` entries (all if None), and return their outcomes.

    Runs with an interrupted load or late-arriving responses are also reloaded, but runs that were never attempted
    are skipped. Existing rows are never updated, so each key keeps the values it was first inserted with.
    """
    finish_withdrawals(landing, warehouse)
    status = Journal.of(warehouse).status(landing.feed().with_limit(limit))
    runs, _ = materialize_with_range(
        RUNS.conform(status.where(col("pending") & (col("state") != NEW)))
    )
    return load_runs(landing.feed(runs), warehouse, limited=limit is not None)


def retry_rejects(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Reload runs that have received responses since they were loaded, keeping each run's existing row limit.

    Returns:
        Each previously rejected entry, with its previous ``first_reason`` and current ``reason``. An entry that is
        now accepted has a null reason, plus the director, date and measures of its stored fact (the greatest row
        if the key is duplicated). ``new_fact`` indicates whether this load inserted that fact.
    """
    finish_withdrawals(landing, warehouse)
    attempt = Journal.of(warehouse).next_attempt
    with Scratch(warehouse.spark, "rejects") as scratch:
        previous_rejects = read_if_present(warehouse, REJECTS).selectExpr(
            *ENTRY_KEY, "id_pelicula", "reason AS first_reason"
        )
        previous_rejects = scratch.stage(previous_rejects, "before")
        # A run's limit is never lowered, so limit=0 preserves each run's existing limit.
        span = TimeRange.of(backfill_runs(landing, warehouse, limit=0), "run_ts")
        current_rejects = read_if_present(warehouse, REJECTS).select(
            *ENTRY_KEY, "reason"
        )
        retry_results = scratch.stage(
            previous_rejects.join(current_rejects, list(ENTRY_KEY), "left"), "judged"
        )

        recovered = (
            retry_results.where("reason IS NULL")
            .select("run_ts", "id_pelicula", "reason")
            .distinct()
        )
        directors = extract_first_directors(
            filter_requested_responses(
                landing.read(RAW_DETAIL, span), recovered, "id_pelicula"
            )
        )
        recovered_keys = recovered.join(
            directors, ["run_ts", "id_pelicula"]
        ).withColumn("id_tiempo", run_date())
        facts = _with_facts(
            scratch.stage(recovered_keys, "keyed"), span, attempt, warehouse
        )
        report = lookup_join(retry_results, facts, recovered.columns).fillna(
            False, "new_fact"
        )
        return stage(
            report.select(
                *retry_results.columns,
                "id_director",
                "id_tiempo",
                *MEASURES,
                "new_fact",
            ),
            "retried",
        )


def _with_facts(
    df: DataFrame, span: TimeRange, attempt: int, warehouse: Warehouse
) -> DataFrame:
    """Join the stored measures on the fact key, and set ``new_fact`` where ``attempt`` inserted them."""
    join_keys = list(FACTS.key)
    stored_facts = greatest_per_key(
        read_rows_in_span(FACTS, span, warehouse).join(df, join_keys, "left_semi"),
        join_keys,
    )
    inserted_keys = select_table_rows(
        FACTS, read_ledger_keys_since(attempt, warehouse)
    ).where(span.days().covers("id_tiempo"))
    return df.join(stored_facts, join_keys).join(
        inserted_keys.selectExpr(*join_keys, "true AS new_fact"), join_keys, "left"
    )
