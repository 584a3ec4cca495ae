"""Take loaded runs back out, leaving the warehouse as if they had never been loaded, and let them in again.

The ledger says which keys they supplied. Each such key passes to the first offer of the runs that stay, or its row is
removed. Every table changes in one step, the facts first, so that no fact outlives its dimension rows. The ledger
changes last, so a withdrawal that has stopped works out the same changes again.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from reelstar.operators.keys import anti_join, union_all
from reelstar.operators.pruning import materialize_with_range, time_literal
from reelstar.plans.extract.enrichment import ENTRY_KEY, accepted, stage_valid_runs
from reelstar.plans.extract.star import (
    get_first_row_per_key,
    select_table_rows,
    union_star_tables,
)
from reelstar.plans.load.audit import write_audit
from reelstar.plans.load.incremental import RunRefused, load_runs, read_rejects
from reelstar.plans.load.journal import LOADED, STOPPED, WITHDRAWING, WITHDRAWN, Journal
from reelstar.plans.load.ledger import (
    to_ledger_entries,
    reconcile_ledger,
    read_ledger_keys,
)
from reelstar.plans.load.notices import with_notices
from reelstar.scratch import Scratch, stage
from reelstar.sources.landing import Feed, TableFolder
from reelstar.sources.warehouse import Warehouse, read_if_present
from reelstar.tables import (
    AUDIT,
    COMPLETIONS,
    FACTS,
    LEDGER,
    OPENING_AUDIT,
    REJECTS,
    RUNS,
    STAR,
    WITHDRAWALS,
)


def withdraw_runs(
    runs: Collection[datetime],
    landing: TableFolder,
    warehouse: Warehouse,
    *,
    order: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Roll back the complete or partial loads of ``runs``, and exclude those runs from later loads.

    Their rejects, audit rows and notices are also removed, and counts are updated for runs that supply replacement
    rows. Facts are rewritten only for the withdrawn runs' days. Already withdrawn runs are skipped, and any
    interrupted withdrawal is completed. ``order`` ranks candidate rows, as it did for the original loads.

    Returns:
        One row per ``table_name`` and key that the runs had appended, with the ``action`` taken ('replaced' or
        'removed') and the ``run_ts`` of the row's new source run.

    Raises:
        RunRefused: if the ledger does not cover a run, or ``landing`` lacks a run that could supply a replacement.
    """
    journal = Journal.of(warehouse)
    is_requested = col("run_ts").isin([time_literal(run) for run in runs])
    pre_ledger_runs = (
        read_if_present(warehouse, OPENING_AUDIT)
        .where(is_requested & (col("rows_inserted") > 0))
        .take(1)
    )
    unattempted_runs = sorted(
        set(runs) - {run.run_ts for run in journal.runs.where(is_requested).collect()}
    )
    if untracked_runs := [*unattempted_runs, *(run.run_ts for run in pre_ledger_runs)]:
        raise RunRefused(
            f"The ledger does not say which rows run {untracked_runs[0]} has appended."
        )
    to_withdraw, span = materialize_with_range(
        journal.in_state(LOADED, STOPPED)
        .where(is_requested)
        .union(journal.in_state(WITHDRAWING))
    )
    # Skip runs last attempted before any of these keys was stored: if they contained the keys, they would have inserted them.
    min_attempt = (
        read_ledger_keys(to_withdraw, span, warehouse).agg(F.min("attempt")).first()[0]
    )
    remaining_runs = journal.in_state(LOADED, STOPPED).where(
        ~is_requested & (col("attempt") >= lit(min_attempt))
    )
    feed = _get_feed_with_loaded_limits(remaining_runs, landing)

    reconcile_ledger(journal)
    with Scratch(warehouse.spark, "withdrawal") as scratch:
        keys = scratch.stage(read_ledger_keys(to_withdraw, span, warehouse), "keys")
        changes = stage(
            _find_replacement_rows(keys, feed, order, scratch), "successors"
        )
        replacements = changes.where("run_ts IS NOT NULL")
        if span:
            journal.record_withdrawal(to_withdraw, WITHDRAWING)
            for table in reversed(STAR):
                warehouse.delete(
                    table,
                    select_table_rows(table, changes),
                    select_table_rows(table, replacements),
                )
            warehouse.create(REJECTS)
            warehouse.delete(REJECTS, read_rejects(to_withdraw, span, warehouse))
            _update_audit_counts(
                journal,
                to_withdraw,
                remaining_runs.where(col("state") == LOADED),
                to_ledger_entries(replacements),
            )
            warehouse.delete(LEDGER, keys, to_ledger_entries(replacements))
            journal.record_withdrawal(to_withdraw, WITHDRAWN)
    action = when(isnull("run_ts"), "removed").otherwise("replaced")
    return changes.select("table_name", *FACTS.key, action.alias("action"), "run_ts")


def finish_withdrawals(landing: TableFolder, warehouse: Warehouse) -> None:
    """Complete any interrupted withdrawal. Loads are blocked until it finishes."""
    if Journal.of(warehouse).named(WITHDRAWING):
        withdraw_runs([], landing, warehouse)


def reload_withdrawn_runs(
    runs: Collection[datetime],
    landing: TableFolder,
    warehouse: Warehouse,
    *,
    order: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Reload withdrawn ``runs`` using their current responses and their previous row limits.

    They are treated as newly landed, so existing rows are unchanged and keys reassigned to another run stay with
    that run. Their old completion records are deleted first, then their withdrawal records. They then count as stopped,
    so a retry or any later load completes them. A run that is not withdrawn is only brought up to date.

    Returns:
        The run outcomes, as returned by :func:`load_runs`.

    Raises:
        RunRefused: if a run was never loaded or is missing from ``landing``.
    """
    journal = Journal.of(warehouse)
    requested_runs = journal.runs.where(
        col("run_ts").isin([time_literal(run) for run in runs])
    )
    if unattempted_runs := sorted(
        set(runs) - {run.run_ts for run in requested_runs.collect()}
    ):
        raise RunRefused(f"Run {unattempted_runs[0]} has never been loaded.")
    feed = _get_feed_with_loaded_limits(requested_runs, landing)

    finish_withdrawals(landing, warehouse)
    to_reload, span = materialize_with_range(
        requested_runs.where(col("state").isin(WITHDRAWING, WITHDRAWN))
    )
    if span:
        for table in (COMPLETIONS, WITHDRAWALS):
            warehouse.create(table)
            warehouse.delete(
                table, warehouse.read(table).join(to_reload, "run_ts", "left_semi")
            )
    return load_runs(feed, warehouse, limited=True, order=order)


def _get_feed_with_loaded_limits(runs: DataFrame, landing: TableFolder) -> Feed:
    """Return the feed for the journal's ``runs``, each with the row limit it was loaded with."""
    limits = runs.select("run_ts", col("row_limit").alias("n"))
    feed = landing.feed(
        materialize_with_range(limits.join(landing.read(RUNS).drop("n"), "run_ts"))[0]
    )
    unmatched = anti_join(runs, feed.runs, RUNS.key), anti_join(
        runs.where("entries > 0"), feed.listing, RUNS.key
    )
    if missing_run := union_all(unmatched).first():
        raise RunRefused(
            f"Run {missing_run.run_ts} has to be read again, but is not in {landing.root}."
        )
    return feed


def _find_replacement_rows(
    keys: DataFrame, feed: Feed, order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Left join each ledger key to its first candidate row in the feed, keeping the key's earliest attempt."""
    runs, _, validated = stage_valid_runs(feed, scratch, limited=True)
    replacements = {
        table: select_table_rows(table, keys)
        .groupBy(*table.key)
        .agg(F.min("attempt").alias("attempt"))
        .join(
            get_first_row_per_key(table, accepted(validated), runs, order),
            list(table.key),
            "left",
        )
        for table in STAR
    }
    return union_star_tables(replacements, "run_ts", "attempt")


def _update_audit_counts(
    journal: Journal,
    to_withdraw: DataFrame,
    loaded_runs: DataFrame,
    reassigned_keys: DataFrame,
) -> None:
    """Delete the audit rows for ``to_withdraw``, and recount ``loaded_runs`` to include their reassigned keys."""
    warehouse = journal.warehouse
    loaded_runs, span = materialize_with_range(loaded_runs)
    staged_counts = (
        read_if_present(warehouse, AUDIT)
        .join(loaded_runs, "run_ts", "left_semi")
        .drop("rows_inserted")
    )
    keys = read_ledger_keys(loaded_runs, span, warehouse).unionByName(reassigned_keys)
    notices = with_notices(
        loaded_runs,
        write_audit(to_withdraw.union(loaded_runs), staged_counts, keys, warehouse),
    )
    journal.record_completion(
        notices.join(journal.runs, ["run_ts", "message"], "left_anti")
    )
