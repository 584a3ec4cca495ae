"""Insert-only incremental load: append rows with new keys. Existing star schema rows are never updated or deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from reelstar.folders import StoragePath
from reelstar.operators.keys import anti_join, union_all
from reelstar.operators.pruning import (
    TimeRange,
    materialize_with_range,
    prune_to_matching,
)
from reelstar.plans.extract.enrichment import (
    ENTRY_KEY,
    accepted,
    rejected,
    stage_valid_runs,
)
from reelstar.plans.extract.resumption import StageCache
from reelstar.plans.extract.runs import get_loadable_runs
from reelstar.plans.extract.star import (
    get_first_row_per_key,
    select_table_rows,
    union_star_tables,
)
from reelstar.plans.load.audit import count_staged_rows, write_audit
from reelstar.plans.load.journal import (
    LOADED,
    WITHDRAWING,
    WITHDRAWN,
    Journal,
    count_landed_responses,
)
from reelstar.plans.load.ledger import (
    write_ledger_keys,
    reconcile_ledger,
    read_rows_in_span,
    read_ledger_keys,
)
from reelstar.plans.load.notices import with_notices
from reelstar.scratch import Scratch
from reelstar.sources.landing import Feed, TableFolder
from reelstar.sources.warehouse import Readable, Warehouse, sync_rows, read_if_present
from reelstar.tables import REJECTS, STAR, Table

# Default maximum number of listing entries when loading a single run.
DEFAULT_LIMIT = 15


class RunRefused(ValueError):
    """Raised before any write when the requested run cannot currently be loaded or withdrawn."""


def load_runs(
    feed: Feed,
    warehouse: Warehouse,
    *,
    limited: bool = False,
    strict: bool = False,
    order: Sequence[str] = ENTRY_KEY,
    workspace: StoragePath | None = None,
) -> DataFrame:
    """Load all valid runs in ``feed`` in one batch, with the same result as loading them sequentially.

    The load is idempotent. A rerun recovers from an interruption at any write and loads entries whose responses
    arrived late. If neither applies, it writes nothing. A run previously attempted with a higher row limit keeps
    that limit, and withdrawn runs are skipped.

    Args:
        limited: load only the first ``n`` entries of each run, as set in the manifest.
        strict: skip any run that has a rejected entry.
        order: entry or manifest columns that rank candidate rows when deduplicating a new key.
        workspace: a directory shared by all attempts to load this feed. Parsed entries are cached there and reused
            by the next attempt unless the runs, their limits or their responses have changed.

    Returns:
        The manifest with each run's ``outcome`` ('loaded', 'bad_page', 'withdrawn' or, if strict, 'rejected'), its
        number of ``rejected`` entries, and the ``notice`` that this load stored for it, if any.
    """
    journal = Journal.of(warehouse)
    if withdrawing := journal.named(WITHDRAWING):
        raise RunRefused(
            f"The withdrawal of run {withdrawing[0]} has stopped, and must be finished before any load."
        )
    manifest, span = materialize_with_range(
        journal.with_widest_limits((feed if limited else feed.with_limit(None)).runs)
    )
    active_runs = manifest.where(~col("state").eqNullSafe(WITHDRAWN)).drop("state")
    feed = replace(feed, runs=active_runs).where(span.covers("run_ts"))
    with Scratch(warehouse.spark, "load") as scratch:
        staging = scratch if workspace is None else StageCache(workspace, feed)
        valid_runs, _, validated = stage_valid_runs(feed, staging, limited)
        outcomes, _ = materialize_with_range(
            _compute_run_outcomes(
                manifest, valid_runs, validated, count_landed_responses(feed), strict
            )
        )
        report = outcomes.select(*active_runs.columns, "outcome", "rejected")
        runs = outcomes.where("outcome = 'loaded'")
        if span := TimeRange.of_gathered(runs):
            for table in STAR:
                warehouse.create(table)
            loadable = accepted(
                prune_to_matching(validated, runs, "run_ts", span)
                if strict
                else validated
            )
            inserts = scratch.stage(
                plan_inserts(loadable, runs, span, warehouse, order), "inserts"
            )
            if journal.named(LOADED):
                runs, span = materialize_with_range(
                    journal.with_work_left(runs, inserts)
                )
        if not span:
            return report.withColumn("notice", lit(None).cast("string"))
        notices = _run_load_attempt(
            journal, runs, span, validated.join(runs, "run_ts", "left_semi"), inserts
        )
    return report.join(
        notices.select("run_ts", col("message").alias("notice")), "run_ts", "left"
    )


def load_run(
    feed: Feed,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    *,
    limit: int | None = DEFAULT_LIMIT,
    strict: bool = False,
    workspace: StoragePath | None = None,
) -> datetime | None:
    """Load the first ``limit`` entries of one run, by default the latest valid run.

    Returns the timestamp of the loaded run, or ``None`` if ``run_ts`` is omitted and there is no valid run.
    Raises :class:`RunRefused` before any write if the run cannot be loaded.
    """
    is_explicit_run = run_ts is not None
    run_ts = run_ts or materialize_with_range(feed.runs)[1].last
    if run_ts is None:
        return None
    run_feed = feed.where(TimeRange.at(run_ts).covers("run_ts")).with_limit(limit)
    result = load_runs(
        run_feed,
        warehouse,
        limited=limit is not None,
        strict=strict,
        workspace=workspace,
    ).first()
    if not is_explicit_run and result.outcome in ("bad_page", WITHDRAWN):
        # Scan older listings only when the latest run is unusable.
        fallback_ts = TimeRange.of(
            Journal.of(warehouse).without_withdrawn(get_loadable_runs(feed)), "run_ts"
        ).last
        return fallback_ts and load_run(
            feed,
            warehouse,
            fallback_ts,
            limit=limit,
            strict=strict,
            workspace=workspace,
        )
    if result is None:
        raise RunRefused(f"Run {run_ts} has not finished landing.")
    if result.outcome == "bad_page":
        raise RunRefused(f"Run {run_ts} has a listing page without a usable response.")
    if result.outcome == WITHDRAWN:
        raise RunRefused(f"Run {run_ts} has been withdrawn.")
    if result.outcome == "rejected":
        raise RunRefused(
            f"Run {run_ts} has {result.rejected} entries that cannot be loaded."
        )
    return run_ts


def get_pending_runs(
    landing: TableFolder, warehouse: Warehouse, *, limited: bool = False
) -> Feed:
    """Return a feed of the landed runs that are new, were interrupted, or have new responses or remaining entries.

    If ``limited``, only entries within a run's own row limit count as remaining.
    """
    feed = landing.feed() if limited else landing.feed().with_limit(None)
    runs, _ = materialize_with_range(
        Journal.of(warehouse).status(feed).where("pending").select(*feed.runs.columns)
    )
    return landing.feed(runs)


def filter_new_rows(
    table: Table, candidates: DataFrame, span: TimeRange, warehouse: Readable
) -> DataFrame:
    """Return the candidate rows whose key is not in ``table``. Fact reads are pruned to the days in ``span``."""
    return anti_join(candidates, read_rows_in_span(table, span, warehouse), table.key)


def plan_inserts(
    enriched: DataFrame,
    runs: DataFrame,
    span: TimeRange,
    warehouse: Readable,
    order: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Return the rows a load would append to the four star schema tables, each with its source entry key."""
    inserts = {
        table: filter_new_rows(
            table, get_first_row_per_key(table, enriched, runs, order), span, warehouse
        )
        for table in STAR
    }
    return union_star_tables(inserts, *ENTRY_KEY)


def read_rejects(runs: DataFrame, span: TimeRange, warehouse: Warehouse) -> DataFrame:
    """Read the stored rejects for ``runs``, scanning only the days in ``span``."""
    return prune_to_matching(
        read_if_present(warehouse, REJECTS).where(span.days().covers("id_tiempo")),
        runs,
        "run_ts",
        span,
    )


def write_rejects(
    validated: DataFrame, runs: DataFrame, span: TimeRange, warehouse: Warehouse
) -> None:
    """Sync the stored rejects for ``runs`` with ``validated``: one row per rejected entry, with its current reason."""
    sync_rows(
        warehouse, REJECTS, read_rejects(runs, span, warehouse), rejected(validated)
    )


def _run_load_attempt(
    journal: Journal,
    runs: DataFrame,
    span: TimeRange,
    validated: DataFrame,
    inserts: DataFrame,
) -> DataFrame:
    """Perform all writes of a load, ordered so that the next attempt can recover from a failure at any step."""
    warehouse = journal.warehouse
    reconcile_ledger(journal)
    journal.record_start(runs)
    write_ledger_keys(inserts, journal)
    for table in STAR:
        warehouse.append(table, select_table_rows(table, inserts))
    write_rejects(validated, runs, span, warehouse)
    audit = write_audit(
        runs,
        count_staged_rows(accepted(validated), runs),
        read_ledger_keys(runs, span, warehouse),
        warehouse,
    )
    notices = with_notices(runs.withColumnRenamed("n", "row_limit"), audit)
    journal.record_completion(notices)
    return notices


def _compute_run_outcomes(
    manifest: DataFrame,
    valid_runs: DataFrame,
    validated: DataFrame,
    responses: DataFrame,
    strict: bool,
) -> DataFrame:
    """Return the manifest with each run's ``outcome`` and the counts for its completion record."""
    entry_counts = validated.groupBy("run_ts").agg(
        count("pos").alias("entries"), count("reason").alias("rejected")
    )
    response_counts = responses.groupBy("run_ts").agg(
        F.sum("responses").alias("responses")
    )
    runs = (
        union_all(
            [
                manifest,
                valid_runs.select("run_ts", "listed"),
                entry_counts,
                response_counts,
            ]
        )
        .groupBy("run_ts")
        .agg(
            *(
                F.max(column).alias(column)
                for column in (*manifest.drop("run_ts").columns, "listed")
            ),
            *(
                expr(f"coalesce(sum({column}), 0)").alias(column)
                for column in ("entries", "rejected", "responses")
            ),
        )
    )
    outcome = (
        when(col("state") == WITHDRAWN, WITHDRAWN)
        .when(isnull("listed"), "bad_page")
        .when(lit(strict) & (col("rejected") > 0), "rejected")
        .otherwise("loaded")
    )
    return (
        runs.where("landed_ts IS NOT NULL").withColumn("outcome", outcome).drop("state")
    )
