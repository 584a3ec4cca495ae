"""Load queries for the feed in ``data_dir``. Each runs against a copy of the warehouse in that directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from reelstar.operators.joins import lookup_join
from reelstar.operators.pruning import TimeRange, materialize_with_range
from reelstar.plans.extract.enrichment import (
    accepted,
    validate_entries,
    stage_valid_runs,
)
from reelstar.plans.extract.star import read_star_rows, build_table_from_feed
from reelstar.plans.fetch.crawl import crawl_recording
from reelstar.plans.load.catch_up import backfill_runs
from reelstar.plans.load.incremental import (
    write_rejects,
    load_run,
    load_runs,
    filter_new_rows,
    plan_inserts,
)
from reelstar.plans.load.journal import Journal
from reelstar.plans.load.ledger import (
    read_ledger_keys_since,
    read_ledger_keys,
    with_stored_values,
)
from reelstar.plans.load.notices import pivot_insert_counts, read_notices
from reelstar.plans.load.recovery import simulate_restarts
from reelstar.plans.load.retraction import reload_withdrawn_runs, withdraw_runs
from reelstar.plans.load.verification import reconcile_facts
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.sources.warehouse import create_warehouse_copy, create_scratch_warehouse
from reelstar.tables import AUDIT, DATES, DIRECTORS, FACTS, MOVIES, REJECTS, STAR, Table


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run in full, and return the resulting contents of the four star schema tables."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(folder.feed(), warehouse)
    return read_star_rows(warehouse)


def daily_load_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid run up to its own row limit, and return the appended rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(folder.feed(), warehouse, limited=True)
    return read_star_rows(warehouse.changes)


def latest_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest valid run, and return its new facts with flags for new movies and directors."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_run(folder.feed(), warehouse, limit=None)
    facts = warehouse.changes.read(FACTS)
    for table, flag in ((MOVIES, "new_movie"), (DIRECTORS, "new_director")):
        inserted_keys = warehouse.changes.read(table).select(
            *table.key, lit(True).alias(flag)
        )
        facts = lookup_join(facts, inserted_keys, table.key).withColumn(
            flag, isnotnull(flag)
        )
    return facts


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the runs with no validation errors, and return each run's outcome and appended row counts."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    outcomes = load_runs(folder.feed(), warehouse, strict=True)
    insert_counts = pivot_insert_counts(warehouse.read(AUDIT))
    return (
        outcomes.select("run_ts", "outcome", "rejected")
        .join(insert_counts, "run_ts", "left")
        .fillna(0)
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new warehouse, load every valid run, and return the facts joined to all three dimensions."""
    warehouse = create_scratch_warehouse(spark)
    for table in STAR:
        warehouse.create(table)
    load_runs(TableFolder(spark, data_dir).feed(), warehouse)
    joined = lookup_join(warehouse.read(FACTS), warehouse.read(MOVIES), MOVIES.key)
    joined = lookup_join(joined, warehouse.read(DIRECTORS), DIRECTORS.key)
    return lookup_join(
        joined,
        warehouse.read(DATES).withColumnRenamed("anio", "anio_tiempo"),
        DATES.key,
    )


def preview_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: return the rows it would append and their source entries, without modifying the warehouse."""
    folder = TableFolder(spark, data_dir)
    runs, span, validated = stage_valid_runs(folder.feed(), Scratch(spark, "preview"))
    return plan_inserts(accepted(validated), runs, span, folder)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run, and return the audit: rows staged and inserted per run and table."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(folder.feed(), warehouse)
    return warehouse.read(AUDIT)


def load_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run, and return the stored notices with each run's entry, reject and insert counts."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(folder.feed(), warehouse)
    return read_notices(warehouse)


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run, and return each appended row with its source run from the ledger."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    first_attempt = Journal.of(warehouse).next_attempt
    load_runs(folder.feed(), warehouse)
    return with_stored_values(
        read_ledger_keys_since(first_attempt, warehouse), warehouse, "run_ts"
    )


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid run up to its own row limit, and return each run's remaining work for a full load."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(folder.feed(), warehouse, limited=True)
    return (
        Journal.of(warehouse)
        .status(folder.feed().with_limit(None))
        .drop("n", "landed_ts")
    )


def backfill_limited_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid run up to its own row limit, backfill without limits, and return the backfilled rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(folder.feed(), warehouse, limited=True)
    backfill_attempt = Journal.of(warehouse).next_attempt
    backfill_runs(folder, warehouse, limit=None)
    return with_stored_values(
        read_ledger_keys_since(backfill_attempt, warehouse), warehouse, "run_ts"
    )


def retract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run, withdraw the two oldest, and return the action taken on each row they had appended."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    changes = withdraw_runs(
        _get_two_oldest_runs(load_runs(folder.feed(), warehouse)), folder, warehouse
    )
    return with_stored_values(changes, warehouse, "action", "run_ts")


def reinstate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid run, withdraw the two oldest, reload them, and return the reinserted rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    oldest_runs = _get_two_oldest_runs(load_runs(folder.feed(), warehouse))
    withdraw_runs(oldest_runs, folder, warehouse)
    reloaded_runs, span = materialize_with_range(
        reload_withdrawn_runs(oldest_runs, folder, warehouse)
    )
    return with_stored_values(
        read_ledger_keys(reloaded_runs, span, warehouse), warehouse, "run_ts"
    )


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest valid run, and reconcile the stored facts against the feed for every day with a valid run."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_run(folder.feed(), warehouse, limit=None)
    return reconcile_facts(folder.feed(), warehouse)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected entries of valid runs, and return them with their rejection reasons."""
    feed = TableFolder(spark, data_dir).feed()
    warehouse = create_scratch_warehouse(spark)
    write_rejects(
        validate_entries(feed), feed.runs, TimeRange.of(feed.runs, "run_ts"), warehouse
    )
    return warehouse.read(REJECTS).drop("id_tiempo")


def replay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a load between appends, and return the table sizes after each attempt."""
    folder = TableFolder(spark, data_dir)
    return simulate_restarts(folder.feed(), create_warehouse_copy(folder))


def crawl_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every finished run from its recording, load the resulting feed, and return the appended rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    load_runs(crawl_recording(folder.feed()).feed(), warehouse)
    return read_star_rows(warehouse.changes)


def new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's movies whose id is not in the warehouse."""
    return _get_new_feed_rows(MOVIES, TableFolder(spark, data_dir))


def new_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's directors whose id is not in the warehouse."""
    return _get_new_feed_rows(DIRECTORS, TableFolder(spark, data_dir))


def new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's facts whose (movie, director, day) key is not in the warehouse."""
    return _get_new_feed_rows(FACTS, TableFolder(spark, data_dir))


def _get_new_feed_rows(table: Table, folder: TableFolder) -> DataFrame:
    feed = folder.feed()
    return filter_new_rows(
        table,
        build_table_from_feed(table, feed),
        TimeRange.of(feed.runs, "run_ts"),
        folder,
    )


def _get_two_oldest_runs(outcomes: DataFrame) -> list[datetime]:
    return [
        run.run_ts
        for run in outcomes.where("outcome = 'loaded'").orderBy("run_ts").take(2)
    ]
