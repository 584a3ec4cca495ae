"""Maintenance jobs for the warehouse in ``data_dir``. Each job runs on a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.operators.copies import mark_matches
from reelstar.operators.joins import lookup_join
from reelstar.operators.pruning import TimeRange
from reelstar.plans.extract.documents import (
    get_listing_pages,
    parse_movie_documents,
    parse_person_documents,
)
from reelstar.plans.extract.enrichment import get_enriched_entries
from reelstar.plans.extract.runs import get_entries_to_load
from reelstar.plans.extract.star import union_star_tables, read_star_rows
from reelstar.plans.load.incremental import load_runs
from reelstar.plans.maintain.chores import repair_links
from reelstar.plans.maintain.dimensions import fill_directors, merge_movies
from reelstar.plans.maintain.facts import (
    compute_daily_totals,
    migrate_facts,
    restate_days,
    get_fallback_details,
)
from reelstar.plans.maintain.history import HISTORY, extend_history
from reelstar.plans.maintain.repair import deduplicate_table
from reelstar.plans.maintain.summary import (
    SUMMARY,
    get_days_with_new_facts,
    refresh_summary,
)
from reelstar.scratch import stage
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import DETAIL, LISTING, PERSON
from reelstar.sources.warehouse import create_warehouse_copy, create_scratch_warehouse
from reelstar.tables import AUDIT, DIRECTORS, FACTS, MOVIE_DAY_KEY, MOVIES, RUNS, STAR


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's current movie values and return the dimension with the action taken for each row."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    actions = merge_movies(get_enriched_entries(folder.feed()), warehouse)
    return lookup_join(warehouse.read(MOVIES), actions, MOVIES.key).fillna(
        {"action": "kept"}
    )


def fill_director_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing director birthdays and countries, and return the dimension with updated rows flagged."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    updated = fill_directors(
        parse_person_documents(folder.responses(PERSON)), warehouse
    )
    return mark_matches(warehouse.read(DIRECTORS), updated, "filled")


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 movie history: backfill earlier runs, then apply the latest as a daily job would."""
    enriched = stage(
        get_enriched_entries(TableFolder(spark, data_dir).feed()), "enriched"
    )
    warehouse = create_scratch_warehouse(spark)
    latest_run_ts = TimeRange.of(enriched, "run_ts").last
    extend_history(
        enriched.where(~TimeRange.at(latest_run_ts).covers("run_ts")), warehouse
    )
    extend_history(enriched, warehouse)
    return warehouse.read(HISTORY).drop(HISTORY.partition)


def restate_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each day's facts from its last run and return those days with the action taken for each row."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    actions = restate_days(get_enriched_entries(folder.feed()), warehouse)
    return lookup_join(warehouse.changes.read(FACTS), actions, MOVIE_DAY_KEY).fillna(
        {"action": "kept"}
    )


def recover_missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known details of each listed movie whose lookup failed in a valid run."""
    folder = TableFolder(spark, data_dir)
    entries = get_entries_to_load(
        folder.read(RUNS), get_listing_pages(folder.responses(LISTING))
    )
    return get_fallback_details(
        entries, parse_movie_documents(folder.responses(DETAIL))
    )


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the four star schema tables and return them with the number of rows removed per key."""
    warehouse = create_warehouse_copy(TableFolder(spark, data_dir))
    removed_counts = {table: deduplicate_table(table, warehouse) for table in STAR}
    deduplicated = {
        table: warehouse.read(table).join(
            removed_counts[table], list(table.key), "left"
        )
        for table in STAR
    }
    return union_star_tables(deduplicated, "removed").fillna({"removed": 0})


def repair_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return dimension rows for orphaned facts: dates, plus any movies and directors found in the feed."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    repair_links(folder.feed(), warehouse)
    return read_star_rows(warehouse.changes)


def partition_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the facts to a date-partitioned table and return its control totals as a new session would read them."""
    warehouse = create_scratch_warehouse(spark)
    migrate_facts(TableFolder(spark, data_dir).read(FACTS), warehouse)
    warehouse.forget(FACTS)
    warehouse.create(FACTS)
    return compute_daily_totals(warehouse.read(FACTS))


def monthly_movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts by movie and month, load the feed, and refresh the months with new facts."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(folder)
    refresh_summary(warehouse)
    load_runs(folder.feed(), warehouse)
    refresh_summary(warehouse, get_days_with_new_facts(warehouse.read(AUDIT)))
    return warehouse.read(SUMMARY)
