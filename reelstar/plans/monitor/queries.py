"""Data quality checks for the feed and the warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.operators.keys import union_all
from reelstar.plans.extract.documents import explode_entries, get_listing_pages
from reelstar.plans.extract.enrichment import get_enriched_entries
from reelstar.plans.extract.runs import rank_entries, get_valid_runs
from reelstar.plans.monitor.listings import compute_rank_changes, find_duplicate_entries
from reelstar.plans.monitor.responses import (
    QUARANTINE,
    union_responses,
    compute_fetch_statistics,
    profile_field_types,
    quarantine_responses,
    count_unreadable_values,
)
from reelstar.plans.monitor.warehouse import (
    profile_columns,
    compute_daily_volumes,
    find_integrity_violations,
    find_duplicate_movies,
    find_stale_values,
)
from reelstar.scratch import stage
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import LISTING, PAYLOADS
from reelstar.sources.warehouse import create_scratch_warehouse
from reelstar.tables import DATES, DIRECTORS, FACTS, MOVIES, RUNS, STAR


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid responses to a quarantine table and return them with their rejection reasons."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    quarantine_responses(
        {payload: folder.responses(payload) for payload in PAYLOADS}, warehouse
    )
    return warehouse.read(QUARANTINE).drop("fetched_ts", "body")


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request volume, repeated calls, failures and fetch duration per run and feed."""
    folder = TableFolder(spark, data_dir)
    return compute_fetch_statistics(
        union_responses({payload: folder.read(payload.table) for payload in PAYLOADS})
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types returned by the API in each run to detect schema drift."""
    folder = TableFolder(spark, data_dir)
    return profile_field_types(
        union_responses({payload: folder.responses(payload) for payload in PAYLOADS})
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per run and field that become null because they do not fit the target column."""
    folder = TableFolder(spark, data_dir)
    return union_all(
        count_unreadable_values(payload, folder.responses(payload))
        for payload in PAYLOADS
    )


def paging_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movies listed more than once in a run and whether their entries conflict."""
    return find_duplicate_entries(
        explode_entries(
            get_listing_pages(TableFolder(spark, data_dir).responses(LISTING))
        )
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which movies entered, left or changed rank in the listing between consecutive valid runs."""
    folder = TableFolder(spark, data_dir)
    pages = get_listing_pages(folder.responses(LISTING))
    return compute_rank_changes(
        rank_entries(pages, get_valid_runs(folder.read(RUNS), pages))
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, unreferenced dimension rows and orphaned facts."""
    return find_integrity_violations(TableFolder(spark, data_dir))


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and missing-value placeholders in every warehouse column."""
    folder = TableFolder(spark, data_dir)
    return union_all(profile_columns(table, folder.read(table)) for table in STAR)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's load volume and whether the load was complete, partial or missing."""
    folder = TableFolder(spark, data_dir)
    return compute_daily_volumes(folder.read(DATES), folder.read(FACTS))


def stale_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored movie and director values that no longer match the feed."""
    folder = TableFolder(spark, data_dir)
    enriched = stage(get_enriched_entries(folder.feed()), "enriched")
    return union_all(
        find_stale_values(table, folder.read(table), enriched)
        for table in (MOVIES, DIRECTORS)
    )


def duplicate_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies stored under multiple ids, grouped by title and year."""
    return find_duplicate_movies(TableFolder(spark, data_dir).read(MOVIES))
