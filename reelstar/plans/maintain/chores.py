"""Maintenance tasks with a common signature, for a scheduler to run against the production warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reelstar.functions.fields import run_date
from reelstar.operators.keys import union_all
from reelstar.plans.extract.documents import parse_person_documents
from reelstar.plans.extract.enrichment import get_enriched_entries
from reelstar.plans.extract.star import get_first_row_per_key
from reelstar.plans.maintain.dimensions import fill_directors, merge_movies
from reelstar.plans.maintain.facts import restate_days
from reelstar.plans.maintain.history import extend_history
from reelstar.plans.maintain.repair import add_missing_members, deduplicate_table
from reelstar.plans.maintain.summary import (
    SUMMARY,
    get_days_with_new_facts,
    refresh_summary,
)
from reelstar.scratch import Scratch
from reelstar.sources.landing import Feed
from reelstar.sources.warehouse import Rewritable, read_if_present
from reelstar.tables import AUDIT, DIMENSIONS, STAR, WITHDRAWALS


def repair_keys(_feed: Feed, warehouse: Rewritable) -> None:
    for table in STAR:
        deduplicate_table(table, warehouse)


def repair_links(feed: Feed, warehouse: Rewritable) -> DataFrame:
    """Backfill missing dimension rows from the feed and return the number of unresolved keys per dimension."""
    counts = []
    with Scratch(warehouse.spark, "links") as scratch:
        enriched = scratch.stage(get_enriched_entries(feed), "enriched")
        for dimension in DIMENSIONS:
            missing = add_missing_members(
                dimension,
                warehouse,
                get_first_row_per_key(dimension, enriched, feed.runs),
            )
            counts.append(
                missing.agg(
                    lit(dimension.name).alias("table_name"),
                    count("*").alias("unknown_keys"),
                )
            )
    return union_all(counts)


def update_summary(feed: Feed, warehouse: Rewritable) -> None:
    """Refresh the months affected by loading or withdrawing the feed's runs, or all months if the summary is empty."""
    warehouse.create(SUMMARY)
    loaded_days = get_days_with_new_facts(
        warehouse.read(AUDIT).join(feed.runs, "run_ts", "left_semi")
    )
    withdrawn_days = (
        read_if_present(warehouse, WITHDRAWALS)
        .join(feed.runs, "run_ts", "left_semi")
        .select(run_date())
    )
    refresh_summary(
        warehouse,
        (
            None
            if warehouse.read(SUMMARY).isEmpty()
            else loaded_days.union(withdrawn_days)
        ),
    )


MAINTENANCE_TASKS: dict[str, Callable[[Feed, Rewritable], object]] = {
    "refresh-movies": lambda feed, warehouse: merge_movies(
        get_enriched_entries(feed), warehouse
    ),
    "fill-directors": lambda feed, warehouse: fill_directors(
        parse_person_documents(feed.person), warehouse
    ),
    "restate-facts": lambda feed, warehouse: restate_days(
        get_enriched_entries(feed), warehouse
    ),
    "extend-history": lambda feed, warehouse: extend_history(
        get_enriched_entries(feed), warehouse
    ),
    "update-summary": update_summary,
    "repair-keys": repair_keys,
    "repair-links": repair_links,
}
