"""Queries that run each step of the extract stage on the feed in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.plans.extract.documents import (
    explode_entries,
    get_listing_pages,
    parse_movie_documents,
    unpivot_numeric_fields,
    get_page_states,
    parse_person_documents,
)
from reelstar.plans.extract.enrichment import ENTRY_KEY, get_enriched_entries
from reelstar.plans.extract.providers import get_latest_watch_offers
from reelstar.plans.extract.runs import (
    get_first_n_entries,
    get_loadable_runs,
    get_valid_runs,
    validate_runs,
)
from reelstar.plans.extract.star import (
    STAR_COLUMNS,
    union_star_tables,
    get_staged_rows,
    build_table_from_feed,
)
from reelstar.scratch import stage
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import DETAIL, LISTING, PERSON
from reelstar.tables import DATES, DIRECTORS, FACTS, MOVIES, RUNS, STAR


def listed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing entries of all runs as typed rows, with page and position."""
    return explode_entries(
        get_listing_pages(TableFolder(spark, data_dir).responses(LISTING))
    )


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six numeric fields, first spoken language and first director per run and movie."""
    return parse_movie_documents(TableFolder(spark, data_dir).responses(DETAIL))


def person_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and country of birth per run and person."""
    return parse_person_documents(TableFolder(spark, data_dir).responses(PERSON))


def absent_field_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six numeric fields of each movie document, distinguishing missing keys from explicit nulls."""
    return unpivot_numeric_fields(TableFolder(spark, data_dir).responses(DETAIL))


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each run has finished landing and has a usable response for every page."""
    landing = TableFolder(spark, data_dir)
    return validate_runs(
        landing.read(RUNS), get_page_states(landing.responses(LISTING))
    )


def first_n_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries within each valid run's row limit, ranked in listing order."""
    landing = TableFolder(spark, data_dir)
    pages = get_listing_pages(landing.responses(LISTING))
    entries = get_first_n_entries(pages, get_valid_runs(landing.read(RUNS), pages))
    return entries.select(*ENTRY_KEY, "list_rank", "id_pelicula", "titulo")


def enriched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loadable entry with its movie details, first director's details and run date."""
    return get_enriched_entries(TableFolder(spark, data_dir).feed())


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows that each valid run stages for the four star schema tables."""
    feed = TableFolder(spark, data_dir).feed()
    enriched = stage(get_enriched_entries(feed), "enriched")
    runs = get_loadable_runs(feed)
    staged = union_star_tables(
        {table: get_staged_rows(table, enriched, runs) for table in STAR}, "run_ts"
    )
    return staged.select("run_ts", "table_name", *STAR_COLUMNS)


def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie dimension from the feed alone, keeping the first record per movie."""
    return build_table_from_feed(MOVIES, TableFolder(spark, data_dir).feed())


def dim_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the director dimension from the feed alone, keeping the first record per director."""
    return build_table_from_feed(DIRECTORS, TableFolder(spark, data_dir).feed())


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the feed alone, with one row per day that has a valid run."""
    return build_table_from_feed(DATES, TableFolder(spark, data_dir).feed())


def fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the feed alone, keeping the first snapshot per movie, director and day."""
    return build_table_from_feed(FACTS, TableFolder(spark, data_dir).feed())


def watch_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest watch offers by country, offer type and provider."""
    return get_latest_watch_offers(TableFolder(spark, data_dir).responses(DETAIL))
