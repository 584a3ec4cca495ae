"""Enrich listing entries with movie and director details, and flag invalid entries with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, when

from reelstar.functions.fields import run_date, too_long
from reelstar.operators.joins import lookup_join
from reelstar.operators.pruning import TimeRange, materialize_with_range
from reelstar.plans.extract.documents import (
    filter_requested_responses,
    explode_entries,
    get_listing_pages,
    parse_movie_documents,
    parse_person_documents,
)
from reelstar.plans.extract.resumption import StageCache
from reelstar.plans.extract.runs import (
    get_entries_to_load,
    get_first_n_entries,
    get_valid_runs_with_counts,
)
from reelstar.scratch import Scratch
from reelstar.sources.landing import Feed
from reelstar.tables import DIRECTORS, FACTS, MOVIES

# Unique key of a listing entry. Sorting by it reproduces the order returned by the service.
ENTRY_KEY = ("run_ts", "page", "pos")
ENRICHED_COLUMNS = (
    *ENTRY_KEY,
    *FACTS.key,
    *MOVIES.values,
    *DIRECTORS.values,
    *FACTS.values,
)


def enrich(entries: DataFrame, movies: DataFrame, people: DataFrame) -> DataFrame:
    """Join entries to movie and person details from the same run, setting ``reason`` to the first failed check, if any."""
    # Put the ids first in the join keys: run_ts has low cardinality, so sorting by it first would need a full
    # key comparison for nearly every row.
    with_movie = lookup_join(
        entries, movies.withColumn("has_detail", lit(True)), ["id_pelicula", "run_ts"]
    )
    with_person = lookup_join(
        with_movie,
        people.withColumn("has_person", lit(True)),
        ["id_director", "run_ts"],
    )
    reason = (
        when(isnull("id_pelicula"), "bad_key")
        .when(isnull("has_detail"), "no_detail")
        .when(isnull("id_director"), "no_director")
        .when(isnull("has_person"), "no_person")
        .when(
            too_long("titulo", "idioma_original", "nombre", "nacionalidad"), "too_long"
        )
    )
    return with_person.withColumns({"id_tiempo": run_date(), "reason": reason}).drop(
        "has_detail", "has_person"
    )


def validate_entries(feed: Feed) -> DataFrame:
    """Apply :func:`enrich` to the entries of the feed's valid runs."""
    entries = get_entries_to_load(feed.runs, get_listing_pages(feed.listing))
    return enrich(
        entries, parse_movie_documents(feed.detail), parse_person_documents(feed.person)
    )


def stage_valid_runs(
    feed: Feed, scratch: Scratch | StageCache, limited: bool = False
) -> tuple[DataFrame, TimeRange, DataFrame]:
    """Return the valid runs with ``listed`` counts, their time range, and their validated entries staged in ``scratch``.

    The listing is parsed once, and other responses are parsed only within that time range. If ``limited``, only each
    run's first ``n`` entries are included, and only the movies and people they reference are parsed.
    """
    pages = scratch.stage(get_listing_pages(feed.listing), "pages")
    runs_with_counts, span = materialize_with_range(
        get_valid_runs_with_counts(feed.runs, pages)
    )
    runs = runs_with_counts.drop("listed")
    feed = feed.where(span.covers("run_ts"))
    if limited and any(run.n is not None for run in runs.select("n").collect()):
        entries = scratch.stage(
            get_first_n_entries(pages, runs).drop("list_rank"), "first_entries"
        )
        movies = scratch.stage(
            parse_movie_documents(
                filter_requested_responses(feed.detail, entries, "id_pelicula")
            ),
            "movies",
        )
        people = parse_person_documents(
            filter_requested_responses(feed.person, movies, "id_director")
        )
    else:
        entries = explode_entries(pages.join(runs, "run_ts"))
        movies = parse_movie_documents(feed.detail)
        people = parse_person_documents(feed.person)
    return (
        runs_with_counts,
        span,
        scratch.stage(enrich(entries, movies, people), "entries"),
    )


def accepted(validated_entries: DataFrame) -> DataFrame:
    return validated_entries.where("reason IS NULL").drop("reason")


def rejected(validated_entries: DataFrame) -> DataFrame:
    return validated_entries.where("reason IS NOT NULL")


def get_enriched_entries(feed: Feed) -> DataFrame:
    """Return the enriched entries of the feed's valid runs, excluding rejected entries."""
    return accepted(validate_entries(feed)).select(*ENRICHED_COLUMNS)
