"""Plan the requests for each stage of a run, and find those without a usable response."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    struct,
)

from reelstar.functions.addresses import page_count, request_path
from reelstar.operators.copies import replicate_rows
from reelstar.operators.keys import anti_join, union_all
from reelstar.plans.extract.documents import (
    filter_requested_responses,
    explode_entries,
    get_listing_pages,
    parse_movie_documents,
    parse_person_documents,
)
from reelstar.plans.extract.runs import get_entries_to_load
from reelstar.scratch import stage
from reelstar.sources.payloads import (
    DETAIL,
    LISTING,
    PERSON,
    RECENCY_COLUMNS,
    REQUEST_KEY_COLUMNS,
    Payload,
)

# The initial attempt plus five retries.
MAX_ATTEMPTS = 6


def build_page_requests(runs: DataFrame) -> DataFrame:
    """Build requests for the pages that contain each run's first ``n`` entries."""
    return replicate_rows(
        runs.select("run_ts", page_count().alias("pages")), "pages", "request_key"
    ).drop("pages")


def build_id_requests(df: DataFrame, id_column: str) -> DataFrame:
    """Build one request per run and distinct non-null id."""
    return (
        df.where(isnotnull(id_column))
        .select("run_ts", col(id_column).alias("request_key"))
        .distinct()
    )


def plan_requests(
    manifest: DataFrame, listing: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return the ``url`` of every page, movie and person that each run needs within its row limit."""
    unlimited_run_pages = (
        listing.select(*REQUEST_KEY_COLUMNS)
        .join(manifest.where("n IS NULL"), "run_ts", "left_semi")
        .distinct()
    )
    entries = get_entries_to_load(manifest, get_listing_pages(listing), limited=True)
    movie_requests = stage(build_id_requests(entries, "id_pelicula"), "movie_requests")
    documents = parse_movie_documents(
        filter_requested_responses(detail, movie_requests, "request_key")
    )
    fetched_movies = documents.withColumnRenamed("id_pelicula", "request_key")
    requests_by_payload = {
        LISTING: build_page_requests(manifest).unionByName(unlimited_run_pages),
        DETAIL: movie_requests,
        PERSON: build_id_requests(
            fetched_movies.join(movie_requests, list(REQUEST_KEY_COLUMNS)),
            "id_director",
        ),
    }
    return union_all(
        requests.select(
            lit(payload.feed).alias("feed"),
            *REQUEST_KEY_COLUMNS,
            request_path(payload.feed).alias("url"),
        )
        for payload, requests in requests_by_payload.items()
    )


def count_request_attempts(responses: DataFrame) -> DataFrame:
    """Return the attempt count and latest status for each request."""
    return responses.groupBy(*REQUEST_KEY_COLUMNS).agg(
        count_distinct("response_id").alias("tries"),
        max_by("status", struct(*RECENCY_COLUMNS)).alias("last_status"),
    )


def get_finished_requests(payload: Payload, responses: DataFrame) -> DataFrame:
    """Return the requests that have a usable response or have exhausted their retries."""
    by_request = payload.parse(responses, fields=()).groupBy(*REQUEST_KEY_COLUMNS)
    is_finished = bool_or("usable") | (count_distinct("response_id") >= MAX_ATTEMPTS)
    return (
        by_request.agg(is_finished.alias("settled"))
        .where("settled")
        .select(*REQUEST_KEY_COLUMNS)
    )


def get_unanswered_requests(responses: Mapping[Payload, DataFrame]) -> DataFrame:
    """Return each run's page, movie and director requests that have no usable response."""
    pages = get_listing_pages(responses[LISTING])
    movies = stage(
        parse_movie_documents(responses[DETAIL]).select(
            "run_ts", "id_pelicula", "id_director"
        ),
        "movies",
    )
    unanswered_by_payload = {
        LISTING: pages.where("NOT answered").select(
            "run_ts", col("page").alias("request_key")
        ),
        DETAIL: _find_missing_responses(explode_entries(pages), movies, "id_pelicula"),
        PERSON: _find_missing_responses(
            movies, parse_person_documents(responses[PERSON]), "id_director"
        ),
    }
    return union_all(
        requests.join(
            count_request_attempts(responses[payload]),
            list(REQUEST_KEY_COLUMNS),
            "left",
        )
        .fillna({"tries": 0})
        .select(
            lit(payload.feed).alias("feed"),
            "*",
            (col("tries") >= MAX_ATTEMPTS).alias("exhausted"),
        )
        for payload, requests in unanswered_by_payload.items()
    )


def _find_missing_responses(
    source_df: DataFrame, documents: DataFrame, id_column: str
) -> DataFrame:
    return anti_join(
        build_id_requests(source_df, id_column),
        documents.withColumnRenamed(id_column, "request_key"),
        REQUEST_KEY_COLUMNS,
    )
