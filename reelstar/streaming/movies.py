"""Detect newly listed movies and track each movie's latest measures as responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from reelstar.operators.keys import last_per_key, anti_join
from reelstar.plans.extract.documents import (
    DETAIL_NUMERIC_FIELDS,
    detail_numeric_columns,
    explode_entries,
)
from reelstar.sources.payloads import DETAIL, LISTING, RECENCY_COLUMNS
from reelstar.streaming.repeats import deduplicate_stream
from reelstar.streaming.upserts import UpsertTable
from reelstar.tables import FACTS, MEASURES, MOVIES, Table

CURRENT_DETAILS = Table(
    "current_details",
    f"id_pelicula bigint, run_ts timestamp_ntz, fetched_ts timestamp_ntz, response_id bigint, {FACTS.values_ddl}",
    key=MOVIES.key,
)
ANNOUNCEMENTS = Table(
    "new_movies",
    "id_pelicula bigint, run_ts timestamp_ntz, titulo string",
    key=MOVIES.key,
)


def parse_listing_responses(listing: DataFrame) -> DataFrame:
    """Extract the listing entries with a non-null movie ID.

    All usable responses are included because a stream cannot know which attempt will be the last.
    """
    pages = LISTING.parse(listing).select(
        "response_id", "run_ts", LISTING.value("results").alias("entries")
    )
    return explode_entries(pages).where("id_pelicula IS NOT NULL")


def parse_detail_measures(detail: DataFrame) -> DataFrame:
    """Extract the four measures from every usable detail response."""
    return (
        DETAIL.parse(
            detail, fields=[DETAIL_NUMERIC_FIELDS[measure] for measure in MEASURES]
        )
        .where("usable")
        .select(
            col("request_key").alias("id_pelicula"),
            "run_ts",
            *RECENCY_COLUMNS,
            *detail_numeric_columns(*MEASURES),
        )
    )


def announce_new_movies(
    listing: DataFrame, existing_movies: DataFrame, path: str
) -> DataStreamWriter:
    """Append the first occurrence of each listed movie not in ``existing_movies`` to Parquet files at ``path``."""
    entries = ANNOUNCEMENTS.conform(parse_listing_responses(listing))
    new_movies = anti_join(
        deduplicate_stream(entries, MOVIES.key), existing_movies, MOVIES.key
    )
    return new_movies.writeStream.format("parquet").option("path", path)


def track_current_details(detail: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert each movie's latest response with at least one non-null measure. State is one row per movie."""
    measures_df = parse_detail_measures(detail).dropna(how="all", subset=list(MEASURES))
    latest_df = last_per_key(measures_df, MOVIES.key, ["run_ts", *RECENCY_COLUMNS])
    return latest_df.writeStream.outputMode("update").foreachBatch(table.upsert)
