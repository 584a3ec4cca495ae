"""Parse listing, movie and person responses into typed rows, one per request with a usable response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from reelstar.functions.fields import (
    birth_country,
    first_director,
    first_spoken_language,
    iso_date,
    release_year,
)
from reelstar.functions.json_values import cast_to_schema
from reelstar.operators.joins import prefilter_by_keys
from reelstar.sources.payloads import (
    DETAIL,
    LISTING,
    PERSON,
    RECENCY_COLUMNS,
    REQUEST_KEY_COLUMNS,
)
from reelstar.tables import UNKNOWN, UNKNOWN_RUNTIME

# Maps each numeric warehouse column to its source field in the movie document.
DETAIL_NUMERIC_FIELDS = {
    "prom_puntuacion": "vote_average",
    "cant_votos": "vote_count",
    "popularidad": "popularity",
    "recaudacion": "revenue",
    "presupuesto": "budget",
    "duracion": "runtime",
}


def get_page_states(responses_df: DataFrame) -> DataFrame:
    """Return one row per run and ``page``, with ``answered`` true if any attempt got a usable response."""
    grouped_pages = LISTING.parse(responses_df).groupBy(
        "run_ts", col("request_key").alias("page")
    )
    return grouped_pages.agg(bool_or("usable").alias("answered"))


def get_listing_pages(responses_df: DataFrame) -> DataFrame:
    """Like :func:`get_page_states`, but also return the ``entries`` of each page's latest usable response."""
    # An explicit not-null filter stays identical across plan branches, so they can reuse a single parse.
    parsed_df = LISTING.parse(
        responses_df.where("run_ts IS NOT NULL AND request_key IS NOT NULL")
    )
    attempts_df = parsed_df.select(
        "run_ts",
        col("request_key").alias("page"),
        LISTING.value("results").alias("entries"),
        when(col("usable"), struct(*RECENCY_COLUMNS)).alias("recency"),
    )
    pages_df = attempts_df.groupBy("run_ts", "page").agg(
        max_by("entries", "recency").alias("entries")
    )
    return pages_df.withColumn("answered", isnotnull("entries"))


def explode_entries(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per entry with its zero-based ``pos``, keeping the other page columns."""
    passthrough_cols = [
        column for column in pages_df.columns if column not in ("entries", "answered")
    ]
    entries_df = pages_df.select(
        *passthrough_cols, posexplode("entries").alias("pos", "entry")
    )
    return entries_df.select(
        *passthrough_cols,
        "pos",
        col("entry.id").alias("id_pelicula"),
        col("entry.title").alias("titulo"),
        release_year(col("entry.release_date")).alias("anio"),
        col("entry.vote_average").alias("puntuacion"),
    )


def filter_requested_responses(
    responses_df: DataFrame, requests_df: DataFrame, id_col: str
) -> DataFrame:
    """Prefilter responses to the runs and ids in ``requests_df`` before any parse or shuffle. May keep false positives."""
    return prefilter_by_keys(
        responses_df,
        requests_df.select("run_ts", col(id_col).alias("request_key")),
        *REQUEST_KEY_COLUMNS,
    )


def detail_numeric_columns(*columns: str) -> list[Column]:
    """Return expressions that read the given warehouse columns from a parsed movie document."""
    return [
        DETAIL.value(DETAIL_NUMERIC_FIELDS[column]).alias(column) for column in columns
    ]


def parse_movie_documents(responses_df: DataFrame) -> DataFrame:
    """Return one row per run and fetched movie, with six numeric fields, first spoken language and first director."""
    movies_df = DETAIL.answers(
        responses_df,
        *detail_numeric_columns(*DETAIL_NUMERIC_FIELDS),
        first_spoken_language(col("doc.spoken_languages")).alias("idioma_original"),
        first_director(col("doc.credits.crew")).alias("director"),
    )
    return movies_df.select(
        "run_ts",
        col("request_key").alias("id_pelicula"),
        *DETAIL_NUMERIC_FIELDS,
        "idioma_original",
        cast_to_schema(col("director.id"), LongType()).alias("id_director"),
        cast_to_schema(col("director.name"), StringType()).alias("nombre"),
    )


def extract_first_directors(responses_df: DataFrame) -> DataFrame:
    """Return the first director's id per run and fetched movie, extracting only the credits from each response body."""
    director_id = cast_to_schema(
        first_director(col("doc.credits.crew"))["id"], LongType()
    )
    movies_df = DETAIL.answers(
        responses_df, director_id.alias("id_director"), fields=["credits"]
    )
    return movies_df.withColumnRenamed("request_key", "id_pelicula")


def parse_person_documents(responses_df: DataFrame) -> DataFrame:
    """Return one row per run and fetched person, with date and country of birth."""
    people_df = PERSON.answers(
        responses_df,
        PERSON.value("birthday").alias("birthday"),
        PERSON.value("place_of_birth").alias("place"),
    )
    return people_df.select(
        "run_ts",
        col("request_key").alias("id_director"),
        iso_date(col("birthday")).alias("fecha_nacimiento"),
        birth_country(col("place")).alias("nacionalidad"),
    )


def unpivot_numeric_fields(responses_df: DataFrame) -> DataFrame:
    """Unpivot each fetched movie's six numeric fields into ``amount`` rows, with a ``sentinel`` if the key is missing."""
    fields = DETAIL_NUMERIC_FIELDS.values()
    movies_df = DETAIL.answers(
        responses_df,
        *(
            cast_to_schema(col(f"doc.{field}"), DoubleType()).alias(field)
            for field in fields
        ),
        *(isnull(f"doc.{field}").alias(f"{field}_absent") for field in fields),
    )
    field_structs = [
        struct(
            lit(field).alias("field"),
            col(field).alias("amount"),
            when(col(f"{field}_absent"), _sentinel(field)).alias("sentinel"),
        )
        for field in fields
    ]
    return movies_df.select(
        "run_ts", col("request_key").alias("id_pelicula"), inline(array(*field_structs))
    )


def _sentinel(field: str) -> str:
    return UNKNOWN_RUNTIME if field == "runtime" else UNKNOWN
