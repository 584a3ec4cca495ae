"""Data quality checks on raw responses: fetch failures, unusable bodies and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    octet_length,
    posexplode,
    transform_values,
    when,
)
from pyspark.sql.types import AtomicType, DataType, LongType, StringType

from reelstar.functions.fields import first_director, iso_date, release_year
from reelstar.functions.json_values import json_kind, cast_to_schema
from reelstar.operators.documents import with_json_object
from reelstar.operators.keys import union_all
from reelstar.scratch import stage
from reelstar.sources.payloads import (
    DETAIL,
    LISTED_MOVIE,
    LISTING,
    REQUEST_KEY_COLUMNS,
    Payload,
    succeeded,
)
from reelstar.sources.warehouse import Warehouse, append_missing
from reelstar.tables import RAW_LISTING, Table

QUARANTINE = Table(
    "payload_quarantine",
    f"feed string, {RAW_LISTING.ddl}, reason string",
    key=("feed", *REQUEST_KEY_COLUMNS, "response_id"),
)
FIELD_KINDS = ("null", "number", "text", "other")
DATE_PARSERS = {"release_date": release_year, "birthday": iso_date}


def union_responses(responses_by_payload: Mapping[Payload, DataFrame]) -> DataFrame:
    """Union the responses of several feeds, adding a ``feed`` column to identify the source."""
    return union_all(
        df.withColumn("feed", lit(payload.feed))
        for payload, df in responses_by_payload.items()
    )


def find_unusable_responses(payload: Payload, responses: DataFrame) -> DataFrame:
    """Return the distinct unusable responses with their raw body and the first matching ``reason``."""
    reason = (
        when(isnull("status"), "no_answer")
        .when(~succeeded(), "http_error")
        .when(isnull("doc"), "not_object")
        .otherwise("missing_field")
    )
    unusable = payload.parse(responses, fields=()).where("NOT usable")
    return unusable.select(*responses.columns, reason.alias("reason")).distinct()


def quarantine_responses(
    responses_by_payload: Mapping[Payload, DataFrame], warehouse: Warehouse
) -> None:
    """Append unusable responses to the quarantine table, skipping those already present."""
    unusable = {
        payload: find_unusable_responses(payload, df)
        for payload, df in responses_by_payload.items()
    }
    append_missing(warehouse, QUARANTINE, union_responses(unusable))


def compute_fetch_statistics(responses: DataFrame) -> DataFrame:
    """Compute volume, duplicates, failures and duration per feed and run, without shuffling response bodies."""
    body_bytes = coalesce(octet_length("body"), lit(0)).alias("body_bytes")
    deduplicated = responses.groupBy(
        "feed", *REQUEST_KEY_COLUMNS, "response_id", "fetched_ts", "status", body_bytes
    ).count()
    request_stats = deduplicated.groupBy("feed", *REQUEST_KEY_COLUMNS).agg(
        count("*").alias("responses"),
        F.sum(col("count") - 1).alias("copies"),
        count_if(~succeeded()).alias("failed"),
        F.sum("body_bytes").alias("body_bytes"),
        F.min("fetched_ts").alias("first_ts"),
        F.max("fetched_ts").alias("last_ts"),
    )
    return request_stats.groupBy("feed", "run_ts").agg(
        F.sum("responses").alias("responses"),
        F.sum("copies").alias("copies"),
        count("*").alias("requests"),
        F.sum("failed").alias("failed"),
        count_if(expr("failed = responses")).alias("unanswered"),
        F.sum("body_bytes").alias("body_bytes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def profile_field_types(responses: DataFrame) -> DataFrame:
    """Count each run's documents by JSON type for every top-level field ever seen in the feed."""
    parsed = with_json_object(
        responses.where(succeeded()), "doc", col("body"), "map<string,variant>"
    )
    field_types = map_entries(
        transform_values("doc", lambda _, value: json_kind(value))
    ).alias("shape")
    documents = (
        parsed.where("doc IS NOT NULL")
        .select("feed", "run_ts", "response_id", field_types)
        .distinct()
    )
    schema_counts = stage(
        documents.groupBy("feed", "run_ts", "shape").agg(count("*").alias("documents")),
        "shapes",
    )

    type_counts = (
        schema_counts.select("*", inline("shape").alias("field", "kind"))
        .groupBy("feed", "run_ts", "field")
        .agg(
            *(
                expr(f"sum(documents) FILTER (WHERE kind = '{kind}') AS n_{kind}")
                for kind in FIELD_KINDS
            )
        )
    )
    run_totals = schema_counts.groupBy("feed", "run_ts").agg(
        F.sum("documents").alias("documents")
    )
    expected_fields = run_totals.join(
        type_counts.select("feed", "field").distinct(), "feed"
    )
    count_columns = [f"n_{kind}" for kind in FIELD_KINDS]
    return (
        expected_fields.join(type_counts, ["feed", "run_ts", "field"], "left")
        .fillna(0)
        .selectExpr(
            "feed",
            "run_ts",
            "field",
            f"documents - ({' + '.join(count_columns)}) AS n_absent",
            *count_columns,
        )
    )


def count_unreadable_values(payload: Payload, responses: DataFrame) -> DataFrame:
    """Count non-null source values (``sent``) and those the load casts to null, per run and field.

    Casts fail on JSON type mismatches, numeric overflow and unparseable dates. These rarely cause an
    entry to be rejected, so they would otherwise go unnoticed. Nested fields are checked only if they
    are loaded: the first director's id and name, and the first language's name.
    """
    documents = payload.parse(responses.where(succeeded())).where("usable")
    if payload is LISTING:
        documents = documents.select(
            "run_ts", "response_id", posexplode("doc.results").alias("pos", "doc")
        )
        scalar_fields = LISTED_MOVIE.fields
    else:
        documents = documents.withColumn("pos", lit(0))
        scalar_fields = [
            field for field in payload.schema if isinstance(field.dataType, AtomicType)
        ]
    casts = {
        field.name: (col(f"doc.{field.name}"), field.dataType)
        for field in scalar_fields
    }
    if payload is DETAIL:
        documents = documents.withColumn(
            "director", first_director(col("doc.credits.crew"))
        )
        casts |= {
            "director_id": (col("director.id"), LongType()),
            "director_name": (col("director.name"), StringType()),
            "language_name": (get("doc.spoken_languages", 0)["name"], StringType()),
        }
    failure_flags = documents.select(
        "run_ts",
        "response_id",
        "pos",
        *(_is_cast_failure(name, *casts[name]) for name in casts),
    )
    return (
        failure_flags.distinct()
        .unpivot("run_ts", list(casts), "field", "lost")
        .groupBy(lit(payload.feed).alias("feed"), "run_ts", "field")
        .agg(count("lost").alias("sent"), count_if("lost").alias("unreadable"))
    )


def _is_cast_failure(field_name: str, value: Column, target_type: DataType) -> Column:
    cast_value = cast_to_schema(value, target_type)
    if field_name in DATE_PARSERS:
        cast_value = DATE_PARSERS[field_name](cast_value)
    return when(value.isNotNull() & ~is_variant_null(value), cast_value.isNull()).alias(
        field_name
    )
