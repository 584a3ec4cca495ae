"""Schemas, parsing and validation for the catalogue service's three payload types."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from reelstar.functions.json_values import to_variant_ddl, cast_to_schema
from reelstar.operators.documents import with_json_object
from reelstar.operators.keys import last_per_key
from reelstar.tables import RAW_DETAIL, RAW_LISTING, RAW_PERSON, Table

HTTP_OK = 200
HTTP_THROTTLED = 429

# The columns that identify a request, and those that order its responses from oldest to newest.
REQUEST_KEY_COLUMNS = ("run_ts", "request_key")
RECENCY_COLUMNS = ("fetched_ts", "response_id")
# Column order for grouping by request. Sorting is faster when the leading column has high cardinality.
REQUEST_KEY_COLUMNS_REVERSED = REQUEST_KEY_COLUMNS[::-1]

LISTED_MOVIE = (
    StructType()
    .add("id", LongType())
    .add("title", StringType())
    .add("release_date", StringType())
    .add("vote_average", DoubleType())
)
CREW_MEMBER = (
    StructType()
    .add("id", LongType())
    .add("name", StringType())
    .add("job", StringType())
)

LISTING_SCHEMA = StructType().add("results", ArrayType(LISTED_MOVIE))
DETAIL_SCHEMA = (
    StructType()
    .add("popularity", DoubleType())
    .add("budget", DoubleType())
    .add("revenue", DoubleType())
    .add("vote_count", IntegerType())
    .add("vote_average", DoubleType())
    .add("runtime", IntegerType())
    .add("spoken_languages", ArrayType(StructType().add("name", StringType())))
    .add("credits", StructType().add("crew", ArrayType(CREW_MEMBER)))
)
PERSON_SCHEMA = (
    StructType().add("birthday", StringType()).add("place_of_birth", StringType())
)


def succeeded() -> Column:
    """Return a predicate for HTTP status 200 that never evaluates to null."""
    return expr(f"status <=> {HTTP_OK}")


@dataclass(frozen=True, eq=False)
class Payload:
    """A payload type. A response is usable if its body is a JSON object with the ``required`` field."""

    feed: str
    table: Table
    schema: StructType
    required: str | None = None

    def parse(
        self, responses: DataFrame, fields: Collection[str] | None = None
    ) -> DataFrame:
        """Parse response bodies into a ``doc`` column and add a ``usable`` flag.

        ``doc`` is null unless the request succeeded and returned a JSON object. It contains the given
        top-level ``fields`` (default: all in the schema). Its scalars are variants; read them with :meth:`value`.
        """
        selected_fields = [
            field
            for field in self.schema
            if fields is None or field.name in (*fields, self.required)
        ]
        body = when(succeeded(), col("body"))
        parsed_df = with_json_object(
            responses, "doc", body, to_variant_ddl(StructType(selected_fields))
        )
        return parsed_df.withColumn(
            "usable", isnotnull(f"doc.{self.required}" if self.required else "doc")
        )

    def value(self, field: str) -> Column:
        """Cast a top-level field of ``doc`` to its declared type; return null if missing, null or of another type."""
        return cast_to_schema(col(f"doc.{field}"), self.schema[field].dataType)

    def answers(
        self,
        responses: DataFrame,
        *columns: Column | str,
        fields: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the latest usable response per request, with ``columns`` computed from its ``fields``.

        The columns are projected before deduplication to avoid shuffling response bodies.
        """
        usable_df = self.parse(responses.where(succeeded()), fields).where("usable")
        attempts = usable_df.select(*REQUEST_KEY_COLUMNS, *RECENCY_COLUMNS, *columns)
        return (
            last_per_key(attempts, REQUEST_KEY_COLUMNS_REVERSED, RECENCY_COLUMNS)
            .select(*attempts.columns)
            .drop(*RECENCY_COLUMNS)
        )


LISTING = Payload("listing", RAW_LISTING, LISTING_SCHEMA, required="results")
DETAIL = Payload("detail", RAW_DETAIL, DETAIL_SCHEMA)
PERSON = Payload("person", RAW_PERSON, PERSON_SCHEMA, required="birthday")
PAYLOADS = (LISTING, DETAIL, PERSON)
