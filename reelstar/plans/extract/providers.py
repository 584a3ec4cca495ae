"""Extract watch providers from movie documents. Providers are not part of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, inline
from pyspark.sql.types import StringType

from reelstar.functions.json_values import cast_to_schema
from reelstar.operators.documents import with_json_object
from reelstar.operators.keys import last_per_key
from reelstar.sources.payloads import RECENCY_COLUMNS, succeeded

# Provider lists keyed by country, then by offer type (e.g. 'rent').
PROVIDERS_SCHEMA = "struct<`watch/providers`:struct<results:map<string,map<string,array<struct<name:variant>>>>>>"


def get_latest_watch_offers(responses: DataFrame) -> DataFrame:
    """Return one row per movie, country, offer type and named provider, from each movie's latest document with providers."""
    recency_order = ("run_ts", *RECENCY_COLUMNS)
    parsed = with_json_object(
        responses.where(succeeded()), "doc", col("body"), PROVIDERS_SCHEMA
    )
    provider_results = parsed.selectExpr(
        "request_key AS id_pelicula", *recency_order, "doc.`watch/providers`.results"
    )
    return (
        last_per_key(
            provider_results.where("results IS NOT NULL"),
            ["id_pelicula"],
            recency_order,
        )
        .select("*", explode("results").alias("country", "kinds"))
        .select("*", explode("kinds").alias("kind", "providers"))
        .select("*", inline("providers"))
        .select(
            "id_pelicula",
            "country",
            "kind",
            cast_to_schema(col("name"), StringType()).alias("provider"),
            "run_ts",
        )
        .where("provider IS NOT NULL")
        .distinct()
    )
