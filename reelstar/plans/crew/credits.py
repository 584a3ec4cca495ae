"""Extract directors and collaborations from each movie's latest document that has a crew list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    explode,
    expr,
    isnotnull,
    row_number,
    transform,
)
from pyspark.sql.types import ArrayType, LongType

from reelstar.functions.fields import is_director
from reelstar.functions.json_values import cast_to_schema
from reelstar.operators.copies import repartition_for_fanout
from reelstar.operators.keys import first_per_key, last_per_key
from reelstar.sources.payloads import CREW_MEMBER, DETAIL, RECENCY_COLUMNS, succeeded

CREW = "doc.credits.crew"
DIRECTORS_PER_TASK = 16


def extract_directors(responses_df: DataFrame) -> DataFrame:
    """Return each movie's distinct directors, numbered from 1 in credit order, with the name on their first credit."""
    director_credits = cast_to_schema(
        F.filter(CREW, is_director), ArrayType(CREW_MEMBER)
    )
    movies_df = _get_latest_crews(
        responses_df,
        F.filter(director_credits, lambda member: member["id"].isNotNull()).alias(
            "credited"
        ),
    )
    credits_df = movies_df.selectExpr(
        "id_pelicula", "posexplode(credited) AS (place, credit)"
    ).selectExpr(
        "id_pelicula", "credit.id AS id_director", "credit.name AS nombre", "place"
    )
    director_number = row_number().over(
        Window.partitionBy("id_pelicula").orderBy("place")
    )
    first_credits_df = first_per_key(
        credits_df, ["id_pelicula", "id_director"], ["place"]
    )
    return first_credits_df.select(
        "id_pelicula", "id_director", director_number.alias("director_no"), "nombre"
    )


def extract_crews(responses_df: DataFrame) -> DataFrame:
    """Return the distinct ids of each movie's ``directors`` and of all its crew ``members``, including directors."""
    return _get_latest_crews(
        responses_df,
        _ids(F.filter(CREW, is_director)).alias("directors"),
        _ids(col(CREW)).alias("members"),
    )


def build_collaboration_edges(crews_df: DataFrame) -> DataFrame:
    """Build an edge from each director of a movie to every other member of its crew.

    Non-directors are not connected to each other. Crews with many directors are split into chunks
    and repartitioned before the edges are exploded.
    """
    chunk_starts = explode(expr(f"sequence(1, size(directors), {DIRECTORS_PER_TASK})"))
    chunks_df = crews_df.where("size(directors) > 0").withColumn("start", chunk_starts)
    return (
        repartition_for_fanout(
            chunks_df.select(
                F.slice("directors", col("start"), DIRECTORS_PER_TASK).alias(
                    "directors"
                ),
                "members",
            )
        )
        .select(explode("directors").alias("node"), "members")
        .select("node", explode("members").alias("neighbour"))
        .where("node != neighbour")
    )


def build_spanning_edges(crews_df: DataFrame) -> DataFrame:
    """Build edges from only one director per movie, which preserves connectivity with one edge per credit."""
    edges_df = crews_df.select(
        array_min("directors").alias("node"), explode("members").alias("neighbour")
    )
    return edges_df.where("node != neighbour")


def _get_latest_crews(responses_df: DataFrame, *columns: Column) -> DataFrame:
    order_cols = ("run_ts", *RECENCY_COLUMNS)
    with_crew_df = DETAIL.parse(
        responses_df.where(succeeded()), fields=["credits"]
    ).where(isnotnull(CREW))
    projected_df = with_crew_df.select(
        col("request_key").alias("id_pelicula"), *order_cols, *columns
    )
    return last_per_key(projected_df, ["id_pelicula"], order_cols).drop(*order_cols)


def _ids(members: Column) -> Column:
    return array_compact(
        array_distinct(
            transform(members, lambda member: cast_to_schema(member["id"], LongType()))
        )
    )
