"""Detect duplicate listing entries within a run and rank changes between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, struct, when

from reelstar.operators.calendars import build_timeline
from reelstar.scratch import stage


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Find movies duplicated within a run, with their number of ``versions`` and first entry, which loads prefer."""
    first_entry = struct(
        col("page").alias("first_page"), col("pos").alias("first_pos"), "puntuacion"
    )
    entry_stats = (
        entries.where("id_pelicula IS NOT NULL")
        .groupBy("run_ts", "id_pelicula")
        .agg(
            count("*").alias("entries"),
            count_distinct("page").alias("pages"),
            count_distinct(struct("titulo", "anio", "puntuacion")).alias("versions"),
            F.min(first_entry).alias("first"),
        )
    )
    return entry_stats.where("entries > 1").select("*", "first.*").drop("first")


def compute_rank_changes(ranked_entries: DataFrame) -> DataFrame:
    """Compare each movie's best ``list_rank`` in a run with its best rank in the previous non-empty run."""
    ranks = stage(
        ranked_entries.groupBy("run_ts", "id_pelicula").agg(
            F.min("list_rank").alias("list_rank")
        ),
        "ranks",
    )
    rank_timeline = ranks.where("id_pelicula IS NOT NULL").join(
        build_timeline(ranks, "run_ts"), "run_ts"
    )
    current = rank_timeline.where("previous IS NOT NULL").selectExpr(
        "run_ts", "id_pelicula", "previous AS previous_run_ts", "list_rank"
    )
    previous = rank_timeline.where("next IS NOT NULL").selectExpr(
        "next AS run_ts",
        "id_pelicula",
        "run_ts AS previous_run_ts",
        "list_rank AS previous_rank",
    )
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("list_rank"), "left")
        .when(expr("list_rank < previous_rank"), "up")
        .when(expr("list_rank > previous_rank"), "down")
        .otherwise("same")
    )
    return current.join(
        previous, ["run_ts", "id_pelicula", "previous_run_ts"], "full"
    ).withColumn("movement", movement)
