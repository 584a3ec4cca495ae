"""Restate, backfill and repartition the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from reelstar.operators.copies import mark_matches
from reelstar.operators.pruning import prune_to_matching
from reelstar.plans.extract.star import get_current_rows
from reelstar.scratch import Scratch, stage
from reelstar.sources.warehouse import Rewritable, Warehouse
from reelstar.tables import FACTS, MEASURES, MOVIE_DAY_KEY


def restate_days(enriched: DataFrame, warehouse: Rewritable) -> DataFrame:
    """Upsert the facts from each day's last run, matching on movie and day regardless of director.

    Only the days in ``enriched`` are read and rewritten. Returns the ``action`` taken for each movie
    and day: 'replaced' or 'inserted'.
    """
    with Scratch(warehouse.spark, "restatement") as scratch:
        latest = scratch.stage(
            get_current_rows(FACTS, enriched, MOVIE_DAY_KEY).drop("run_ts"), "latest"
        )
        existing = prune_to_matching(warehouse.read(FACTS), latest, "id_tiempo")
        existing_keys = (
            existing.select(*MOVIE_DAY_KEY)
            .distinct()
            .withColumn("action", lit("replaced"))
        )
        actions = (
            latest.select(*MOVIE_DAY_KEY)
            .join(existing_keys, list(MOVIE_DAY_KEY), "left")
            .fillna("inserted")
        )
        actions = stage(actions, "restated")
        warehouse.replace(
            FACTS,
            existing.join(latest, list(MOVIE_DAY_KEY), "left_anti").unionByName(latest),
        )
    return actions


def get_fallback_details(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """For each listed movie missing details in a run, return the latest earlier details that include a director.

    The as-of join is a single window pass over each movie's runs, which avoids joining each gap to all older runs.
    """
    listed = (
        entries.where("id_pelicula IS NOT NULL")
        .select("run_ts", "id_pelicula")
        .distinct()
    )
    details = struct(
        col("run_ts").alias("detail_run_ts"), "id_director", *MEASURES
    ).alias("details")
    movie_runs = listed.join(
        movies.select("run_ts", "id_pelicula", details),
        ["run_ts", "id_pelicula"],
        "full",
    )
    valid_details = when(isnotnull("details.id_director"), col("details"))
    fallback = last(valid_details, ignorenulls=True).over(
        Window.partitionBy("id_pelicula").orderBy("run_ts")
    )
    gaps = movie_runs.withColumn("stand_in", fallback).where("details IS NULL")
    return gaps.select("run_ts", "id_pelicula", "stand_in.*")


def migrate_facts(facts: DataFrame, warehouse: Warehouse) -> None:
    """Copy facts, including duplicate rows, into the warehouse's date-partitioned table.

    Rows already written by an earlier, possibly incomplete, migration are skipped.
    """
    warehouse.create(FACTS)
    migrated = warehouse.read(FACTS)
    if not migrated.isEmpty():
        facts = mark_matches(FACTS.conform(facts), migrated, "moved").where("NOT moved")
    warehouse.append(FACTS, facts)


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling two copies of the fact table."""
    return facts.groupBy("id_tiempo").agg(
        count("*").alias("n_rows"),
        count_distinct("id_pelicula", "id_director").alias("n_keys"),
        F.sum("cant_votos").alias("votes"),
        F.sum("recaudacion").alias("revenue"),
    )
