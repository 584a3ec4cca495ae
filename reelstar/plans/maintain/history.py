"""SCD Type 2 history of the movie dimension: every version of each movie with its validity period."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from reelstar.operators.keys import first_per_key, anti_join, union_all
from reelstar.operators.pruning import TimeRange, time_literal
from reelstar.scratch import Scratch
from reelstar.sources.warehouse import Rewritable, get_partition_values
from reelstar.tables import MOVIES, Table

HISTORY = Table(
    "movie_history",
    f"id_pelicula bigint, version_no int, {MOVIES.values_ddl}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, closed_on date",
    key=("id_pelicula", "version_no"),
    partition="closed_on",
)
# Versions are partitioned by the date they were closed. Open versions use this sentinel date.
OPEN_END_DATE = date.max
# Runs that have already been applied to the history.
HISTORY_RUNS = Table("movie_history_runs", "run_ts timestamp_ntz", key=("run_ts",))


def sightings(enriched: DataFrame) -> DataFrame:
    """Return one snapshot per movie and run, taken from the movie's first entry in that run."""
    entries = enriched.select("run_ts", "page", "pos", *MOVIES.columns)
    return first_per_key(entries, ["id_pelicula", "run_ts"], ["page", "pos"]).drop(
        "page", "pos"
    )


def get_history_before(history: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the history as of just before the run that started at ``run_ts``."""
    cutoff = time_literal(run_ts)
    valid_to_at_cutoff = when(col("valid_to") < cutoff, col("valid_to"))
    return history.where(col("valid_from") < cutoff).withColumn(
        "valid_to", valid_to_at_cutoff
    )


def apply_scd2_changes(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply later snapshots to the history, opening a new version whenever a movie's values change.

    Each movie's window partition holds its open version and at most one row per run.
    """
    window = Window.partitionBy("id_pelicula").orderBy("valid_from")
    values = struct(*MOVIES.values)
    candidates = union_all(
        [
            history.where("valid_to IS NULL"),
            snapshots.withColumnRenamed("run_ts", "valid_from"),
        ]
    )
    versions = candidates.withColumn(
        "differs", ~values.eqNullSafe(lag(values).over(window))
    ).where("differs")
    first_version_no = coalesce(first("version_no").over(window), lit(1))
    numbered = versions.withColumns(
        {
            "version_no": first_version_no + row_number().over(window) - 1,
            "valid_to": lead("valid_from").over(window),
        }
    )
    updated = history.where("valid_to IS NOT NULL").unionByName(
        numbered.select(*HISTORY.columns)
    )
    return updated.withColumn(
        "closed_on", coalesce(col("valid_to").cast("date"), time_literal(OPEN_END_DATE))
    )


def extend_history(enriched: DataFrame, warehouse: Rewritable) -> None:
    """Apply the runs in ``enriched`` that are not yet in the stored history.

    Versions that were closed before the day of the first new run are neither read nor rewritten.
    For a late-arriving run, the history is rolled back to that run and all later runs are
    replayed, so ``enriched`` must include those runs too.
    """
    for table in (HISTORY, HISTORY_RUNS):
        warehouse.create(table)
    applied_runs = warehouse.read(HISTORY_RUNS)
    with Scratch(warehouse.spark, "history") as scratch:
        snapshots = scratch.stage(sightings(enriched), "sightings")
        new_runs = anti_join(
            snapshots.select("run_ts").distinct(), applied_runs, HISTORY_RUNS.key
        )
        start_ts = TimeRange.of(new_runs, "run_ts").first
        if start_ts is None:
            return
        in_replay_range = col("run_ts") >= time_literal(start_ts)
        if not anti_join(
            applied_runs.where(in_replay_range), snapshots, HISTORY_RUNS.key
        ).isEmpty():
            raise ValueError(
                f"Run {start_ts} is older than the history's newest; give all runs from then on."
            )
        recent = warehouse.read(HISTORY).where(
            col("closed_on") >= time_literal(start_ts.date())
        )
        updated = apply_scd2_changes(
            get_history_before(recent, start_ts), snapshots.where(in_replay_range)
        )
        warehouse.replace(
            HISTORY, updated, cleared=get_partition_values(HISTORY, recent)
        )
        warehouse.append(HISTORY_RUNS, new_runs)
