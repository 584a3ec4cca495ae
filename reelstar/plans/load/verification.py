"""Reconcile the stored facts against the landed feed without relying on load metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from reelstar.functions.fields import run_date
from reelstar.operators.keys import union_all
from reelstar.operators.pruning import prune_to_matching
from reelstar.plans.extract.enrichment import accepted, stage_valid_runs
from reelstar.scratch import Scratch, stage
from reelstar.sources.landing import Feed
from reelstar.sources.warehouse import Readable
from reelstar.tables import FACTS

STATES = ("confirmed", "missing", "differs", "unsourced")


def reconcile_facts(
    feed: Feed, warehouse: Readable, *, limited: bool = False
) -> DataFrame:
    """Return one row per fact key found in a valid run or stored for a valid run's day. The warehouse is not modified.

    Each row has the earliest source ``run_ts``, the counts of source rows (``offers``) and ``stored_rows``, and a
    ``state``: 'missing' if there is no stored row, 'unsourced' if there is no source row, 'confirmed' if every stored
    row matches a source row on all measures, and 'differs' otherwise. If ``limited``, only the first ``n`` entries of
    each run are used as source rows.

    Source and stored rows are unioned and aggregated rather than joined, which avoids a many-to-many fan-out when
    a key is duplicated on both sides.
    """
    with Scratch(warehouse.spark, "verification") as scratch:
        runs, span, validated = stage_valid_runs(feed, scratch, limited)
        stored = prune_to_matching(
            warehouse.read(FACTS),
            runs.select(run_date().alias("id_tiempo")),
            "id_tiempo",
            span.days(),
        )
        combined = union_all(
            [accepted(validated).select(*FACTS.columns, "run_ts"), stored]
        )
        version_counts = combined.groupBy(*FACTS.columns).agg(
            F.min("run_ts").alias("run_ts"),
            count("run_ts").alias("offers"),
            count_if(isnull("run_ts")).alias("stored_rows"),
        )
        state = (
            when(F.sum("stored_rows") == 0, "missing")
            .when(F.sum("offers") == 0, "unsourced")
            .when(F.min("offers") == 0, "differs")
            .otherwise("confirmed")
        )
        reconciled = version_counts.groupBy(*FACTS.key).agg(
            F.min("run_ts").alias("run_ts"),
            F.sum("offers").alias("offers"),
            F.sum("stored_rows").alias("stored_rows"),
            state.alias("state"),
        )
        return stage(reconciled, "reconciled")


def count_states_per_day(reconciled: DataFrame) -> DataFrame:
    """Count the keys in each reconciliation state per day."""
    counts = (count_if(col("state") == state).alias(state) for state in STATES)
    return reconciled.groupBy("id_tiempo").agg(*counts)
