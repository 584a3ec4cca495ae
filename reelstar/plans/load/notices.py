"""Build and read notices, the per-run summaries of a successful load.

A notice is part of the run's completion record, which is written last, so an interrupted load produces none.
Its counts are the run's totals. If a later load or a withdrawal changes them, a new notice supersedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    sort_array,
    when,
)

from reelstar.operators.pruning import materialize_with_range
from reelstar.plans.load.journal import LOADED, STOPPED, Journal
from reelstar.sources.warehouse import Warehouse, read_if_present
from reelstar.tables import DATES, DIRECTORS, FACTS, MOVIES, REJECTS

NEW_ROW_COLUMNS = {
    "new_movies": MOVIES,
    "new_directors": DIRECTORS,
    "new_dates": DATES,
    "new_facts": FACTS,
}
COUNT_COLUMNS = ("entries", "rejected", *NEW_ROW_COLUMNS)


def pivot_insert_counts(audit: DataFrame) -> DataFrame:
    """Pivot the audit to one row per run, with an insert count column per table."""
    counts = (
        F.sum(when(col("table_name") == table.name, col("rows_inserted"))).alias(name)
        for name, table in NEW_ROW_COLUMNS.items()
    )
    return audit.groupBy("run_ts").agg(*counts)


def with_notices(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Add audit insert counts and a summary ``message`` to ``runs``, which must have ``entries`` and ``rejected``."""
    counts_template = ", ".join(
        f"{name.replace('_', ' ')} %d" for name in COUNT_COLUMNS
    )
    message = format_string(
        f"Loaded run %s: {counts_template}",
        col("run_ts").cast("string"),
        *COUNT_COLUMNS,
    )
    return (
        runs.drop(*NEW_ROW_COLUMNS)
        .join(pivot_insert_counts(audit), "run_ts")
        .withColumn("message", message)
    )


def read_notices(warehouse: Warehouse) -> DataFrame:
    """Read the latest notice for each run that has been loaded and not withdrawn."""
    runs = Journal.of(warehouse).in_state(LOADED, STOPPED)
    return runs.where("message IS NOT NULL").select("run_ts", *COUNT_COLUMNS, "message")


def announcements(runs: DataFrame, warehouse: Warehouse) -> list[str]:
    """Format the stored notices for ``runs`` as human-readable lines, oldest first, with reject counts by reason."""
    notices, span = materialize_with_range(
        read_notices(warehouse).join(runs, "run_ts", "left_semi")
    )
    rejects = read_if_present(warehouse, REJECTS).where(span.days().covers("id_tiempo"))
    reason_counts = rejects.groupBy("run_ts", "reason").agg(
        concat_ws(" ", "reason", count("*")).alias("counted")
    )
    reasons = reason_counts.groupBy("run_ts").agg(
        array_join(sort_array(collect_list("counted")), ", ").alias("why")
    )
    rows = sorted(
        notices.join(reasons, "run_ts", "left")
        .select("run_ts", "message", "why")
        .collect()
    )
    return [
        f"{message} (rejected as {reject_summary})" if reject_summary else message
        for _, message, reject_summary in rows
    ]
