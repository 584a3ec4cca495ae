"""Track the load state of each run in a warehouse.

There are no multi-table transactions, so each load attempt writes a start record first and a completion record
last. A run counts as loaded only if its latest start has a completion, regardless of what the other tables
contain. Withdrawals record their start and completion in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelstar.operators.keys import anti_join, union_all
from reelstar.operators.pruning import materialize_with_range
from reelstar.sources.landing import Feed
from reelstar.sources.payloads import PAYLOADS
from reelstar.sources.warehouse import Warehouse, append_missing, read_if_present
from reelstar.tables import COMPLETIONS, RUNS, STARTS, WITHDRAWALS, Table

NEW = "new"
STOPPED = "stopped"
LOADED = "loaded"
WITHDRAWING = "withdrawing"
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class Journal:
    """A point-in-time snapshot of a warehouse's load and withdrawal records.

    ``runs`` has one row per attempted run: its ``state``, the ``attempt`` and ``row_limit`` of its latest start,
    and the counts and ``message`` of its latest completion, if any.
    """

    warehouse: Warehouse
    runs: DataFrame
    last_start: int
    next_attempt: int

    @classmethod
    def of(cls, warehouse: Warehouse) -> Journal:
        starts, completions, withdrawals = (
            read_if_present(warehouse, table)
            for table in (STARTS, COMPLETIONS, WITHDRAWALS)
        )
        completion_columns = [
            column for column in COMPLETIONS.columns if column not in STARTS.columns
        ]
        records = {
            "start": starts.select("run_ts", struct("attempt", "row_limit")),
            "end": completions.select(
                "run_ts", struct(col("attempt").alias("completed"), *completion_columns)
            ),
            "is_out": withdrawals.select("run_ts", col("state") == WITHDRAWN),
        }
        latest = union_all(
            df.toDF("run_ts", record_type) for record_type, df in records.items()
        ).groupBy("run_ts")
        state = (
            when(col("is_out"), WITHDRAWN)
            .when(~col("is_out"), WITHDRAWING)
            .when(col("end.completed") >= col("start.attempt"), LOADED)
            .otherwise(STOPPED)
        )
        latest = latest.agg(
            *(F.max(record_type).alias(record_type) for record_type in records)
        )
        runs, _ = materialize_with_range(
            latest.select("run_ts", state.alias("state"), "start.*", "end.*")
        )
        attempt_numbers = [
            (0, 0),
            *runs.select("attempt", "completed").fillna(0).collect(),
        ]
        return cls(
            warehouse,
            runs.drop("completed"),
            max(attempt_numbers)[0],
            1 + max(map(max, attempt_numbers)),
        )

    def in_state(self, *states: str) -> DataFrame:
        return self.runs.where(col("state").isin(*states))

    def named(self, *states: str) -> list[datetime]:
        """Return the timestamps of the runs in any of ``states``, oldest first."""
        return sorted(
            run.run_ts for run in self.in_state(*states).select("run_ts").collect()
        )

    def without_withdrawn(self, runs: DataFrame) -> DataFrame:
        return anti_join(runs, self.in_state(WITHDRAWING, WITHDRAWN), RUNS.key)

    def with_widest_limits(self, manifest: DataFrame) -> DataFrame:
        """Add each run's ``state``, and raise its ``n`` to the previous attempt's row limit if that is higher.

        Each attempt then covers all entries of earlier attempts, so it can finish their work and revalidate their rejects.
        """
        joined = manifest.join(
            self.runs.select("run_ts", "state", "row_limit"), "run_ts", "left"
        )
        both_limited = isnotnull("n") & isnotnull("row_limit")
        max_limit = when(isnull("state") | both_limited, greatest("n", "row_limit"))
        return joined.withColumn("n", max_limit).drop("row_limit")

    def standing(self, manifest: DataFrame) -> DataFrame:
        """Return the non-withdrawn runs, each with an ``n`` that covers all of its loaded entries."""
        return self.with_widest_limits(self.without_withdrawn(manifest)).drop("state")

    def with_work_left(self, runs: DataFrame, inserts: DataFrame) -> DataFrame:
        """Filter out loaded ``runs`` that have no ``inserts`` and whose response and entry counts have not increased.

        This preserves a run's rejects and counts even if its responses have since been purged from the feed.
        """
        completed = self.in_state(LOADED).selectExpr(
            "run_ts", "responses AS seen", "entries AS taken"
        )
        unchanged = runs.join(completed, "run_ts").where(
            "responses <= seen AND entries <= taken"
        )
        return anti_join(runs, anti_join(unchanged, inserts, RUNS.key), RUNS.key)

    def status(self, feed: Feed) -> DataFrame:
        """Return the manifest with the load status of each run's first ``n`` entries, without reading response bodies.

        Adds the run's ``state``, the ``row_limit`` of its latest attempt, the ``new_responses`` and ``entries_left``
        since its latest completion, and whether any of these makes it ``pending``.
        """
        response_counts = (
            count_landed_responses(feed)
            .groupBy("run_ts")
            .agg(F.sum("responses").alias("landed"))
        )
        runs = feed.runs.join(self.runs, "run_ts", "left").join(
            response_counts, "run_ts", "left"
        )
        run_status = runs.fillna({"state": NEW, "landed": 0}).select(
            *feed.runs.columns,
            "state",
            "row_limit",
            expr("greatest(landed - coalesce(responses, 0), 0)").alias("new_responses"),
            expr("greatest(least(n, listed), entries) - entries").alias("entries_left"),
        )
        is_stale = (col("state") == LOADED) & expr(
            "new_responses > 0 OR entries_left > 0"
        )
        return run_status.withColumn(
            "pending", col("state").isin(NEW, STOPPED) | is_stale
        )

    def record_start(self, runs: DataFrame) -> None:
        self._record(STARTS, runs.withColumnRenamed("n", "row_limit"))

    def record_completion(self, notices: DataFrame) -> None:
        self._record(COMPLETIONS, notices)

    def record_withdrawal(self, runs: DataFrame, state: str) -> None:
        append_missing(
            self.warehouse,
            WITHDRAWALS,
            runs.select("run_ts", lit(state).alias("state")),
        )

    def _record(self, table: Table, runs: DataFrame) -> None:
        self.warehouse.create(table)
        self.warehouse.append(table, runs.withColumn("attempt", lit(self.next_attempt)))


def count_landed_responses(feed: Feed) -> DataFrame:
    """Return partial ``responses`` counts that sum to the number of landed responses per ``run_ts``.

    Responses dropped by archiving are included, so the total increases even when a retry replaces a failed
    response, and loads can switch between a feed and its archive.
    """
    retained = union_all(
        feed.responses(payload).selectExpr("run_ts", "1L AS responses")
        for payload in PAYLOADS
    )
    return retained if feed.dropped is None else retained.union(feed.dropped)
