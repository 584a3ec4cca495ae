"""Retry failed loads, and use fault injection to check that a load interrupted between appends can be restarted."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from reelstar.operators.keys import union_all
from reelstar.plans.load.incremental import load_runs
from reelstar.scratch import Scratch, checkpoint
from reelstar.sources.landing import Feed
from reelstar.sources.warehouse import Readable, Warehouse
from reelstar.tables import DIMENSIONS, STAR, Table

# Retry the daily job up to five times, three minutes apart.
MAX_RETRIES = 5
RETRY_DELAY_SECONDS = 180

log = logging.getLogger(__name__)
Result = TypeVar("Result")


def with_retries(
    job: Callable[[], Result],
    max_retries: int = MAX_RETRIES,
    delay: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Run ``job``, retrying on failure up to ``max_retries`` times with ``delay`` seconds between attempts."""
    for attempt in range(1, max_retries + 1):
        try:
            return job()
        except Exception as error:
            # Log only the exception type, since the message may contain a connection string.
            log.warning(
                "Attempt %d failed with %s; retrying in %g s.",
                attempt,
                type(error).__name__,
                delay,
            )
            time.sleep(delay)
    return job()


class SimulatedLoadFailure(RuntimeError):
    """Raised by fault injection to interrupt a load."""


class FaultInjectingWarehouse:
    """A warehouse wrapper that raises immediately after appending to the ``fail_after`` table."""

    def __init__(self, warehouse: Warehouse, fail_after: Table | None):
        self.spark = warehouse.spark
        self.exists = warehouse.exists
        self.create = warehouse.create
        self.read = warehouse.read
        self.delete = warehouse.delete
        self._warehouse = warehouse
        self._stop_after = fail_after

    def append(self, table: Table, df: DataFrame) -> None:
        self._warehouse.append(table, df)
        if table == self._stop_after:
            raise SimulatedLoadFailure(f"Stopped after appending to {table.name}.")


def simulate_restarts(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Inject a failure after each dimension in turn, retry until the load completes, then rerun it once.

    Attempts share only the feed and persisted state: the tables, the load metadata and the parsed entries.
    Returns the size of each table after each ``attempt``.
    """
    failure_points = iter(DIMENSIONS)
    table_sizes: list[DataFrame] = []

    def run_attempt(workspace: Scratch) -> None:
        try:
            load_runs(
                feed,
                FaultInjectingWarehouse(warehouse, next(failure_points, None)),
                workspace=workspace,
            )
        finally:
            table_sizes.append(checkpoint(get_table_sizes(warehouse)))

    with Scratch(warehouse.spark, "attempts") as workspace:
        while len(table_sizes) < len(DIMENSIONS) + 2:
            with_retries(lambda: run_attempt(workspace), delay=0)
    return union_all(
        df.select(lit(attempt).alias("attempt"), "*")
        for attempt, df in enumerate(table_sizes, 1)
    )


def get_table_sizes(warehouse: Readable) -> DataFrame:
    """Return the row count and distinct key count of each star schema table."""
    return union_all(
        _count_rows_and_keys(table, warehouse.read(table)) for table in STAR
    )


def _count_rows_and_keys(table: Table, df: DataFrame) -> DataFrame:
    """Count rows and exact distinct keys using bitmaps, so up to 64 days of a movie's facts shuffle as one long.

    Keys containing a null are excluded from the distinct count.
    """
    *key_prefix, last_column = table.key
    ordinal = (
        f"unix_date({last_column})"
        if table.types[last_column] == "date"
        else last_column
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    bitmaps = df.groupBy(*key_prefix, expr(f"shiftright({ordinal}, 6)")).agg(
        count("*").alias("n_rows"),
        expr(
            f"bit_or(IF({key_not_null}, shiftleft(1L, int({ordinal} & 63)), 0))"
        ).alias("bits"),
    )
    return bitmaps.agg(
        lit(table.name).alias("table_name"),
        expr("coalesce(sum(n_rows), 0)").alias("n_rows"),
        expr("coalesce(sum(bit_count(bits)), 0)").alias("n_keys"),
    )
