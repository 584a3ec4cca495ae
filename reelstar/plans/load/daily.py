"""End-to-end scheduled job that fetches, lands and loads a run."""

from __future__ import annotations

from datetime import datetime

from reelstar.operators.pruning import TimeRange
from reelstar.plans.fetch.crawl import fetch_run
from reelstar.plans.load.incremental import DEFAULT_LIMIT, load_run
from reelstar.plans.load.recovery import MAX_RETRIES, RETRY_DELAY_SECONDS, with_retries
from reelstar.plans.load.retraction import finish_withdrawals
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.sources.service import Service, utc_now
from reelstar.sources.warehouse import Warehouse
from reelstar.tables import RUNS


def fetch_and_load(
    service: Service,
    landing: TableFolder,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    *,
    limit: int | None = DEFAULT_LIMIT,
    strict: bool = False,
    retries: int = MAX_RETRIES,
    delay: float = RETRY_DELAY_SECONDS,
) -> datetime:
    """Fetch and load a snapshot of the first ``limit`` listing entries, and return its run timestamp.

    ``run_ts`` defaults to the current UTC time and is set once, so a retry resumes the same run even after
    midnight. A retry sends only requests with no usable response and appends only missing rows.
    """
    run_ts = run_ts or utc_now()

    def run_attempt(workspace: Scratch) -> None:
        fetch_run(service, landing, run_ts, limit, retry_failed=True)
        finish_withdrawals(landing, warehouse)
        feed = landing.feed(
            landing.read(RUNS).where(TimeRange.at(run_ts).covers("run_ts"))
        )
        load_run(
            feed, warehouse, run_ts, limit=limit, strict=strict, workspace=workspace
        )

    with Scratch(warehouse.spark, "attempts") as workspace:
        with_retries(lambda: run_attempt(workspace), retries, delay)
    return run_ts
