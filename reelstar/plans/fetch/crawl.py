"""Fetch runs in three dependent stages: listing pages, movie details and director details."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from reelstar.operators.keys import anti_join
from reelstar.operators.pruning import TimeRange, time_literal
from reelstar.plans.extract.documents import extract_first_directors, get_listing_pages
from reelstar.plans.extract.runs import get_first_n_entries
from reelstar.plans.fetch.requests import (
    build_id_requests,
    build_page_requests,
    get_finished_requests,
)
from reelstar.scratch import Scratch
from reelstar.sources.landing import Feed, TableFolder
from reelstar.sources.payloads import (
    DETAIL,
    LISTING,
    PAYLOADS,
    PERSON,
    REQUEST_KEY_COLUMNS,
    Payload,
)
from reelstar.sources.revisions import list_partition_folders
from reelstar.sources.service import (
    RecordedService,
    Service,
    utc_now,
    with_response_ids,
)
from reelstar.sources.warehouse import append_missing
from reelstar.tables import RUNS


def crawl(
    runs: DataFrame,
    service: Service,
    landing: TableFolder,
    *,
    retry_failed: bool = False,
) -> None:
    """Fetch the data for ``runs`` (``run_ts``, ``n``) from ``service``, sending one request per run and key.

    Each stage is landed and read back before the next is planned, so re-evaluating a plan never
    calls the service again. A run is added to the manifest only after its third stage.

    A restart skips requests that already have a landed response. With ``retry_failed``, requests with
    no usable response are retried up to the attempt limit, even for finished runs.
    """
    for table in (RUNS, *(payload.table for payload in PAYLOADS)):
        landing.create(table)
    if not retry_failed:
        runs = anti_join(runs, landing.read(RUNS), RUNS.key)
    with Scratch(landing.spark, "crawl") as scratch:
        runs = scratch.stage(runs.select("run_ts", "n"), "runs")
        span = TimeRange.of(runs, "run_ts")
        if not span:
            return
        fetch = partial(_fetch_stage, service, landing, span, retry_failed)
        pages = fetch(
            LISTING,
            build_page_requests(runs).unionByName(
                service.all_pages(runs.where("n IS NULL"))
            ),
        )
        details = fetch(
            DETAIL,
            build_id_requests(
                get_first_n_entries(get_listing_pages(pages), runs), "id_pelicula"
            ),
        )
        fetch(
            PERSON,
            build_id_requests(
                extract_first_directors(details).join(runs, "run_ts"), "id_director"
            ),
        )
        append_missing(
            landing, RUNS, runs.withColumn("landed_ts", time_literal(utc_now()))
        )


def fetch_run(
    service: Service,
    landing: TableFolder,
    run_ts: datetime,
    limit: int | None,
    *,
    retry_failed: bool = False,
) -> None:
    """Crawl the first ``limit`` listing entries for the run that started at ``run_ts``."""
    run = landing.spark.range(1).select(
        time_literal(run_ts).alias("run_ts"), lit(limit).cast("int").alias("n")
    )
    crawl(run, service, landing, retry_failed=retry_failed)


def crawl_recording(recorded_feed: Feed) -> TableFolder:
    """Replay a feed's finished runs from their recorded responses into a scratch directory, with no row limit."""
    spark = recorded_feed.runs.sparkSession
    landing = TableFolder(spark, str(Scratch(spark, "landing")))
    crawl(recorded_feed.with_limit(None).runs, RecordedService(recorded_feed), landing)
    return landing


def _fetch_stage(
    service: Service,
    landing: TableFolder,
    span: TimeRange,
    retry_failed: bool,
    payload: Payload,
    requests: DataFrame,
) -> DataFrame:
    """Send the pending requests, land their responses, and return all landed responses within ``span``."""
    landed = landing.read(payload.table, span)
    pending_requests = anti_join(
        requests,
        get_finished_requests(payload, landed) if retry_failed else landed,
        REQUEST_KEY_COLUMNS,
    )
    with Scratch(landing.spark, "requests") as scratch:
        for batch in _batch_requests(
            pending_requests, service.requests_per_wave, scratch
        ):
            landing.append(
                payload.table, with_response_ids(service.answer(payload, batch))
            )
    return landing.read(payload.table, span)


def _batch_requests(
    requests: DataFrame, batch_size: int | None, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield batches of roughly ``batch_size`` requests, so a failure in a long crawl loses at most one batch."""
    requests = scratch.stage(requests, "open")
    if batch_size is None:
        yield requests
        return
    num_batches = max(1, math.ceil(requests.count() / batch_size))
    batches_dir = scratch / "waves"
    batched_requests = requests.withColumn(
        "wave", pmod(xxhash64(*REQUEST_KEY_COLUMNS), lit(num_batches))
    )
    batched_requests.repartition("wave").write.parquet(
        str(batches_dir), partitionBy="wave"
    )
    for partition_name in list_partition_folders(batches_dir):
        yield requests.sparkSession.read.schema(requests.schema).parquet(
            str(batches_dir / partition_name)
        )
