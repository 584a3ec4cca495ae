"""Streaming jobs with a common signature that read raw responses from a landing zone and write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from reelstar.plans.monitor.responses import union_responses
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import PAYLOADS
from reelstar.sources.warehouse import CatalogWarehouse
from reelstar.streaming.failures import FETCH_WINDOWS, count_failures
from reelstar.streaming.movies import (
    ANNOUNCEMENTS,
    CURRENT_DETAILS,
    announce_new_movies,
    track_current_details,
)
from reelstar.streaming.pairing import pair_entries_with_details
from reelstar.streaming.upserts import UpsertTable
from reelstar.tables import MOVIES, RAW_DETAIL, RAW_LISTING


def watch_pairs(landing: TableFolder, warehouse: CatalogWarehouse) -> DataStreamWriter:
    return pair_entries_with_details(
        landing.stream(RAW_LISTING), landing.stream(RAW_DETAIL), warehouse
    )


def watch_details(
    landing: TableFolder, warehouse: CatalogWarehouse
) -> DataStreamWriter:
    return track_current_details(
        landing.stream(RAW_DETAIL), UpsertTable(warehouse, CURRENT_DETAILS)
    )


def watch_new_movies(
    landing: TableFolder, warehouse: CatalogWarehouse
) -> DataStreamWriter:
    path = TableFolder(warehouse.spark, str(warehouse.root)).path(ANNOUNCEMENTS)
    return announce_new_movies(
        landing.stream(RAW_LISTING), warehouse.read(MOVIES), path
    )


def watch_failures(
    landing: TableFolder, warehouse: CatalogWarehouse, max_lateness: str | None = None
) -> DataStreamWriter:
    responses = union_responses(
        {payload: landing.stream(payload.table) for payload in PAYLOADS}
    )
    return count_failures(
        responses, UpsertTable(warehouse, FETCH_WINDOWS), max_lateness=max_lateness
    )


STREAMING_JOBS: dict[
    str, Callable[[TableFolder, CatalogWarehouse], DataStreamWriter]
] = {
    "pairs": watch_pairs,
    "details": watch_details,
    "new-movies": watch_new_movies,
    "failures": watch_failures,
}
