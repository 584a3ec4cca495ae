"""Run the streaming jobs on the tables in ``data_dir`` until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.plans.extract.star import read_star_rows
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.sources.warehouse import create_warehouse_copy, create_scratch_warehouse
from reelstar.streaming.failures import FETCH_WINDOWS
from reelstar.streaming.jobs import watch_details, watch_failures, watch_pairs
from reelstar.streaming.movies import (
    ANNOUNCEMENTS,
    CURRENT_DETAILS,
    announce_new_movies,
)
from reelstar.streaming.pairing import PAIRS
from reelstar.streaming.running import run_available_now
from reelstar.streaming.snapshots import stream_load_runs
from reelstar.streaming.upserts import UpsertTable
from reelstar.tables import MOVIES, RAW_LISTING, RUNS


def daily_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs into a copy of the warehouse in arrival order, and return the appended rows."""
    source = TableFolder(spark, data_dir)
    warehouse = create_warehouse_copy(source)
    run_available_now(
        stream_load_runs(source.stream(RUNS), source, warehouse), _new_checkpoint(spark)
    )
    return read_star_rows(warehouse.changes)


def stream_listing_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing entries joined with details on run and movie, regardless of arrival order."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        watch_pairs(TableFolder(spark, data_dir), warehouse), _new_checkpoint(spark)
    )
    return warehouse.read(PAIRS).drop("id_tiempo")


def stream_current_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest measures after processing all detail responses."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        watch_details(TableFolder(spark, data_dir), warehouse), _new_checkpoint(spark)
    )
    return UpsertTable(warehouse, CURRENT_DETAILS).read()


def stream_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each listed movie that is not in the warehouse."""
    source = TableFolder(spark, data_dir)
    output = TableFolder(spark, str(Scratch(spark, "announcements")))
    writer = announce_new_movies(
        source.stream(RAW_LISTING), source.read(MOVIES), output.path(ANNOUNCEMENTS)
    )
    run_available_now(writer, _new_checkpoint(spark))
    return output.read(ANNOUNCEMENTS)


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, failed and throttled response counts per feed and ten-minute window, including late data."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        watch_failures(TableFolder(spark, data_dir), warehouse), _new_checkpoint(spark)
    )
    return UpsertTable(warehouse, FETCH_WINDOWS).read()


def _new_checkpoint(spark: SparkSession) -> str:
    return str(Scratch(spark, "stream_checkpoint"))
