"""Command-line interface: run ``python -m reelstar <command>``, or ``reelstar/__main__.py`` with ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

import reelstar.plans
from reelstar.operators.pruning import time_literal
from reelstar.plans.extract.documents import explode_entries, get_listing_pages
from reelstar.plans.fetch.archive import compact_feed
from reelstar.plans.fetch.crawl import fetch_run
from reelstar.plans.load.catch_up import backfill_runs, load_pending, retry_rejects
from reelstar.plans.load.daily import fetch_and_load
from reelstar.plans.load.incremental import DEFAULT_LIMIT, RunRefused
from reelstar.plans.load.journal import Journal
from reelstar.plans.load.notices import announcements
from reelstar.plans.load.recovery import MAX_RETRIES, RETRY_DELAY_SECONDS
from reelstar.plans.load.retraction import reload_withdrawn_runs, withdraw_runs
from reelstar.plans.load.verification import reconcile_facts, count_states_per_day
from reelstar.plans.maintain.chores import MAINTENANCE_TASKS
from reelstar.plans.reports.export import export_star
from reelstar.scratch import stage
from reelstar.session import build_session
from reelstar.sources.jdbc import JdbcWarehouse
from reelstar.sources.landing import Feed, TableFolder
from reelstar.sources.paged_listing import scan_listing
from reelstar.sources.service import HttpService, utc_now
from reelstar.sources.warehouse import CatalogWarehouse, Warehouse
from reelstar.streaming.jobs import STREAMING_JOBS, watch_failures
from reelstar.streaming.running import run_available_now, follow
from reelstar.streaming.snapshots import stream_load_runs
from reelstar.tables import RUNS

# Secrets come from the environment, since command lines show up in process lists and job histories.
API_KEY_VARIABLE = "REELSTAR_API_KEY"
DATABASE_VARIABLES = {"user": "REELSTAR_DB_USER", "password": "REELSTAR_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelstar").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except RunRefused as exc:
        raise SystemExit(str(exc)) from None


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the batch and streaming ``queries`` modules, keyed by name."""
    batch_packages = (
        package.name
        for package in pkgutil.iter_modules(reelstar.plans.__path__, "reelstar.plans.")
    )
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in (*batch_packages, "reelstar.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch a new run and load it, retrying on failure. This is the daily job."""
    warehouse = _warehouse(spark, options)
    run_ts = fetch_and_load(
        _service(options),
        TableFolder(spark, options.data_dir),
        warehouse,
        options.run_ts,
        limit=options.limit,
        strict=options.strict,
        retries=options.retries,
        delay=options.retry_delay,
    )
    _print_run_notices(
        spark.range(1).select(time_literal(run_ts).alias("run_ts")), warehouse
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch a run into the landing zone without loading it, or retry a given run's missing and failed requests."""
    run_ts = options.run_ts or utc_now()
    fetch_run(
        _service(options),
        TableFolder(spark, options.data_dir),
        run_ts,
        options.limit,
        retry_failed=True,
    )
    print(f"Landed run {run_ts}.")


def _peek(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first entries of the live listing without fetching details or writing to the landing zone."""
    pages = stage(
        get_listing_pages(scan_listing(spark, _service(options), options.limit)), "peek"
    )
    if failed_page_count := pages.where("NOT answered").count():
        raise SystemExit(f"Pages without a usable response: {failed_page_count}")
    explode_entries(pages.drop("run_ts")).orderBy("page", "pos").show(
        options.limit, truncate=False
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landed runs that are new, interrupted or partially loaded, or that have new responses."""
    landing = TableFolder(spark, options.data_dir)
    warehouse = _warehouse(spark, options)
    _print_outcomes(
        load_pending(
            landing, warehouse, limited=not options.all_entries, strict=options.strict
        ),
        warehouse,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Raise or remove the row limit of loaded runs and append their remaining entries."""
    warehouse = _warehouse(spark, options)
    _print_outcomes(
        backfill_runs(TableFolder(spark, options.data_dir), warehouse, options.limit),
        warehouse,
    )


def _reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess rejected entries whose lookup responses have since arrived, and summarize the outcomes."""
    retried = retry_rejects(
        TableFolder(spark, options.data_dir), _warehouse(spark, options)
    )
    counts = count("*").alias("entries"), count_if("new_fact").alias("with_new_fact")
    retried.fillna("accepted", "reason").groupBy("first_reason", "reason").agg(
        *counts
    ).orderBy(1, 2).show(30)


def _retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Withdraw loaded runs from the warehouse and exclude them from future loads."""
    changes = withdraw_runs(
        options.runs, TableFolder(spark, options.data_dir), _warehouse(spark, options)
    )
    changes.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


def _reinstate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload withdrawn runs from their current responses."""
    warehouse = _warehouse(spark, options)
    _print_outcomes(
        reload_withdrawn_runs(
            options.runs, TableFolder(spark, options.data_dir), warehouse
        ),
        warehouse,
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the load status of the latest runs, pending runs first."""
    feed = _read_recent_feed(spark, options)
    status = Journal.of(_warehouse(spark, options)).status(
        feed.with_limit(None) if options.all_entries else feed
    )
    status.orderBy("pending", "run_ts", ascending=False).show(truncate=False)


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile stored facts against runs that were not withdrawn. Fail if any fact is missing or differs."""
    feed = _read_recent_feed(spark, options)
    warehouse = _warehouse(spark, options)
    active_feed = replace(feed, runs=Journal.of(warehouse).standing(feed.runs))
    reconciled = reconcile_facts(
        active_feed, warehouse, limited=not options.all_entries
    )
    if options.output:
        reconciled.write.parquet(options.output)
    count_states_per_day(reconciled).orderBy("id_tiempo", ascending=False).show()
    if mismatch_count := reconciled.where("state IN ('missing', 'differs')").count():
        raise SystemExit(
            f"Facts that are missing or differ from the feed: {mismatch_count}"
        )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a compacted archive with one response per request. Any load can be replayed from it."""
    compact_feed(_read_recent_feed(spark, options), TableFolder(spark, options.archive))


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream runs into the warehouse as they land."""
    landing = TableFolder(spark, options.data_dir)
    job = stream_load_runs(
        landing.stream(RUNS),
        landing,
        _warehouse(spark, options),
        not options.all_entries,
    )
    _start_stream(job, options)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a Parquet warehouse table as responses land."""
    build_job = STREAMING_JOBS[options.subject]
    if options.max_lateness:
        if build_job is not watch_failures:
            raise SystemExit("--max-lateness applies only to failures.")
        build_job = partial(watch_failures, max_lateness=options.max_lateness)
    _start_stream(
        build_job(
            TableFolder(spark, options.data_dir), _get_parquet_warehouse(spark, options)
        ),
        options,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the star schema as one denormalized CSV dataset and print the output directory."""
    print(export_star(_warehouse(spark, options), options.output).folder())


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an in-place maintenance task on a Parquet warehouse."""
    warehouse = _get_parquet_warehouse(spark, options)
    result = MAINTENANCE_TASKS[options.chore](
        _read_recent_feed(spark, options), warehouse
    )
    if options.chore == "repair-links":
        result.show()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the directories superseded by rewrites without deleting them."""
    for folder in TableFolder(spark, options.data_dir).superseded():
        print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query without modifying the data directory."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _print_outcomes(outcomes: DataFrame, warehouse: Warehouse) -> None:
    outcomes.drop("notice").orderBy("run_ts", ascending=False).show(truncate=False)
    _print_run_notices(outcomes.where("notice IS NOT NULL"), warehouse)


def _print_run_notices(runs: DataFrame, warehouse: Warehouse) -> None:
    for line in announcements(runs, warehouse):
        print(line)


def _read_recent_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    return (
        TableFolder(spark, options.data_dir)
        .feed()
        .where(col("run_ts") >= time_literal(options.since))
    )


def _service(options: argparse.Namespace) -> HttpService:
    if API_KEY_VARIABLE not in os.environ:
        raise SystemExit(f"Set {API_KEY_VARIABLE} to the service's access key.")
    return HttpService(
        options.base_url,
        os.environ[API_KEY_VARIABLE],
        options.connections,
        options.rate,
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    location = options.warehouse or options.data_dir
    if not location.startswith("jdbc:"):
        return CatalogWarehouse(spark, location, options.schema)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_VARIABLES.items()
        if env_var in os.environ
    }
    return JdbcWarehouse(spark, location, options.schema, credentials)


def _get_parquet_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> CatalogWarehouse:
    warehouse = _warehouse(spark, options)
    if not isinstance(warehouse, CatalogWarehouse):
        raise SystemExit(
            "This command needs a folder. But for withdrawals, a database is only ever appended to."
        )
    return warehouse


def _start_stream(job: DataStreamWriter, options: argparse.Namespace) -> None:
    if options.every:
        follow(job, options.checkpoint, options.every).awaitTermination()
    else:
        run_available_now(job, options.checkpoint)


def _utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstar", description=reelstar.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        if handler is not _peek:
            command_parser.add_argument(
                "--data-dir", required=True, help="folder of the tables"
            )
        command_parser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        return command_parser

    run = add_command("run", _run)
    fetch = add_command("fetch", _fetch)
    peek = add_command("peek", _peek)
    load = add_command("load", _load)
    backfill = add_command("backfill", _backfill)
    reprocess = add_command("reprocess", _reprocess)
    retract = add_command("retract", _retract)
    reinstate = add_command("reinstate", _reinstate)
    status = add_command("status", _status)
    verify = add_command("verify", _verify)
    compact = add_command("compact", _compact)
    stream = add_command("follow", _follow)
    watch = add_command("watch", _watch)
    maintain = add_command("maintain", _maintain)
    export = add_command("export", _export)
    query = add_command("query", _query)
    add_command("superseded", _superseded)

    for cmd in (run, fetch):
        cmd.add_argument(
            "--run-ts", type=_utc, help="start of a run to continue, in UTC"
        )
    for cmd in (run, fetch, peek):
        cmd.add_argument(
            "--base-url", required=True, help="address of the catalogue service"
        )
        cmd.add_argument(
            "--limit", type=int, default=DEFAULT_LIMIT, help="listed entries to take"
        )
        cmd.add_argument("--connections", type=int, default=HttpService.connections)
        cmd.add_argument(
            "--rate",
            type=float,
            default=HttpService.requests_per_second,
            help="requests a second",
        )
    load_commands = (run, load, backfill, reprocess, reinstate, stream)
    for cmd in (*load_commands, retract, status, verify, watch, maintain, export):
        cmd.add_argument(
            "--warehouse", help="folder or JDBC URL; by default the data folder"
        )
        cmd.add_argument(
            "--schema", default="movies", help="schema name of the warehouse's tables"
        )
    for cmd in (run, load):
        cmd.add_argument(
            "--strict",
            action="store_true",
            help="load no run that has a rejected entry",
        )
    for cmd in (status, verify, compact, maintain):
        cmd.add_argument(
            "--since",
            type=_utc,
            default=datetime.min,
            help="read only the runs from this day on",
        )
    for cmd in (load, status, verify, stream):
        cmd.add_argument(
            "--all-entries", action="store_true", help="ignore the runs' row limits"
        )
    for cmd in (stream, watch):
        cmd.add_argument(
            "--checkpoint",
            required=True,
            help="shared folder that holds the stream's progress",
        )
        cmd.add_argument(
            "--every",
            help="keep running, and look for new files this often, e.g. '5 minutes'",
        )
    for cmd in (retract, reinstate):
        cmd.add_argument(
            "runs",
            nargs="+",
            type=_utc,
            metavar="run_ts",
            help="start of a run, in UTC",
        )
    run.add_argument("--retries", type=int, default=MAX_RETRIES)
    run.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
    )
    backfill.add_argument(
        "--limit", type=int, help="listed entries to take of each run; by default all"
    )
    verify.add_argument(
        "--output", help="new folder for the state of every key, as Parquet"
    )
    compact.add_argument("--archive", required=True, help="folder of the archive")
    watch.add_argument("subject", choices=STREAMING_JOBS)
    watch.add_argument(
        "--max-lateness",
        help="for failures: release the state of older windows, e.g. '7 days'",
    )
    export.add_argument("--output", required=True, help="folder of the data set")
    maintain.add_argument("chore", choices=MAINTENANCE_TASKS)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else the first rows are shown",
    )
    return parser
