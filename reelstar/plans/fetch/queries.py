"""Request planning, crawling and archiving for the feed in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelstar.operators.keys import union_all
from reelstar.plans.fetch.archive import read_archived_responses, compact_feed
from reelstar.plans.fetch.crawl import crawl_recording
from reelstar.plans.fetch.requests import plan_requests, get_unanswered_requests
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import (
    DETAIL,
    LISTING,
    PAYLOADS,
    REQUEST_KEY_COLUMNS,
    succeeded,
)
from reelstar.tables import RUNS


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every page, movie and person that each run needs within its row limit."""
    landing = TableFolder(spark, data_dir)
    return plan_requests(
        landing.read(RUNS), landing.responses(LISTING), landing.responses(DETAIL)
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's requests that have no usable response, and whether their retries are exhausted."""
    landing = TableFolder(spark, data_dir)
    return get_unanswered_requests(
        {payload: landing.responses(payload) for payload in PAYLOADS}
    )


def crawl_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every finished run in full from its recorded responses, and return the landed rows."""
    landing = crawl_recording(TableFolder(spark, data_dir).feed())
    return union_all(
        landing.read(payload.table).select(
            lit(payload.feed).alias("feed"),
            *REQUEST_KEY_COLUMNS,
            succeeded().alias("answered"),
            "body",
        )
        for payload in PAYLOADS
    )


def compact_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one response per request, and return each with its count of dropped landed rows."""
    archive = TableFolder(spark, str(Scratch(spark, "archive")))
    compact_feed(TableFolder(spark, data_dir).feed(), archive)
    return read_archived_responses(archive)
