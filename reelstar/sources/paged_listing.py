"""Spark data source for the live service's paginated listing, with one partition per page range."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from reelstar.functions.addresses import PAGE_SIZE, PATH_TEMPLATES
from reelstar.sources.service import (
    SERVICE_RESPONSE,
    HttpService,
    utc_now,
    with_response_ids,
)

FORMAT = "paged_listing"


def register_listing(spark: SparkSession, service: HttpService) -> None:
    """Register the ``paged_listing`` format, which reads from ``service`` and returns one row per request attempt.

    Options are ``last_page``, ``first_page`` (default 1) and ``run_ts`` (default: current UTC time). The service is
    bound here rather than passed through options, which would expose its API key in query plans. Every action on
    the result calls the service again, so write it out before reusing it.
    """

    class PagedListing(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SERVICE_RESPONSE.ddl

        def reader(self, schema: StructType) -> PageReader:
            pages = range(
                int(self.options.get("first_page", 1)),
                int(self.options["last_page"]) + 1,
            )
            run_ts = (
                datetime.fromisoformat(self.options["run_ts"])
                if "run_ts" in self.options
                else utc_now()
            )
            return PageReader(service, run_ts, pages)

    spark.dataSource.register(PagedListing)


def scan_listing(
    spark: SparkSession,
    service: HttpService,
    limit: int,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Return responses for the pages covering the first ``limit`` listing entries, in the landing schema."""
    register_listing(spark, service)
    options = {
        "run_ts": (run_ts or utc_now()).isoformat(),
        "last_page": math.ceil(limit / PAGE_SIZE),
    }
    return with_response_ids(spark.read.format(FORMAT).options(**options).load())


@dataclass(frozen=True)
class PageReader(DataSourceReader):
    service: HttpService
    run_ts: datetime
    pages: range

    def partitions(self) -> list[InputPartition]:
        """Split the pages into one range per connection, so the tasks together stay within the rate limit."""
        num_pages = len(self.pages)
        num_splits = max(1, min(self.service.connections, num_pages))
        return [
            InputPartition(
                self.pages[
                    num_pages * i // num_splits : num_pages * (i + 1) // num_splits
                ]
            )
            for i in range(num_splits)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for page in partition.value:
            for response in self.service.send(PATH_TEMPLATES["listing"] % page):
                yield self.run_ts, page, *response
