"""Response sources for a crawl: the live HTTP service, or a replay of recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, when, xxhash64

from reelstar.functions.addresses import request_path
from reelstar.operators.joins import prefilter_by_keys
from reelstar.operators.pruning import time_literal
from reelstar.sources.landing import Feed
from reelstar.sources.payloads import (
    HTTP_OK,
    HTTP_THROTTLED,
    REQUEST_KEY_COLUMNS,
    Payload,
)
from reelstar.tables import Table

SERVICE_RESPONSE = Table(
    "answer",
    "run_ts timestamp_ntz, request_key bigint, fetched_ts timestamp_ntz, status int, body string",
    key=(*REQUEST_KEY_COLUMNS, "fetched_ts"),
)
BODIES_PER_BATCH = 200
HTTP_SERVER_ERROR = 500

# Sends one GET request, given a URL and a timeout in seconds, and returns the status and body.
Transport = Callable[[str, float], tuple[int, str]]


class Service(Protocol):
    # Approximate number of requests to send before writing their responses; ``None`` if refetching is cheap.
    requests_per_wave: int | None

    def all_pages(self, runs: DataFrame) -> DataFrame:
        """Return a request (``run_ts``, ``request_key``) for every listing page of runs without a row limit."""

    def answer(self, payload: Payload, requests: DataFrame) -> DataFrame:
        """Return at least one ``SERVICE_RESPONSE`` row per request, with null status and body if there was no response."""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def with_response_ids(responses: DataFrame) -> DataFrame:
    """Add a content hash as ``response_id``, so a response written twice is an exact duplicate."""
    return responses.withColumn("response_id", xxhash64(*SERVICE_RESPONSE.columns))


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error responses are returned, not raised."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Client for the live service, called from ``connections`` tasks that share one rate limit.

    Requests are retried with exponential backoff on throttling, server errors and connection
    failures. Each attempt produces a row. The API key is added only at send time, so it never
    appears in a column, query plan or error message.
    """

    base_url: str
    api_key: str = field(repr=False)
    connections: int = 8
    requests_per_second: float = 40.0
    timeout_seconds: float = 30.0
    tries: int = 3
    backoff_seconds: float = 1.0
    requests_per_wave: int = 25_000
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("https://", "http://")):
            raise ValueError(f"Not a web address: {self.base_url!r}")

    def all_pages(self, runs: DataFrame) -> DataFrame:
        if not runs.isEmpty():
            raise ValueError("A run against the live service needs a row limit.")
        return runs.select("run_ts", lit(None).cast("bigint").alias("request_key"))

    def answer(self, payload: Payload, requests: DataFrame) -> DataFrame:
        repartitioned_df = requests.select(*REQUEST_KEY_COLUMNS).repartition(
            self.connections, *REQUEST_KEY_COLUMNS
        )
        return repartitioned_df.withColumn(
            "path", request_path(payload.feed)
        ).mapInPandas(self._fetch, SERVICE_RESPONSE.ddl)

    def _fetch(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        responses = (
            (request.run_ts, request.request_key, *response)
            for batch in batches
            for request in batch.itertuples()
            for response in self.send(request.path)
        )
        for rows in batched(responses, BODIES_PER_BATCH):
            yield pd.DataFrame(rows, columns=SERVICE_RESPONSE.columns).astype(
                {"status": "Int32"}
            )

    def send(self, path: str) -> Iterator[tuple[datetime, int | None, str | None]]:
        """Send a request within the per-connection rate limit, yielding each attempt's end time, status and body."""
        url = (
            f"{self.base_url.rstrip('/')}{path}&{urlencode({'api_key': self.api_key})}"
        )
        for attempt in range(self.tries):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            next_request_time = (
                time.monotonic() + self.connections / self.requests_per_second
            )
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException):
                status, body = None, None
            yield utc_now(), status, body
            time.sleep(max(0.0, next_request_time - time.monotonic()))
            if (
                status is not None
                and status != HTTP_THROTTLED
                and status < HTTP_SERVER_ERROR
            ):
                return


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest usable response for each request from a previously recorded feed.

    Crawling a recording produces a compacted copy without retries, duplicates or unmatched responses.
    """

    recording: Feed
    requests_per_wave = None

    def all_pages(self, runs: DataFrame) -> DataFrame:
        return (
            self.recording.listing.select(*REQUEST_KEY_COLUMNS)
            .join(runs, "run_ts", "left_semi")
            .distinct()
        )

    def answer(self, payload: Payload, requests: DataFrame) -> DataFrame:
        bodies = payload.answers(
            prefilter_by_keys(
                self.recording.responses(payload), requests, *REQUEST_KEY_COLUMNS
            ),
            "body",
        )
        responses = requests.join(
            bodies, list(REQUEST_KEY_COLUMNS), "left"
        ).withColumns(
            {
                "fetched_ts": time_literal(utc_now()),
                "status": when(isnotnull("body"), HTTP_OK),
            }
        )
        return SERVICE_RESPONSE.conform(responses)
