"""Crawler tests using a fake HTTP transport and a dummy API key. No server is started."""

import io
import json
from dataclasses import dataclass
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import spark_partition_id

from reelstar import cli
from reelstar.operators.copies import COPIES_PER_BLOCK
from reelstar.plans.fetch.crawl import fetch_run
from reelstar.plans.fetch.requests import build_page_requests, get_unanswered_requests
from reelstar.plans.load.daily import fetch_and_load
from reelstar.sources import service as service_module
from reelstar.sources.landing import TableFolder
from reelstar.sources.paged_listing import FORMAT, register_listing, scan_listing
from reelstar.sources.payloads import DETAIL, LISTING, PAYLOADS
from reelstar.sources.service import HttpService, http_get
from reelstar.tables import FACTS, RAW_DETAIL, RAW_LISTING, RUNS
from tests.support import at, day, entry, make_dataframe, member, rows

API_KEY = "made-up key"


@dataclass(frozen=True)
class FakeNetwork:
    """Fake transport returning canned responses. Calls come from other processes, so they are logged to a file."""

    log: Path
    failures: dict[str, list[int | None]]

    def __call__(self, url: str, _timeout: float) -> tuple[int, str]:
        parsed_url = urlsplit(url)
        query = parse_qs(parsed_url.query)
        assert query["api_key"] == [API_KEY]
        resource, key = (
            ("page", query["page"][0])
            if "page" in query
            else parsed_url.path.split("/")[-2:]
        )
        request = f"{resource}/{key}"
        resource_id = int(key)
        remaining_failures = self.failures.get(request, [])[
            self.calls().count(request) :
        ]
        with self.log.open("a") as log_file:
            log_file.write(request + "\n")
        if remaining_failures and remaining_failures[0] is None:
            raise TimeoutError(url)
        documents = {
            "page": {
                "results": [
                    entry(100 * resource_id + position // 2) for position in range(20)
                ]
            },
            "movie": {"credits": {"crew": [member(7 + resource_id % 2)]}},
            "person": {"birthday": None},
        }
        return remaining_failures[0] if remaining_failures else 200, json.dumps(
            documents[resource]
        )

    def calls(self) -> list[str]:
        return sorted(self.log.read_text().split()) if self.log.exists() else []


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path / "landing")


def service(tmp_path, failures=None, **options) -> HttpService:
    options = {
        "connections": 2,
        "requests_per_second": 1e6,
        "backoff_seconds": 0.0,
        **options,
    }
    network = FakeNetwork(tmp_path / "calls", failures or {})
    return HttpService(
        "https://catalogue.invalid/3/", API_KEY, transport=network, **options
    )


def test_row_limits_round_up_to_whole_pages(spark):
    pages_by_limit = {
        None: 0,
        -1: 0,
        0: 0,
        1: 1,
        20: 1,
        21: 2,
        20 * COPIES_PER_BLOCK + 1: COPIES_PER_BLOCK + 1,
    }
    runs_df = make_dataframe(
        spark, RUNS, [(at(i), limit) for i, limit in enumerate(pages_by_limit)]
    )
    expected = [
        (at(i), page)
        for i, last_page in enumerate(pages_by_limit.values())
        for page in range(1, last_page + 1)
    ]
    assert rows(build_page_requests(runs_df)) == expected


def test_data_source_partitions_by_page_range_and_matches_keyed_fetch(
    spark, tmp_path_factory
):
    failures = {"page/2": [429, None], "page/5": [404]}
    scan_service, fetch_service = (
        service(tmp_path_factory.mktemp("calls"), failures) for _ in range(2)
    )
    scanned_df = scan_listing(spark, scan_service, limit=81, run_ts=at(1)).withColumn(
        "task", spark_partition_id()
    )
    fetched_df = fetch_service.answer(
        LISTING, build_page_requests(make_dataframe(spark, RUNS, [(at(1), 81)]))
    )
    columns = ("run_ts", "request_key", "status", "body")
    actual = rows(scanned_df, *columns, "task")
    assert [row[:-1] for row in actual] == rows(fetched_df, *columns)
    assert [(page, partition_id) for _, page, *_, partition_id in actual] == [
        (1, 0),
        *[(2, 0)] * 3,
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert "made-up" not in scanned_df._jdf.queryExecution().toString()


def test_data_source_requests_only_configured_page_range(spark, tmp_path):
    http_service = service(tmp_path)
    register_listing(spark, http_service)
    assert rows(
        spark.read.load(format=FORMAT, first_page=7, last_page=7), "request_key"
    ) == [(7,)]
    assert rows(spark.read.load(format=FORMAT, last_page=0)) == []
    assert http_service.transport.calls() == ["page/7"]


def test_peek_prints_first_entries_without_lookups(
    spark, tmp_path, monkeypatch, capsys
):
    http_service = service(tmp_path)
    monkeypatch.setattr(cli, "_service", lambda _options: http_service)
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    cli.main(["peek", "--base-url", http_service.base_url, "--limit", "21"])
    output = capsys.readouterr().out
    assert output.count("Movie 100") == 2 and output.count("Movie 200") == 1
    assert http_service.transport.calls() == ["page/1", "page/2"]


def test_crawl_requests_each_key_within_limit_once(tmp_path, folder):
    http_service = service(tmp_path)
    for _ in range(2):
        fetch_run(http_service, folder, at(1), limit=21)
    movie_requests = [f"movie/{movie_id}" for movie_id in [*range(100, 110), 200]]
    assert http_service.transport.calls() == [
        *movie_requests,
        "page/1",
        "page/2",
        "person/7",
        "person/8",
    ]
    assert rows(folder.read(RUNS), "run_ts", "n") == [(at(1), 21)]


def test_interrupted_crawl_is_absent_from_manifest_and_resumes_after_last_batch(
    tmp_path, folder
):
    http_service = service(tmp_path, requests_per_wave=4)
    fetched_payloads = []

    class FailingDetailService:
        requests_per_wave = http_service.requests_per_wave
        all_pages = http_service.all_pages

        def answer(self, payload, requests_df):
            if fetched_payloads.count(DETAIL) == 2:
                raise ConnectionError
            fetched_payloads.append(payload)
            return http_service.answer(payload, requests_df)

    with pytest.raises(ConnectionError):
        fetch_run(FailingDetailService(), folder, at(1), limit=20)
    assert folder.read(RUNS).isEmpty() and 0 < folder.read(RAW_DETAIL).count() < 10
    fetch_run(http_service, folder, at(1), limit=20)
    movie_requests = [f"movie/{movie_id}" for movie_id in range(100, 110)]
    assert http_service.transport.calls() == [
        *movie_requests,
        "page/1",
        "person/7",
        "person/8",
    ]
    assert folder.read(RUNS).count() == 1


def test_transient_errors_are_retried_and_every_attempt_is_recorded(spark, tmp_path):
    http_service = service(
        tmp_path, {"movie/1": [429, None], "movie/2": [404], "movie/3": [500] * 9}
    )
    requests_df = make_dataframe(
        spark,
        "run_ts timestamp_ntz, request_key bigint",
        [(at(1), movie_id) for movie_id in (1, 2, 3)],
    )
    responses_df = http_service.answer(DETAIL, requests_df)
    responses = responses_df.collect()
    statuses = {
        movie_id: [row.status for row in responses if row.request_key == movie_id]
        for movie_id in (1, 2, 3)
    }
    assert statuses == {1: [429, None, 200], 2: [404], 3: [500, 500, 500]}
    assert (
        "made-up"
        not in f"{responses} {http_service} {responses_df._jdf.queryExecution().toString()}"
    )


def test_requests_respect_rate_limit(spark, tmp_path):
    http_service = service(tmp_path, connections=1, requests_per_second=20)
    requests_df = make_dataframe(
        spark,
        "run_ts timestamp_ntz, request_key bigint",
        [(at(1), movie_id) for movie_id in range(11)],
    )
    timestamps = [
        fetched_ts
        for (fetched_ts,) in rows(
            http_service.answer(DETAIL, requests_df), "fetched_ts"
        )
    ]
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 0.45


def test_daily_job_refetches_failed_page_and_movie_in_same_run(
    tmp_path, folder, warehouse
):
    http_service = service(tmp_path, {"page/1": [503], "movie/101": [503]}, tries=1)
    assert fetch_and_load(
        http_service, folder, warehouse, at(1), limit=3, strict=True, delay=0
    ) == at(1)
    assert http_service.transport.calls() == [
        "movie/100",
        *["movie/101"] * 2,
        *["page/1"] * 2,
        "person/7",
        "person/8",
    ]
    assert rows(warehouse.read(FACTS), *FACTS.key) == [
        (100, 7, day(1)),
        (101, 8, day(1)),
    ]


def test_http_service_requires_http_url_and_row_limit(tmp_path, folder):
    with pytest.raises(ValueError, match="web address"):
        HttpService("file:///etc", API_KEY)
    with pytest.raises(ValueError, match="row limit"):
        fetch_run(service(tmp_path), folder, at(1), limit=None)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(url, timeout):
        raise HTTPError(url, 404, "Not Found", {}, io.BytesIO("sin película".encode()))

    monkeypatch.setattr(service_module, "urlopen", raise_not_found)
    assert http_get("https://catalogue.invalid/", 1.0) == (404, "sin película")


def test_refetch_queue_counts_distinct_attempts(landing):
    landing.page(at(1), 1, entry(1), entry(2), entry(2), entry(3), entry(None))
    for minute in range(6):
        landing.respond(
            RAW_LISTING,
            at(1),
            2,
            None,
            status=None if minute == 5 else 500,
            after=minute,
        )
    landing.movie(at(1), 1, member(7))
    landing.add(RAW_DETAIL, landing.respond(RAW_DETAIL, at(1), 2, "[]"))
    landing.movie(at(2), 3)
    feed = landing.feed()
    assert rows(
        get_unanswered_requests(
            {payload: feed.responses(payload) for payload in PAYLOADS}
        )
    ) == [
        ("detail", at(1), 2, 1, 200, False),
        ("detail", at(1), 3, 0, None, False),
        ("listing", at(1), 2, 6, None, True),
        ("person", at(1), 7, 0, None, False),
    ]
