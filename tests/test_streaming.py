"""Tests for streaming queries restarted from a checkpoint between batches of late and duplicate rows."""

import pytest
from pyspark.errors import StreamingQueryException

from reelstar.plans.load.recovery import FaultInjectingWarehouse
from reelstar.plans.monitor.responses import union_responses
from reelstar.sources.payloads import PAYLOADS
from reelstar.streaming.failures import FETCH_WINDOWS, count_failures
from reelstar.streaming.movies import (
    CURRENT_DETAILS,
    announce_new_movies,
    track_current_details,
)
from reelstar.streaming.pairing import (
    PAIRS,
    SEEN_DETAILS,
    SEEN_ENTRIES,
    pair_entries_with_details,
)
from reelstar.streaming.running import run_available_now, follow
from reelstar.streaming.snapshots import stream_load_runs
from reelstar.streaming.upserts import UpsertTable
from reelstar.tables import (
    DATES,
    DIRECTORS,
    FACTS,
    MOVIES,
    RAW_DETAIL,
    RAW_LISTING,
    RAW_PERSON,
    RUNS,
)
from tests.support import at, day, entry, rows


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def test_first_arriving_run_takes_precedence_and_late_runs_keep_their_run_date(
    landing, warehouse, checkpoint
):
    def load_into(target):
        folder = landing.flush()
        run_available_now(
            stream_load_runs(folder.stream(RUNS), folder, target), checkpoint
        )

    landing.run(at(3), {1: 7}, rating=3.0)
    landing.run(at(2), {1: 7}, rating=2.0, landed=at(4))
    with pytest.raises(StreamingQueryException):
        load_into(FaultInjectingWarehouse(warehouse, DIRECTORS))
    landing.page(at(5), 1, entry(9), status=500)
    landing.finish(at(5))
    landing.run(at(1), {1: 7, 2: 7}, rating=1.0, landed=at(6))
    for _ in range(2):
        load_into(warehouse)
        assert rows(warehouse.read(MOVIES), "id_pelicula", "puntuacion") == [
            (1, 3.0),
            (2, 1.0),
        ]
        assert rows(warehouse.read(DATES), "dia") == [(1,), (2,), (3,)]
        facts = rows(warehouse.read(FACTS), "id_pelicula", "id_tiempo")
        assert facts == [(1, day(1)), (1, day(2)), (1, day(3)), (2, day(1))]


def test_join_emits_each_pair_once_regardless_of_arrival_order(
    landing, warehouse, checkpoint
):
    def run_join(target):
        folder = landing.flush()
        run_available_now(
            pair_entries_with_details(
                folder.stream(RAW_LISTING), folder.stream(RAW_DETAIL), target
            ),
            checkpoint,
        )

    early_detail = landing.movie(at(1), 1)
    landing.movie(at(2), 3)
    run_join(warehouse)
    page = landing.page(at(1), 1, entry(1), entry(2), entry(None), entry(3), entry(1))
    same_batch_detail = landing.movie(at(1), 2)
    for table in (SEEN_ENTRIES, SEEN_DETAILS, PAIRS):
        with pytest.raises(StreamingQueryException):
            run_join(FaultInjectingWarehouse(warehouse, table))
    late_detail = landing.movie(at(1), 2, after=99_999)
    landing.add(RAW_LISTING, page)
    landing.add(RAW_DETAIL, early_detail, late_detail)
    run_join(warehouse)
    expected = [
        (page[0], pos, detail[0])
        for pos, detail in (
            (0, early_detail),
            (1, same_batch_detail),
            (1, late_detail),
            (4, early_detail),
        )
    ]
    assert (
        rows(warehouse.read(PAIRS), "listing_response_id", "pos", "detail_response_id")
        == expected
    )


def test_out_of_order_response_does_not_overwrite_newer_record(
    landing, warehouse, checkpoint
):
    table = UpsertTable(warehouse, CURRENT_DETAILS, compact_every=2)

    def upsert_and_read_details():
        run_available_now(
            track_current_details(landing.flush().stream(RAW_DETAIL), table), checkpoint
        )
        return rows(table.read(), "id_pelicula", "cant_votos", "popularidad")

    landing.movie(at(2), 1, vote_count=2, popularity=2)
    landing.movie(at(2), 2, vote_count=2, popularity=2)
    assert upsert_and_read_details() == [(1, 2, 2.0), (2, 2, 2.0)]
    landing.movie(at(1), 1, vote_count=1, after=99_999)
    landing.movie(at(3), 2, vote_count=3)
    assert upsert_and_read_details() == [(1, 2, 2.0), (2, 3, None)]
    landing.movie(at(4), 1, vote_count="n/d", budget=5)
    landing.movie(at(4), 2, vote_count=4)
    assert upsert_and_read_details() == [(1, 2, 2.0), (2, 4, None)]


def test_each_new_movie_is_announced_once(spark, landing, checkpoint, tmp_path):
    output_path = str(tmp_path / "announcements")

    def build_job():
        folder = landing.flush()
        return announce_new_movies(
            folder.stream(RAW_LISTING), folder.read(MOVIES), output_path
        )

    landing.add(MOVIES, (1,), (1,))
    page = landing.page(
        at(2),
        1,
        entry(1),
        entry(2, title=None),
        entry(2, title=None),
        entry(None),
        entry("5"),
    )
    landing.page(at(2), 2, entry(4), status=503)
    run_available_now(build_job(), checkpoint)
    landing.add(RAW_LISTING, page)
    landing.page(at(1), 1, entry(2), entry(2**60 + 1), entry(2**60))
    query = follow(build_job(), checkpoint, every="1 second")
    query.processAllAvailable()
    query.stop()
    late_announcements = [
        (movie_id, at(1), f"Movie {movie_id}") for movie_id in (2**60, 2**60 + 1)
    ]
    assert rows(spark.read.parquet(output_path)) == [
        (2, at(2), None),
        *late_announcements,
    ]


@pytest.mark.parametrize(
    ("max_lateness", "first_window"), [(None, (3, 2, 1)), ("1 day", (2, 1, 1))]
)
def test_late_responses_count_in_event_time_window_unless_closed(
    landing, warehouse, checkpoint, max_lateness, first_window
):
    table = UpsertTable(warehouse, FETCH_WINDOWS)

    def update_failure_counts():
        folder = landing.flush()
        responses_df = union_responses(
            {payload: folder.stream(payload.table) for payload in PAYLOADS}
        )
        run_available_now(
            count_failures(responses_df, table, max_lateness=max_lateness), checkpoint
        )

    throttled_response = landing.respond(RAW_DETAIL, at(1), 1, None, status=429)
    landing.respond(RAW_DETAIL, at(1), 1, None, after=9)
    landing.respond(RAW_DETAIL, at(1), 1, None, after=10)
    recent_response = landing.respond(RAW_DETAIL, at(9), 1, None)
    landing.add(RAW_PERSON, throttled_response)
    update_failure_counts()
    landing.add(RAW_DETAIL, throttled_response, recent_response)
    landing.respond(RAW_DETAIL, at(1), 1, None, status=None, after=5)
    update_failure_counts()
    assert rows(table.read()) == [
        ("detail", at(1), *first_window),
        ("detail", at(1).replace(minute=10), 1, 0, 0),
        ("detail", at(9), 1, 0, 0),
        ("person", at(1), 1, 1, 1),
    ]
