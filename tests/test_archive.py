"""Tests for landing feed compaction. Malformed response bodies are synthetic."""

import pytest

from reelstar.plans.extract.enrichment import validate_entries
from reelstar.plans.fetch.archive import read_archived_responses, compact_feed
from reelstar.plans.load.catch_up import load_pending
from reelstar.plans.load.incremental import get_pending_runs
from reelstar.sources.landing import TableFolder
from reelstar.tables import FACTS, RAW_DETAIL, RAW_LISTING, RAW_PERSON, REJECTS, RUNS
from tests.support import LandingZone, at, entry, get_file_mtimes, member, rows

ARCHIVE_COLUMNS = ("feed", "run_ts", "request_key", "status", "usable", "dropped")
EXPECTED_COMPACTED_ROWS = [
    ("detail", at(1), 1, 200, True, 3),
    ("detail", at(1), 2, 200, False, 1),
    ("listing", at(1), 1, 200, True, 0),
    ("listing", at(2), 1, None, False, 1),
    ("person", at(1), 7, 200, True, 0),
    ("person", at(3), 7, 200, True, 0),
]


@pytest.fixture
def retried(landing):
    """Land three runs: one with retries and a duplicate, one with a failed page, and one unfinished."""
    landing.page(at(1), 1, entry(1), entry(2))
    landing.movie(at(1), 1, member(7), vote_count=1)
    landing.add(RAW_DETAIL, landing.movie(at(1), 1, member(7), vote_count=2))
    landing.respond(RAW_DETAIL, at(1), 1, '{"vote_count": 3', after=9)
    landing.respond(RAW_DETAIL, at(1), 2, {}, status=500)
    landing.respond(RAW_DETAIL, at(1), 2, "", after=1)
    landing.person(at(1), 7)
    landing.page(at(2), 1, entry(1), status=429)
    landing.respond(RAW_LISTING, at(2), 1, None, status=None, after=1)
    landing.person(at(3), 7)
    for run_ts in (at(1), at(2)):
        landing.finish(run_ts)
    return landing


@pytest.fixture
def archive(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path / "archive")


def test_compaction_preserves_entries_and_recompaction_drops_no_rows(
    spark, retried, archive, tmp_path
):
    feed = retried.feed()
    mtimes_before = get_file_mtimes(tmp_path / "landing")
    compact_feed(feed, archive)
    assert (
        rows(read_archived_responses(archive), *ARCHIVE_COLUMNS)
        == EXPECTED_COMPACTED_ROWS
    )
    assert rows(read_archived_responses(archive).where("NOT usable"), "body") == [
        ("",),
        (None,),
    ]
    assert rows(validate_entries(archive.feed())) == rows(validate_entries(feed))

    second_archive = TableFolder(spark, tmp_path / "second")
    compact_feed(archive.feed(), second_archive)
    assert rows(read_archived_responses(second_archive)) == [
        (*row[:-1], 0) for row in rows(read_archived_responses(archive))
    ]
    with pytest.raises(ValueError, match="cannot be an archive"):
        compact_feed(feed, retried.folder)
    assert get_file_mtimes(tmp_path / "landing") == mtimes_before


def test_compaction_keeps_one_row_per_request_after_failure_late_responses_and_rerun(
    spark, retried, archive
):
    class PartialWriteFolder(TableFolder):
        def append(self, table, df):
            super().append(table, df.limit(1) if table.name != RAW_LISTING.name else df)
            if table.name == RAW_PERSON.name:
                raise ConnectionError

    with pytest.raises(ConnectionError):
        compact_feed(retried.feed(), PartialWriteFolder(spark, archive.root))
    archive.create(RUNS)
    assert archive.read(RUNS).isEmpty()

    retried.page(at(2), 1, entry(1), after=600)
    for _ in range(2):
        compact_feed(retried.feed(), archive)
        assert rows(read_archived_responses(archive), *ARCHIVE_COLUMNS) == [
            *EXPECTED_COMPACTED_ROWS[:3],
            ("listing", at(2), 1, 200, True, 2),
            *EXPECTED_COMPACTED_ROWS[4:],
        ]
    assert rows(archive.read(RUNS)) == rows(retried.folder.read(RUNS))


def test_compaction_merges_late_responses_after_landing_is_cleared(
    spark, retried, archive, tmp_path
):
    compact_feed(retried.feed(), archive)
    cleared_landing = LandingZone(spark, tmp_path / "cleared")
    cleared_landing.add(RAW_DETAIL, retried.movie(at(1), 2, member(8), after=600))
    cleared_landing.add(
        RAW_DETAIL, retried.respond(RAW_DETAIL, at(1), 1, {}, status=503, after=600)
    )
    cleared_landing.add(RAW_PERSON, retried.person(at(1), 8), retried.person(at(1), 9))
    compact_feed(cleared_landing.feed(), archive)
    assert rows(read_archived_responses(archive), *ARCHIVE_COLUMNS) == [
        EXPECTED_COMPACTED_ROWS[0],
        ("detail", at(1), 2, 200, True, 2),
        *EXPECTED_COMPACTED_ROWS[2:5],
        ("person", at(1), 8, 200, True, 0),
        ("person", at(1), 9, 200, True, 0),
        EXPECTED_COMPACTED_ROWS[5],
    ]

    superseded = archive.superseded()
    compact_feed(cleared_landing.feed(), archive)
    assert archive.superseded() == superseded


def test_load_from_archive_picks_up_retry_that_replaced_failed_response(
    landing, archive, warehouse
):
    landing.run(at(1), {1: 7})
    landing.page(at(1), 2, entry(2))
    landing.add(RAW_DETAIL, landing.respond(RAW_DETAIL, at(1), 2, {}, status=500))
    compact_feed(landing.feed(), archive)
    load_pending(archive, warehouse)
    assert rows(warehouse.read(REJECTS), "id_pelicula") == [(2,)]
    assert get_pending_runs(landing.folder, warehouse).runs.isEmpty()

    landing.movie(at(1), 2, member(7), after=600)
    compact_feed(landing.feed(), archive)
    load_pending(archive, warehouse)
    assert rows(warehouse.read(FACTS), "id_pelicula") == [(1,), (2,)]
    assert rows(warehouse.read(REJECTS)) == []
    assert get_pending_runs(archive, warehouse).runs.isEmpty()
