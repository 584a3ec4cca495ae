"""Tests for load recovery after failed or partial writes."""

from dataclasses import replace

import pytest

from reelstar.plans.load.catch_up import load_pending
from reelstar.plans.load.incremental import load_runs, get_pending_runs
from reelstar.plans.load.notices import COUNT_COLUMNS, read_notices
from reelstar.plans.load.recovery import SimulatedLoadFailure
from reelstar.tables import (
    AUDIT,
    COMPLETIONS,
    FACTS,
    LEDGER,
    MOVIES,
    REJECTS,
    STAR,
    STARTS,
)
from tests.support import (
    FailingWarehouse,
    assert_audit_reconciles,
    at,
    day,
    entry,
    get_file_mtimes,
    member,
    rows,
)

WRITTEN_TABLES = (STARTS, LEDGER, *STAR, REJECTS, AUDIT, COMPLETIONS)


def test_initial_load_and_reload_recover_from_partial_write_to_each_table(
    landing, open_warehouse
):
    landing.run(at(1), {1: 7, 2: 8, 3: 9}, n=2)
    landing.page(at(1), 0, entry(4))
    load_pending(landing.flush(), open_warehouse(), limited=True)
    first_notice = rows(read_notices(open_warehouse()))

    landing.movie(at(1), 4, member(7), after=600)
    landing.page(at(1), 2, entry(None))
    landing.run(at(2), {3: 9, 5: 10, 6: 11})
    landing.page(at(3), 1, entry(9), entry(9))
    landing.finish(at(3))
    for table in WRITTEN_TABLES:
        assert rows(
            get_pending_runs(landing.flush(), open_warehouse()).runs, "run_ts"
        ) == [(at(1),), (at(2),), (at(3),)]
        assert rows(read_notices(open_warehouse())) == first_notice
        with pytest.raises(SimulatedLoadFailure):
            load_runs(landing.feed(), FailingWarehouse(open_warehouse(), table))

    warehouse = open_warehouse()
    assert rows(load_pending(landing.folder, warehouse), "run_ts") == [
        (at(2),),
        (at(3),),
    ]
    assert rows(warehouse.read(MOVIES), "id_pelicula") == [
        (movie_id,) for movie_id in range(1, 7)
    ]
    assert rows(warehouse.read(FACTS), "id_tiempo", "id_pelicula") == [
        *((day(1), movie_id) for movie_id in (1, 2, 3, 4)),
        *((day(2), movie_id) for movie_id in (3, 5, 6)),
    ]
    assert rows(warehouse.read(REJECTS), "run_ts", "reason") == [
        (at(1), "bad_key"),
        *[(at(3), "no_detail")] * 2,
    ]
    assert rows(read_notices(warehouse), "run_ts", *COUNT_COLUMNS) == [
        (at(1), 5, 1, 4, 3, 1, 4),
        (at(2), 3, 0, 2, 2, 1, 3),
        (at(3), 2, 2, 0, 0, 1, 0),
    ]
    assert_audit_reconciles(warehouse)
    assert get_pending_runs(landing.folder, warehouse).runs.isEmpty()


def test_failed_reject_reason_update_stays_pending_and_preserves_rejects(
    landing, warehouse
):
    landing.page(at(1), 1, entry(1))
    landing.finish(at(1))
    load_pending(landing.flush(), warehouse)
    landing.movie(at(1), 1, member(7), after=600)
    with pytest.raises(SimulatedLoadFailure):
        load_pending(landing.flush(), FailingWarehouse(warehouse, REJECTS))
    assert rows(warehouse.read(REJECTS), "reason") == [("no_detail",)]
    assert rows(load_pending(landing.folder, warehouse), "outcome") == [("loaded",)]
    assert rows(warehouse.read(REJECTS), "reason") == [("no_person",)]


def test_limited_load_completes_failed_full_load_and_reruns_write_no_files(
    landing, warehouse, tmp_path
):
    landing.run(at(1), {1: 7, 2: 7, 3: 7, 4: 7}, n=1)
    with pytest.raises(SimulatedLoadFailure):
        load_pending(landing.flush(), FailingWarehouse(warehouse, FACTS))
    assert warehouse.read(FACTS).count() == 2
    assert rows(
        load_pending(landing.folder, warehouse, limited=True), "n", "notice"
    ) == [
        (
            None,
            "Loaded run 2024-01-01 12:00:00: "
            "entries 4, rejected 0, new movies 4, new directors 1, new dates 1, new facts 4",
        )
    ]
    assert_audit_reconciles(warehouse)

    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    feed = landing.feed()
    for replayed_feed in (feed, replace(feed, listing=feed.listing.limit(0))):
        assert rows(
            load_runs(replayed_feed, warehouse, limited=True), "outcome", "notice"
        ) == [("loaded", None)]
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before
