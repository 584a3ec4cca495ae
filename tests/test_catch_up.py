"""Tests for row limit backfills and reject retries, using manually calculated expected rows."""

from reelstar.plans.load.catch_up import backfill_runs, retry_rejects
from reelstar.plans.load.incremental import load_runs
from reelstar.plans.load.journal import Journal
from reelstar.plans.load.notices import COUNT_COLUMNS, read_notices
from reelstar.tables import FACTS, MOVIES, REJECTS
from tests.support import (
    assert_audit_reconciles,
    at,
    day,
    entry,
    make_dataframe,
    member,
    rows,
)


def test_backfill_increases_then_removes_limit_for_partially_loaded_runs(
    landing, warehouse
):
    landing.run(at(1), {1: 7, 2: 7, 3: 7, 4: 8}, rating=5.0, n=1)
    landing.page(at(1), 2, entry(None))
    landing.run(at(2), {2: 7}, rating=6.0, n=1)
    landing.finish(at(3), n=0)
    load_runs(landing.feed(), warehouse, limited=True)
    landing.run(at(4), {9: 9})

    status_df = Journal.of(warehouse).status(landing.feed().with_limit(3))
    assert rows(
        status_df,
        "run_ts",
        "state",
        "row_limit",
        "new_responses",
        "entries_left",
        "pending",
    ) == [
        (at(1), "loaded", 1, 0, 2, True),
        (at(2), "loaded", 1, 0, 0, False),
        (at(3), "loaded", 0, 0, 0, False),
        (at(4), "new", None, 3, None, True),
    ]
    assert rows(backfill_runs(landing.folder, warehouse, 3), "run_ts", "n") == [
        (at(1), 3)
    ]
    assert rows(warehouse.read(MOVIES), "id_pelicula", "puntuacion") == [
        (1, 5.0),
        (2, 6.0),
        (3, 5.0),
    ]

    assert rows(backfill_runs(landing.folder, warehouse), "run_ts", "n") == [
        (at(1), None)
    ]
    assert rows(warehouse.read(REJECTS), "page", "reason") == [(2, "bad_key")]
    assert rows(read_notices(warehouse), "run_ts", *COUNT_COLUMNS) == [
        (at(1), 5, 1, 3, 2, 1, 4),
        (at(2), 1, 0, 1, 0, 1, 1),
        (at(3), 0, 0, 0, 0, 1, 0),
    ]
    assert_audit_reconciles(warehouse)


def test_retry_loads_or_reclassifies_rejects_after_lookups_arrive(
    spark, landing, warehouse
):
    warehouse.append(
        FACTS,
        make_dataframe(
            spark, FACTS, [(3, 7, day(1), 1.0, None), (3, 7, day(1), None, 40)]
        ),
    )
    landing.page(
        at(1),
        1,
        entry(1),
        entry(2),
        entry(3),
        entry(1),
        entry(4),
        entry(1, title="x" * 256),
        entry(5),
    )
    landing.movie(at(1), 2, member(8), vote_average=2.5)
    landing.person(at(1), 7)
    landing.finish(at(1), n=6)
    landing.page(at(2), 1, entry(None))
    landing.finish(at(2))
    load_runs(landing.feed(), warehouse, limited=True)

    for movie_id, director_id in {1: 7, 3: 7, 4: 9, 5: 7}.items():
        landing.movie(
            at(1),
            movie_id,
            member(director_id),
            vote_average=9.0,
            vote_count=movie_id,
            after=600,
        )
    landing.person(at(1), 8)
    retried_df = retry_rejects(landing.flush(), warehouse)
    columns = (
        "run_ts",
        "pos",
        "first_reason",
        "reason",
        "id_director",
        "prom_puntuacion",
        "cant_votos",
        "new_fact",
    )
    assert rows(retried_df, *columns) == [
        (at(1), 0, "no_detail", None, 7, 9.0, 1, True),
        (at(1), 1, "no_person", None, 8, 2.5, None, True),
        (at(1), 2, "no_detail", None, 7, 1.0, 40, False),
        (at(1), 3, "no_detail", None, 7, 9.0, 1, True),
        (at(1), 4, "no_detail", "no_person", None, None, None, False),
        (at(1), 5, "no_detail", "too_long", None, None, None, False),
        (at(2), 0, "bad_key", "bad_key", None, None, None, False),
    ]
    assert rows(warehouse.read(REJECTS), "pos", "reason") == [
        (0, "bad_key"),
        (4, "no_person"),
        (5, "too_long"),
    ]
    assert rows(warehouse.read(FACTS), "id_pelicula") == [(1,), (2,), (3,), (3,)]
