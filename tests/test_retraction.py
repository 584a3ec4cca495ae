"""Tests for withdrawing loaded runs and reloading withdrawn runs."""

import uuid

import pytest

from reelstar.plans.load.catch_up import load_pending
from reelstar.plans.load.incremental import RunRefused, load_run, load_runs
from reelstar.plans.load.notices import COUNT_COLUMNS, read_notices
from reelstar.plans.load.recovery import SimulatedLoadFailure
from reelstar.plans.load.retraction import reload_withdrawn_runs, withdraw_runs
from reelstar.plans.maintain.chores import update_summary
from reelstar.plans.maintain.summary import SUMMARY
from reelstar.tables import (
    AUDIT,
    COMPLETIONS,
    DIRECTORS,
    FACTS,
    LEDGER,
    MOVIES,
    REJECTS,
    STARTS,
    WITHDRAWALS,
)
from tests.support import (
    FailingWarehouse,
    LandingZone,
    assert_audit_reconciles,
    at,
    day,
    entry,
    get_file_mtimes,
    make_dataframe,
    rows,
    read_star_schema,
)

BAD = [at(1), at(2)]
# Rows that exist before any load: a duplicate fact on a bad run's date, and a movie listed by a bad run.
OLD_FACTS = [(90, 7, day(1), 1.0), (90, 7, day(1), 1.0)]
OLD_MOVIES = [(5, "Old", None, 1.0)]


@pytest.fixture
def loaded(spark, landing, warehouse):
    warehouse.append(FACTS, make_dataframe(spark, FACTS, OLD_FACTS))
    warehouse.append(MOVIES, make_dataframe(spark, MOVIES, OLD_MOVIES))
    landing.run(at(1), {1: 7, 2: 8, 5: 7}, rating=0.5)
    landing.page(at(1), 2, entry(None))
    landing.run(at(1, 20), {1: 7}, rating=6.0)
    landing.run(at(2), {3: 9}, rating=0.5)
    landing.run(at(3), {1: 7, 3: 7, 4: 7}, rating=8.0)
    landing.page(at(3), 2, entry(6))
    load_runs(landing.feed(), warehouse)
    return warehouse


def assert_fully_retracted(warehouse):
    assert rows(warehouse.read(MOVIES), "id_pelicula", "puntuacion") == [
        (1, 6.0),
        (3, 8.0),
        (4, 8.0),
        (5, 1.0),
    ]
    assert [
        [row[0] for row in read_star_schema(warehouse)[table_name]]
        for table_name in ("dim_directores", "dim_tiempo")
    ] == [
        [7],
        [day(1), day(3)],
    ]
    assert rows(warehouse.read(FACTS), *FACTS.key, "prom_puntuacion") == [
        (1, 7, day(1), 6.0),
        *((movie_id, 7, day(3), 8.0) for movie_id in (1, 3, 4)),
        *OLD_FACTS,
    ]
    assert rows(warehouse.read(REJECTS), "run_ts", "id_pelicula") == [(at(3), 6)]
    assert [rows_inserted for *_, rows_inserted in rows(warehouse.read(AUDIT))] == [
        1,
        1,
        1,
        1,
        0,
        2,
        1,
        3,
    ]
    assert rows(warehouse.read(LEDGER).groupBy("run_ts").count()) == [
        (at(1, 20), 4),
        (at(3), 6),
    ]
    assert rows(read_notices(warehouse), "run_ts", *COUNT_COLUMNS) == [
        (at(1, 20), 1, 0, 1, 1, 1, 1),
        (at(3), 4, 1, 2, 0, 1, 3),
    ]


def test_withdrawal_replaces_or_removes_keys_and_later_loads_skip_withdrawn_runs(
    landing, loaded, open_warehouse, tmp_path
):
    assert rows(withdraw_runs(BAD, landing.folder, loaded)) == [
        ("dim_directores", None, 7, None, "replaced", at(1, 20)),
        ("dim_directores", None, 8, None, "removed", None),
        ("dim_directores", None, 9, None, "removed", None),
        ("dim_peliculas", 1, None, None, "replaced", at(1, 20)),
        ("dim_peliculas", 2, None, None, "removed", None),
        ("dim_peliculas", 3, None, None, "replaced", at(3)),
        ("dim_tiempo", None, None, day(1), "replaced", at(1, 20)),
        ("dim_tiempo", None, None, day(2), "removed", None),
        ("fact_table", 1, 7, day(1), "replaced", at(1, 20)),
        ("fact_table", 2, 8, day(1), "removed", None),
        ("fact_table", 3, 9, day(2), "removed", None),
        ("fact_table", 5, 7, day(1), "removed", None),
    ]
    warehouse = open_warehouse()
    assert_fully_retracted(warehouse)
    rewritten_partitions = (tmp_path / "warehouse" / "fact_table.revisions").glob(
        "*/id_tiempo=*"
    )
    assert sorted(partition.name for partition in rewritten_partitions) == [
        f"id_tiempo={day(1)}",
        f"id_tiempo={day(2)}",
    ]

    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    assert withdraw_runs(BAD, landing.folder, warehouse).isEmpty()
    outcomes = [
        outcome
        for _, outcome in rows(
            load_runs(landing.feed(), warehouse), "run_ts", "outcome"
        )
    ]
    assert outcomes == ["withdrawn", "loaded", "withdrawn", "loaded"]
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before


def test_interrupted_withdrawal_preserves_other_rows_and_completes_on_next_load(
    landing, loaded
):
    for table in (DIRECTORS, COMPLETIONS, LEDGER):
        with pytest.raises(SimulatedLoadFailure):
            withdraw_runs(BAD, landing.folder, FailingWarehouse(loaded, table))
        assert loaded.read(FACTS).count() == 6
        assert {(1,), (3,), (4,), (5,)} <= set(rows(loaded.read(MOVIES), "id_pelicula"))
        with pytest.raises(RunRefused, match="must be finished"):
            load_runs(landing.feed(), loaded)
    assert load_pending(landing.folder, loaded).isEmpty()
    assert_fully_retracted(loaded)


def test_withdraws_partially_loaded_latest_run_without_historical_feed(
    spark, landing, warehouse, tmp_path
):
    landing.run(at(1), {1: 7})
    load_runs(landing.feed(), warehouse)
    tables_before = read_star_schema(warehouse)
    landing.run(at(40), {1: 7, 2: 8})
    with pytest.raises(SimulatedLoadFailure):
        load_run(landing.feed(), FailingWarehouse(warehouse, FACTS), limit=None)
    update_summary(landing.feed(), warehouse)

    withdraw_runs([at(40)], LandingZone(spark, tmp_path / "purged").flush(), warehouse)
    assert load_run(landing.feed(), warehouse, limit=None) == at(1)
    assert read_star_schema(warehouse) == tables_before
    update_summary(landing.feed(), warehouse)
    assert rows(warehouse.read(SUMMARY), "month_start") == [(day(1),)]


def test_reload_inserts_missing_keys_with_updated_values_despite_interruptions(
    spark, landing, warehouse, tmp_path
):
    landing.run(at(1), {1: 7, 2: 8, 3: 9}, rating=0.5, n=2)
    landing.run(at(2), {1: 7}, rating=6.0)
    load_runs(landing.feed(), warehouse, limited=True)
    withdraw_runs([at(1)], landing.folder, warehouse)
    landing.page(
        at(1),
        1,
        *(entry(movie_id, vote_average=9.0) for movie_id in (1, 2, 3)),
        after=5,
    )

    with pytest.raises(RunRefused, match="never been loaded"):
        reload_withdrawn_runs([at(1), at(3)], landing.flush(), warehouse)
    with pytest.raises(RunRefused, match="is not in"):
        reload_withdrawn_runs(
            [at(1)], LandingZone(spark, tmp_path / "purged").flush(), warehouse
        )
    for table in (COMPLETIONS, WITHDRAWALS, STARTS):
        with pytest.raises(SimulatedLoadFailure):
            reload_withdrawn_runs(
                [at(1)], landing.folder, FailingWarehouse(warehouse, table)
            )
        assert rows(read_notices(warehouse), "run_ts") == [(at(2),)]
    assert rows(
        load_pending(landing.folder, warehouse, limited=True), "run_ts", "outcome"
    ) == [(at(1), "loaded")]

    assert rows(warehouse.read(MOVIES), "id_pelicula", "puntuacion") == [
        (1, 6.0),
        (2, 9.0),
    ]
    assert rows(warehouse.read(FACTS), *FACTS.key) == [
        (1, 7, day(1)),
        (1, 7, day(2)),
        (2, 8, day(1)),
    ]
    assert rows(read_notices(warehouse), "run_ts", *COUNT_COLUMNS) == [
        (at(1), 2, 0, 1, 1, 1, 2),
        (at(2), 1, 0, 1, 1, 1, 1),
    ]
    assert_audit_reconciles(warehouse)
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    reload_withdrawn_runs([at(1)], landing.folder, warehouse)
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before
