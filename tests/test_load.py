"""Tests for the insert-only incremental load."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pytest

from reelstar.operators.pruning import TimeRange
from reelstar.plans.load.incremental import (
    RunRefused,
    load_run,
    load_runs,
    filter_new_rows,
    get_pending_runs,
)
from reelstar.plans.load.recovery import (
    SimulatedLoadFailure,
    FaultInjectingWarehouse,
    with_retries,
)
from reelstar.tables import (
    AUDIT,
    DATES,
    DIRECTORS,
    FACTS,
    MOVIES,
    RAW_LISTING,
    REJECTS,
    STAR,
)
from tests.support import (
    at,
    day,
    entry,
    get_executed_plan,
    make_dataframe,
    member,
    rows,
    read_star_schema,
)


@pytest.fixture
def awkward_run(landing):
    """Land a single-page run with duplicates, missing values and every reject reason."""
    run_ts = at(1)
    landing.page(
        run_ts,
        1,
        entry(30),
        entry(10, vote_average=6.0),
        entry(30),
        entry(10, vote_average=6.5),
        entry(20, release_date="", title="😀" * 255),
        entry(40, title="x" * 255 + " "),
        entry(50),
        entry(60),
        entry(70),
        entry(None),
    )
    measures = {
        "vote_average": 7.125,
        "vote_count": 120,
        "popularity": 90.5,
        "revenue": 3_000_000_001,
    }
    landing.movie(
        run_ts,
        30,
        member(2),
        member(1),
        budget=10,
        runtime=101,
        spoken_languages=[{"name": "Ñ"}],
        **measures,
    )
    landing.movie(run_ts, 10, member(2), budget=0)
    landing.movie(run_ts, 20, member(3), spoken_languages=[{"name": None}])
    landing.movie(run_ts, 40, member(4))
    landing.movie(run_ts, 50, member(5, "director"))
    landing.movie(run_ts, 70, member(7))
    landing.person(run_ts, 2)
    landing.person(run_ts, 3, birthday=None, place=None)
    landing.person(run_ts, 4)
    landing.person(at(2), 7)
    landing.finish(run_ts)
    return landing


EDGE_CASE_STAR_ROWS = {
    "dim_peliculas": [
        (10, "Movie 10", 2020, 6.0, None, "Desconocido", 0.0),
        (20, "😀" * 255, None, 7.0, None, None, None),
        (30, "Movie 30", 2020, 7.0, 101, "Ñ", 10.0),
    ],
    "dim_directores": [
        (2, "Person 2", date(1970, 7, 30), "France"),
        (3, "Person 3", None, "N/A"),
    ],
    "dim_tiempo": [(day(1), 2024, 1, 1)],
    "fact_table": [
        (10, 2, day(1), None, None, None, None),
        (20, 3, day(1), None, None, None, None),
        (30, 2, day(1), 7.125, 120, 90.5, 3_000_000_001.0),
    ],
}
EDGE_CASE_AUDIT_ROWS = [
    (at(1), "dim_directores", 2, 2),
    (at(1), "dim_peliculas", 4, 3),
    (at(1), "dim_tiempo", 1, 1),
    (at(1), "fact_table", 3, 3),
]
EDGE_CASE_REJECT_ROWS = [
    (5, "too_long"),
    (6, "no_director"),
    (7, "no_detail"),
    (8, "no_person"),
    (9, "bad_key"),
]


def assert_edge_case_run_is_loaded(warehouse):
    assert read_star_schema(warehouse) == EDGE_CASE_STAR_ROWS
    assert rows(warehouse.read(REJECTS), "pos", "reason") == EDGE_CASE_REJECT_ROWS
    assert rows(warehouse.read(AUDIT)) == EDGE_CASE_AUDIT_ROWS


def test_load_populates_star_schema_and_is_idempotent_across_sessions(
    awkward_run, open_warehouse
):
    for _ in range(2):
        warehouse = open_warehouse()
        outcomes_df = load_runs(awkward_run.feed(), warehouse)
        assert rows(outcomes_df, "outcome", "rejected") == [("loaded", 5)]
        assert_edge_case_run_is_loaded(warehouse)


def test_load_recovers_with_correct_counts_from_failure_after_any_append(
    awkward_run, open_warehouse
):
    for table in STAR:
        with pytest.raises(SimulatedLoadFailure):
            load_runs(
                awkward_run.feed(), FaultInjectingWarehouse(open_warehouse(), table)
            )
        assert open_warehouse().read(AUDIT).isEmpty()
        assert open_warehouse().read(FACTS).isEmpty() == (table is not FACTS)
    load_runs(awkward_run.feed(), open_warehouse())
    assert_edge_case_run_is_loaded(open_warehouse())


def test_incremental_loads_match_single_batch_load(landing, open_warehouse):
    incremental_warehouse = open_warehouse("stepwise")
    batch_warehouse = open_warehouse("at_once")
    runs = [
        (at(1), {1: 7, 2: 7}, 5.0),
        (at(1, 23), {1: 7, 2: 8}, 6.0),
        (at(2), {1: 7, 3: 9}, 7.0),
    ]
    for run_ts, directors, rating in runs:
        landing.run(run_ts, directors, rating)
        outcomes_df = load_runs(
            get_pending_runs(landing.flush(), incremental_warehouse),
            incremental_warehouse,
        )
        assert rows(outcomes_df, "run_ts") == [(run_ts,)]
    load_runs(landing.feed(), batch_warehouse)

    assert read_star_schema(incremental_warehouse) == read_star_schema(batch_warehouse)
    assert rows(incremental_warehouse.read(AUDIT)) == rows(batch_warehouse.read(AUDIT))
    assert rows(batch_warehouse.read(MOVIES), "id_pelicula", "puntuacion") == [
        (1, 5.0),
        (2, 5.0),
        (3, 7.0),
    ]
    assert rows(batch_warehouse.read(FACTS), *FACTS.key, "prom_puntuacion") == [
        (1, 7, day(1), 5.0),
        (1, 7, day(2), 7.0),
        (2, 7, day(1), 5.0),
        (2, 8, day(1), 6.0),
        (3, 9, day(2), 7.0),
    ]


def test_load_run_defaults_to_first_fifteen_entries_of_latest_valid_run(
    landing, warehouse
):
    landing.run(at(1), {99: 7})
    landing.run(at(2), {movie_id: 7 for movie_id in range(20, 0, -1)})
    landing.page(at(3), 1, entry(98), status=500)
    landing.finish(at(3))
    assert load_run(landing.feed(), warehouse) == at(2)
    assert rows(warehouse.read(MOVIES), "id_pelicula") == [
        (movie_id,) for movie_id in range(6, 21)
    ]


def test_duplicates_count_toward_limit_and_zero_limit_loads_only_date_dimension(
    awkward_run, open_warehouse
):
    limit_three_warehouse = open_warehouse("three")
    limit_zero_warehouse = open_warehouse("none")
    load_run(awkward_run.feed(), limit_three_warehouse, at(1), limit=3)
    load_run(awkward_run.feed(), limit_zero_warehouse, at(1), limit=0)
    assert rows(limit_three_warehouse.read(MOVIES), "id_pelicula") == [(10,), (30,)]
    assert [
        len(table_rows)
        for table_rows in read_star_schema(limit_zero_warehouse).values()
    ] == [0, 0, 1, 0]
    assert rows(limit_zero_warehouse.read(AUDIT), "rows_staged", "rows_inserted") == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 1),
    ]


def test_rejected_run_raises_with_reason_and_writes_nothing(
    awkward_run, warehouse, tmp_path
):
    awkward_run.respond(RAW_LISTING, at(2), 1, {"success": False})
    awkward_run.finish(at(2))
    for run_ts, reason in {
        at(1): "5 entries",
        at(2): "listing page",
        at(3): "not finished",
    }.items():
        with pytest.raises(RunRefused, match=reason):
            load_run(awkward_run.feed(), warehouse, run_ts, limit=None, strict=True)
    assert not Path(tmp_path / "warehouse").exists()


def test_strict_load_skips_rejected_run_and_loads_valid_run(landing, warehouse):
    landing.run(at(1), {1: 7, 2: 8}, rating=5.0)
    landing.page(at(1), 2, entry(None))
    landing.run(at(2), {1: 7}, rating=6.0)
    assert rows(load_runs(landing.feed(), warehouse, strict=True), "outcome") == [
        ("loaded",),
        ("rejected",),
    ]
    assert rows(warehouse.read(MOVIES), "id_pelicula", "puntuacion") == [(1, 6.0)]
    assert rows(warehouse.read(DIRECTORS), "id_director") == [(7,)]
    assert rows(warehouse.read(FACTS), *FACTS.key) == [(1, 7, day(2))]


def test_load_preserves_existing_rows_including_duplicates(spark, landing, warehouse):
    existing_rows = [
        (7, "Old", None, None),
        (7, "Old", None, None),
        (7, "Other", None, "Chile"),
    ]
    warehouse.append(DIRECTORS, make_dataframe(spark, DIRECTORS, existing_rows))
    warehouse.append(DATES, make_dataframe(spark, DATES, [(day(1), 2024, 1, 1)] * 2))
    landing.run(at(1), {1: 7})
    load_runs(landing.feed(), warehouse)
    assert rows(warehouse.read(DIRECTORS)) == existing_rows
    assert warehouse.read(DATES).count() == 2


def test_filter_new_rows_prunes_fact_columns_and_partitions(spark, warehouse, settings):
    warehouse.append(
        FACTS, make_dataframe(spark, FACTS, [(1, 7, day(1)), (1, 7, day(2))])
    )
    incoming_df = make_dataframe(spark, FACTS, [(1, 7, day(2)), (2, 7, day(2))])
    new_df = filter_new_rows(FACTS, incoming_df, TimeRange.at(at(2)), warehouse)
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(new_df)
    assert rows(new_df, "id_pelicula") == [(2,)]
    assert "ReadSchema: struct<id_pelicula:bigint,id_director:bigint>" in plan
    assert "id_tiempo=2024-01-02" in plan and "id_tiempo=2024-01-01" not in plan


@pytest.mark.parametrize(("failures", "attempts"), [(0, 1), (5, 6), (9, 6)])
def test_failed_job_is_retried_up_to_five_times(failures, attempts):
    calls = []

    def job():
        calls.append(1)
        if len(calls) <= failures:
            raise OSError

    with pytest.raises(OSError) if failures >= attempts else nullcontext():
        with_retries(job, delay=0)
    assert len(calls) == attempts
