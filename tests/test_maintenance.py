"""Tests for maintenance jobs that rewrite existing tables. Each job must be idempotent."""

from datetime import date

import pytest

from reelstar.plans.extract.documents import (
    explode_entries,
    get_listing_pages,
    parse_movie_documents,
)
from reelstar.plans.load.incremental import load_runs
from reelstar.plans.maintain.chores import repair_links
from reelstar.plans.maintain.dimensions import fill_directors, merge_movies
from reelstar.plans.maintain.facts import (
    migrate_facts,
    restate_days,
    get_fallback_details,
)
from reelstar.plans.maintain.history import (
    HISTORY,
    extend_history,
    sightings,
    apply_scd2_changes,
)
from reelstar.plans.maintain.repair import (
    add_missing_members,
    dropped_rows_table,
    deduplicate_table,
)
from reelstar.plans.maintain.summary import SUMMARY, refresh_summary, summarise_months
from reelstar.sources.landing import TableFolder
from reelstar.tables import DATES, DIRECTORS, FACTS, MOVIES
from tests.support import at, day, entry, make_dataframe, member, rows


def entries(spark, table, values):
    """Build enriched entries for page 1 from tuples of run timestamp, position and ``table`` column values."""
    ddl = f"page bigint, run_ts timestamp_ntz, pos int, {table.ddl}"
    return make_dataframe(spark, ddl, [(1, *row) for row in values])


def list_table_files(warehouse, table, partition_value):
    files = TableFolder(warehouse.spark, warehouse.root).read(table).inputFiles()
    return {path for path in files if partition_value in path}


def test_merge_movies_upserts_first_entry_of_latest_run(spark, warehouse):
    warehouse.append(
        MOVIES,
        make_dataframe(
            spark, MOVIES, [(1, "A"), (1, "A"), (2, "B"), (2, None), (3, "C"), (3, "C")]
        ),
    )
    entries_df = entries(
        spark,
        MOVIES,
        [
            (at(1), 0, 1, "A"),
            (at(1), 1, 2, "B"),
            (at(2), 2, 2, None),
            (at(2), 3, 2, "b"),
        ],
    )
    entries_df = entries_df.union(entries(spark, MOVIES, [(at(1), 4, 4, "D")]))
    assert rows(merge_movies(entries_df, warehouse)) == [
        (1, "unchanged"),
        (2, "updated"),
        (4, "inserted"),
    ]
    assert set(rows(merge_movies(entries_df, warehouse), "action")) == {("unchanged",)}
    assert rows(warehouse.read(MOVIES), "id_pelicula", "titulo") == [
        (1, "A"),
        (2, None),
        (3, "C"),
        (3, "C"),
        (4, "D"),
    ]


def test_fill_directors_backfills_only_missing_values(spark, warehouse):
    birth_date = date(1970, 1, 1)
    existing_rows = [
        (1, "A", None, "N/A"),
        (1, "A", birth_date, "Chile"),
        (2, "B", None, ""),
        (3, "C", day(1), "n/a"),
    ]
    warehouse.append(DIRECTORS, make_dataframe(spark, DIRECTORS, existing_rows))
    people_df = make_dataframe(
        spark,
        "run_ts timestamp_ntz, id_director bigint, fecha_nacimiento date, nacionalidad string",
        [
            (at(1), 1, birth_date, "Peru"),
            (at(2), 1, None, "Chile"),
            (at(3), 1, None, "x" * 256),
            (at(1), 2, None, "N/A"),
            (at(1), 3, birth_date, "Peru"),
        ],
    )
    assert rows(fill_directors(people_df, warehouse)) == [existing_rows[1]]
    assert rows(fill_directors(people_df, warehouse)) == []
    assert rows(warehouse.read(DIRECTORS)) == [existing_rows[1], *existing_rows[1:]]


def test_incremental_history_matches_single_batch_history(spark, open_warehouse):
    entry_rows = [
        (at(1), 0, 1, "A"),
        (at(1), 1, 1, "x"),
        (at(1), 2, 2, None),
        (at(2), 0, 1, None),
        (at(4), 0, 1, "A"),
    ]
    entry_rows += [(at(4), 1, 2, None)]
    incremental_warehouse = open_warehouse("stepwise")
    batch_warehouse = open_warehouse("at_once")
    for day_num in (1, 2, 2, 4):
        extend_history(
            entries(
                spark, MOVIES, [row for row in entry_rows if row[0] == at(day_num)]
            ),
            incremental_warehouse,
        )
    extend_history(entries(spark, MOVIES, entry_rows), batch_warehouse)
    history_df = batch_warehouse.read(HISTORY)
    assert rows(
        history_df, "id_pelicula", "version_no", "titulo", "valid_from", "valid_to"
    ) == [
        (1, 1, "A", at(1), at(2)),
        (1, 2, None, at(2), at(4)),
        (1, 3, "A", at(4), None),
        (2, 1, None, at(1), None),
    ]
    assert rows(incremental_warehouse.read(HISTORY)) == rows(history_df)


def test_history_accepts_late_run_only_when_subsequent_runs_are_replayed(
    spark, warehouse
):
    on_time_rows = [(at(1), 0, 1, "A"), (at(3), 0, 1, "A"), (at(4), 0, 1, "C")]
    late_rows = [(at(2), 0, 1, "B")]
    extend_history(entries(spark, MOVIES, on_time_rows), warehouse)
    with pytest.raises(ValueError, match="all runs from then on"):
        extend_history(entries(spark, MOVIES, late_rows), warehouse)
    extend_history(entries(spark, MOVIES, late_rows + on_time_rows[1:]), warehouse)
    assert rows(
        warehouse.read(HISTORY), "version_no", "titulo", "valid_from", "valid_to"
    ) == [
        (1, "A", at(1), at(2)),
        (2, "B", at(2), at(3)),
        (3, "A", at(3), at(4)),
        (4, "C", at(4), None),
    ]


def test_history_does_not_reapply_runs_left_unrecorded_by_interrupted_job(
    spark, warehouse
):
    entries_df = entries(spark, MOVIES, [(at(1), 0, 1, "A"), (at(2), 0, 1, "B")])
    warehouse.replace(
        HISTORY, apply_scd2_changes(warehouse.read(HISTORY), sightings(entries_df))
    )
    extend_history(entries_df, warehouse)
    assert rows(warehouse.read(HISTORY), "version_no", "titulo") == [(1, "A"), (2, "B")]


def test_restate_days_rewrites_only_affected_partitions(spark, warehouse):
    existing_rows = [
        (1, 7, day(1), 1.0),
        (1, 7, day(2), 2.0),
        (1, 8, day(2), 2.0),
        (2, 7, day(2), 3.0),
        (2, 7, day(2), 3.0),
    ]
    warehouse.append(FACTS, make_dataframe(spark, FACTS, existing_rows))
    files_before = list_table_files(warehouse, FACTS, "2024-01-01")
    entry_rows = [
        (at(2), 0, 1, 7, day(2), 4.0),
        (at(2, 20), 0, 1, 9, day(2), None),
        (at(2), 1, 3, 7, day(2), 5.0),
    ]
    actions = [
        rows(
            restate_days(entries(spark, FACTS, entry_rows), warehouse),
            "id_pelicula",
            "action",
        )
        for _ in range(2)
    ]
    assert actions == [
        [(1, "replaced"), (3, "inserted")],
        [(1, "replaced"), (3, "replaced")],
    ]
    expected = [
        existing_rows[0],
        entry_rows[1][2:],
        *existing_rows[3:],
        entry_rows[2][2:],
    ]
    assert rows(warehouse.read(FACTS), *FACTS.key, "prom_puntuacion") == expected
    assert list_table_files(warehouse, FACTS, "2024-01-01") == files_before != set()


def test_fallback_details_use_latest_prior_document_with_director(landing):
    landing.movie(at(1), 1, member(7), vote_count=1)
    landing.movie(at(2), 1, member(8))
    landing.movie(at(3), 1, vote_count=3)
    landing.page(at(4), 1, entry(1), entry(1), entry(2), entry(3), entry(None))
    landing.movie(at(4), 3)
    for movie_id in (1, 2):
        landing.movie(at(5), movie_id, member(9))
    feed = landing.feed()
    fallback_df = get_fallback_details(
        explode_entries(get_listing_pages(feed.listing)),
        parse_movie_documents(feed.detail),
    )
    assert rows(
        fallback_df, "id_pelicula", "detail_run_ts", "id_director", "cant_votos"
    ) == [
        (1, at(2), 8, None),
        (2, None, None, None),
    ]


def test_deduplication_keeps_most_complete_row_and_archives_dropped_rows(
    spark, warehouse
):
    complete_row = (1, 7, day(2), 1.0, 1)
    partial_row = (1, 7, day(2), 9.0, None)
    duplicate_row = (2, 7, day(2), None, None)
    unique_row = (1, 7, day(1), None, None)
    warehouse.append(
        FACTS,
        make_dataframe(
            spark,
            FACTS,
            [
                unique_row,
                complete_row,
                partial_row,
                partial_row,
                duplicate_row,
                duplicate_row,
                duplicate_row,
            ],
        ),
    )
    files_before = list_table_files(warehouse, FACTS, "2024-01-01")
    assert rows(deduplicate_table(FACTS, warehouse), "id_pelicula", "removed") == [
        (1, 2),
        (2, 2),
    ]
    assert deduplicate_table(FACTS, warehouse).isEmpty()
    columns = FACTS.columns[:5]
    assert rows(warehouse.read(FACTS), *columns) == [
        unique_row,
        complete_row,
        duplicate_row,
    ]
    assert rows(warehouse.read(dropped_rows_table(FACTS)), *columns, "copies") == [
        (*partial_row, 2),
        (*duplicate_row, 2),
    ]
    assert list_table_files(warehouse, FACTS, "2024-01-01") == files_before != set()


def test_missing_dimension_rows_are_added_once(spark, warehouse):
    warehouse.append(
        FACTS,
        make_dataframe(
            spark,
            FACTS,
            [(1, 7, day(1)), (1, 8, day(1)), (1, 9, day(1)), (2, 9, day(1))],
        ),
    )
    warehouse.append(DIRECTORS, make_dataframe(spark, DIRECTORS, [(7, "Stored")]))
    source_df = make_dataframe(spark, DIRECTORS, [(6, "Idle"), (7, "Fed"), (8, "Fed")])
    for _ in range(2):
        assert rows(add_missing_members(DIRECTORS, warehouse, source_df)) == [(9,)]
    add_missing_members(DATES, warehouse, make_dataframe(spark, DATES, []))
    assert rows(warehouse.read(DIRECTORS), "id_director", "nombre") == [
        (7, "Stored"),
        (8, "Fed"),
    ]
    assert rows(warehouse.read(DATES)) == [(day(1), 2024, 1, 1)]


def test_migrate_facts_completes_partial_migration_and_preserves_duplicates(
    spark, warehouse
):
    facts_df = make_dataframe(
        spark, FACTS, [(1, 7, day(1)), (1, 7, day(1)), (1, 7, day(2))]
    )
    migrate_facts(make_dataframe(spark, FACTS, [(1, 7, day(1))]), warehouse)
    for _ in range(2):
        migrate_facts(facts_df, warehouse)
        assert rows(warehouse.read(FACTS)) == rows(facts_df)


def test_refresh_summary_rewrites_only_changed_months_and_matches_full_recompute(
    spark, warehouse
):
    warehouse.append(
        FACTS,
        make_dataframe(
            spark, FACTS, [(1, 7, day(n), None, n, float(n)) for n in (1, 31, 40, 70)]
        ),
    )
    refresh_summary(warehouse)
    files_before = list_table_files(warehouse, SUMMARY, "2024-02-01")
    new_facts_df = make_dataframe(
        spark, FACTS, [(1, 7, day(15), None, 99, 4.0, 5.0), (1, 7, day(71))]
    )
    warehouse.append(FACTS, new_facts_df)
    refresh_summary(warehouse, new_facts_df)
    summary = rows(warehouse.read(SUMMARY))
    assert summary == rows(summarise_months(warehouse.read(FACTS)))
    assert summary[0] == (1, day(1), 3, 12.0, 31.0, 31, 5.0)
    assert list_table_files(warehouse, SUMMARY, "2024-02-01") == files_before != set()


def test_repair_links_does_not_block_late_arriving_dimension_rows(
    spark, landing, warehouse
):
    warehouse.append(FACTS, make_dataframe(spark, FACTS, [(5, 9, day(1))]))
    unresolved_df = repair_links(landing.feed(), warehouse)
    assert rows(unresolved_df) == [
        ("dim_directores", 1),
        ("dim_peliculas", 1),
        ("dim_tiempo", 0),
    ]
    landing.run(at(2), {5: 9})
    load_runs(landing.feed(), warehouse)
    assert rows(warehouse.read(MOVIES), "titulo") == [("Movie 5",)]
    assert rows(warehouse.read(DIRECTORS), "nombre") == [("Person 9",)]


def test_closed_versions_are_rewritten_only_when_affected_by_late_run(spark, warehouse):
    entry_rows = [
        (at(1), 0, 1, "A"),
        (at(2), 0, 1, "B"),
        (at(4), 0, 1, "C"),
        (at(3), 0, 1, "C"),
    ]
    extend_history(entries(spark, MOVIES, entry_rows[:2]), warehouse)
    files_before = list_table_files(warehouse, HISTORY, "2024-01-02")
    extend_history(entries(spark, MOVIES, entry_rows[2:3]), warehouse)
    extend_history(entries(spark, MOVIES, entry_rows[2:]), warehouse)
    assert list_table_files(warehouse, HISTORY, "2024-01-02") == files_before != set()
    for reader in (warehouse, TableFolder(spark, warehouse.root)):
        assert rows(reader.read(HISTORY), "titulo", "valid_to") == [
            ("A", at(2)),
            ("B", at(3)),
            ("C", None),
        ]
