"""Tests comparing reports on a small feed and warehouse with manually calculated results."""

from datetime import date, timedelta

import pytest

from reelstar.plans.fetch import queries as fetch
from reelstar.plans.load.queries import crawl_and_load
from reelstar.plans.monitor import queries as monitor
from reelstar.plans.reports import queries as reports
from reelstar.tables import DATES, DIRECTORS, FACTS, MOVIES, RAW_PERSON
from tests.support import LandingZone, at, day, entry, member, rows

BIRTH_DATE = date(1970, 7, 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    landing = LandingZone(spark, tmp_path_factory.mktemp("by_hand"))
    # Movie 1, director 7, one date and one fact have duplicate keys. Movie 4, director 9 and day 2 lack dimension rows.
    landing.add(
        MOVIES,
        (1, "Movie 1", 2020, 7.0, 90, "es", 10.0),
        (1, "Old", None, None, None, "En", 5.0),
    )
    landing.add(
        MOVIES,
        (2, "movie 2", 2020, None, None, None, 20.0),
        (3, "", None, 0.0, 0, "es", 0.0),
    )
    landing.add(
        DIRECTORS,
        (7, "Person 7", BIRTH_DATE, None),
        (7, "Ann", None, "France"),
        (8, "Bo", None, "N/A"),
    )
    landing.add(
        DATES, (day(1), 2024, 1, 1), (day(1), 2024, 1, 1), (day(32), 2024, 2, 1)
    )
    landing.add(
        FACTS,
        (1, 7, day(1), 6.0, None, 2.0, 40.0),
        (1, 7, day(1), 4.0, 10, None, 30.0),
        (1, 7, day(32), 8.0, 30, 6.0, 0.0),
        (2, 7, day(1), 2.0, 10, 4.0, 80.0),
        (3, 8, day(1), 9.0, 0, None, None),
        (3, 9, day(2), None, 5, 1.0, 50.0),
        (4, 9, day(2), None, 5, 2.0, 50.0),
    )

    landing.page(at(1), 1, entry(1, vote_average=None), entry(None), entry(2), entry(5))
    landing.page(at(1), 2, entry(1, vote_average=None), entry(1, title="movie 1"))
    landing.movie(at(1), 1, member(6, "Writer"), member(7), member(8))
    landing.movie(at(1), 2, member(8))
    landing.movie(at(1), 99, member(9))
    landing.respond(RAW_PERSON, at(1), 7, '{"birthday":"é"}', after=1)
    landing.add(RAW_PERSON, landing.respond(RAW_PERSON, at(1), 7, "{}", after=2))
    landing.respond(RAW_PERSON, at(1), 8, None, status=None, after=3)
    landing.finish(at(1), n=2)

    landing.page(at(2), 1, entry(1), status=500)
    landing.finish(at(2), n=21)
    landing.run(at(3), {1: 7, 2: 7, 6: 7})
    return landing.flush().root


def test_fetch_health_counts_duplicate_responses_once(spark, data_dir):
    first_row, *_ = rows(monitor.fetch_health(spark, data_dir).where("feed = 'person'"))
    assert first_row == (
        "person",
        at(1),
        3,
        1,
        2,
        1,
        1,
        19,
        at(1) + timedelta(minutes=1),
        at(1) + timedelta(minutes=3),
    )


def test_paging_duplicates_comparison_is_null_safe_and_case_sensitive(spark, data_dir):
    assert rows(monitor.paging_duplicates(spark, data_dir)) == [
        (at(1), 1, 3, 2, 2, 1, 0, None)
    ]


def test_listing_changes_skip_failed_runs_and_count_null_ids_in_positions(
    spark, data_dir
):
    assert rows(monitor.listing_changes(spark, data_dir)) == [
        (at(3), 1, at(1), 1, 1, "same"),
        (at(3), 2, at(1), 2, 3, "up"),
        (at(3), 5, at(1), None, 4, "left"),
        (at(3), 6, at(1), 3, None, "entered"),
    ]


def test_dimension_value_is_stale_only_if_no_stored_row_matches(spark, data_dir):
    assert rows(monitor.stale_dimension_values(spark, data_dir)) == [
        ("dim_peliculas", 1, "idioma_original", at(3), "changed"),
        ("dim_peliculas", 1, "presupuesto", at(3), "lost"),
        ("dim_peliculas", 2, "idioma_original", at(3), "gained"),
        ("dim_peliculas", 2, "presupuesto", at(3), "lost"),
        ("dim_peliculas", 2, "puntuacion", at(3), "gained"),
        ("dim_peliculas", 2, "titulo", at(3), "changed"),
    ]


def test_column_profile_counts_duplicate_rows_and_placeholders(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in rows(monitor.warehouse_column_profile(spark, data_dir))
    }
    assert len(profile) == 22
    assert profile["dim_peliculas", "titulo"] == (4, 0, 4, 1)
    assert profile["dim_directores", "nacionalidad"] == (3, 1, 2, 1)
    assert profile["dim_tiempo", "id_tiempo"] == (3, 0, 2, 0)
    assert profile["fact_table", "recaudacion"] == (7, 1, 5, 1)


def test_integrity_check_reports_missing_dimension_keys(spark, data_dir):
    assert rows(
        monitor.warehouse_integrity(spark, data_dir)
        .where("finding = 'missing_key'")
        .drop("finding")
    ) == [
        ("dim_directores", None, 9, None, 2),
        ("dim_peliculas", 4, None, None, 1),
        ("dim_tiempo", None, None, day(2), 2),
    ]


def test_calendar_rollup_merges_duplicate_facts_and_excludes_unmatched_dates(
    spark, data_dir
):
    assert rows(reports.calendar_rollup(spark, data_dir)) == [
        ("all", None, None, None, 4, 3, 4.0, 6.4),
        ("day", 2024, 1, 1, 3, 3, 3.0, 4.0),
        ("day", 2024, 2, 1, 1, 1, 6.0, 8.0),
        ("month", 2024, 1, None, 3, 3, 3.0, 4.0),
        ("month", 2024, 2, None, 1, 1, 6.0, 8.0),
        ("year", 2024, None, None, 4, 3, 4.0, 6.4),
    ]


def test_director_scorecard_uses_latest_facts_and_breaks_ties_by_id(spark, data_dir):
    assert rows(reports.director_scorecard(spark, data_dir)) == [
        (7, "Person 7", "France", 2, 2, 80.0, 2, 6.5),
        (8, "Bo", "N/A", 1, 1, None, None, None),
        (9, None, None, 2, 1, 100.0, 3, None),
    ]


def test_cube_uses_placeholders_for_missing_dimension_rows(spark, data_dir):
    assert rows(reports.nationality_language_cube(spark, data_dir)) == [
        ("all", None, None, 6, 4, 3, 3.0),
        ("both", "France", "Desconocido", 1, 1, 1, 4.0),
        ("both", "France", "es", 2, 1, 1, 4.0),
        ("both", "N/A", "Desconocido", 1, 1, 1, 2.0),
        ("both", "N/A", "es", 2, 1, 2, 1.0),
        ("country", "France", None, 3, 2, 1, 4.0),
        ("country", "N/A", None, 3, 2, 2, 1.5),
        ("language", None, "Desconocido", 2, 2, 2, 3.0),
        ("language", None, "es", 4, 2, 3, 3.0),
    ]


def test_return_on_budget_uses_latest_known_revenue_and_max_budget(spark, data_dir):
    assert rows(reports.return_on_budget(spark, data_dir)) == [
        (1, 2020, 10.0, 40.0, 30.0, 4.0, 1, 4.0),
        (2, 2020, 20.0, 80.0, 60.0, 4.0, 1, 4.0),
    ]


def test_request_urls_respect_per_run_row_limit(spark, data_dir):
    requests = rows(fetch.request_urls(spark, data_dir), "run_ts", "url")
    assert [url for run_ts, url in requests if run_ts != at(3)] == [
        "/discover/movie?language=es&page=1",
        "/movie/1?language=es&append_to_response=credits,watch/providers",
        "/person/7?language=es",
        "/discover/movie?language=es&page=1",
        "/discover/movie?language=es&page=2",
    ]
    assert len(requests) == 10


def test_replayed_crawl_returns_latest_usable_body(spark, data_dir):
    responses = [
        row[1:]
        for row in rows(
            fetch.crawl_and_land(spark, data_dir),
            "run_ts",
            "feed",
            "request_key",
            "body",
        )
    ]
    assert [(feed, key, body is not None) for feed, key, body in responses[:5]] == [
        ("detail", 1, True),
        ("detail", 2, True),
        ("detail", 5, False),
        ("listing", 1, True),
        ("listing", 2, True),
    ]
    assert responses[5:8] == [
        ("person", 7, '{"birthday":"é"}'),
        ("person", 8, None),
        ("listing", 1, None),
    ]


def test_crawl_and_load_appends_only_new_keys(spark, data_dir):
    assert rows(crawl_and_load(spark, data_dir), "table_name", *FACTS.key) == [
        ("dim_peliculas", 6, None, None),
        ("dim_tiempo", None, None, day(3)),
        *(("fact_table", movie_id, 7, day(3)) for movie_id in (1, 2, 6)),
    ]
