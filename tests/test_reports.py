"""Edge-case tests for reports and data quality checks on small datasets."""

from datetime import date

from reelstar.plans.monitor.responses import (
    QUARANTINE,
    union_responses,
    profile_field_types,
    quarantine_responses,
)
from reelstar.plans.monitor.warehouse import (
    compute_daily_volumes,
    find_duplicate_movies,
    repeated_keys,
)
from reelstar.plans.reports import rankings, rollups, series
from reelstar.sources.payloads import DETAIL, PAYLOADS
from reelstar.tables import (
    DATES,
    DIRECTORS,
    FACTS,
    MOVIES,
    RAW_DETAIL,
    RAW_LISTING,
    RAW_PERSON,
)
from tests.support import at, day, get_executed_plan, make_dataframe, rows


def popularity(spark, *values):
    """Build a facts DataFrame from (movie ID, day number, popularity) tuples."""
    return make_dataframe(
        spark,
        FACTS,
        [
            (movie_id, 7, day(day_num), None, None, value)
            for movie_id, day_num, value in values
        ],
    )


def test_missed_load_does_not_break_streak(spark):
    facts_df = popularity(
        spark, (1, 1, 5.0), (1, 3, 6.0), (1, 3, 2.0), (2, 4, None), (1, 5, 1.0)
    )
    assert rows(series.find_streaks(facts_df)) == [
        (1, day(1), day(3), 2, 6.0, False),
        (1, day(5), day(5), 1, 1.0, True),
        (2, day(4), day(4), 1, None, False),
    ]


def test_forward_fill_uses_only_past_values(spark):
    filled_df = series.forward_fill_daily_series(
        popularity(spark, (1, 1, None), (1, 2, 0.0), (1, 5, None))
    )
    assert rows(filled_df, "id_tiempo", "popularidad", "age_days") == [
        (day(1), None, 0),
        (day(2), 0.0, 0),
        (day(3), 0.0, 1),
        (day(4), 0.0, 2),
        (day(5), 0.0, 0),
    ]


def test_lift_baseline_window_uses_calendar_days(spark):
    lift_df = series.compute_popularity_lift(
        popularity(spark, (1, 1, 0.0), (1, 8, 2.0), (1, 9, 6.0), (1, 17, 1.0))
    )
    actual = [row[1:] for row in rows(lift_df, "id_tiempo", "baseline_days", "lift")]
    assert actual == [(0, None), (1, None), (1, 3.0), (0, None)]


def test_vote_count_change_does_not_overflow(spark):
    facts_df = make_dataframe(
        spark,
        FACTS,
        [(1, 7, day(1), None, 2**31 - 1), (1, 7, day(4), None, -5), (1, 7, day(5))],
    )
    changes = rows(
        series.compute_snapshot_changes(facts_df),
        "gap_days",
        "votes_change",
        "total_fell",
    )
    assert changes == [(1, None, False), (3, -(2**31) - 4, True)]


def test_detects_director_removed_and_added_again(spark):
    credits = [(7, 1), (7, 2), (8, 2), (8, 2), (8, 5), (7, 6), (8, 6)]
    facts_df = make_dataframe(
        spark,
        FACTS,
        [(1, director_id, day(day_num)) for director_id, day_num in credits]
        + [(2, 7, day(3))],
    )
    assert rows(series.detect_director_changes(facts_df)) == [
        (1, day(2), 8, day(1), "added"),
        (1, day(5), 7, day(2), "removed"),
        (1, day(6), 7, day(5), "added"),
    ]


def test_daily_ranking_applies_partial_window_limit_before_shuffle(spark):
    facts_df = popularity(
        spark,
        (2, 1, 5.0),
        (1, 1, 5.0),
        (3, 1, 4.0),
        (3, 2, 9.0),
        (2, 2, 1.0),
        (2, 4, 1.0),
    )
    top_movies_df = rankings.rank_daily_top_movies(
        facts_df.repartition(2), make_dataframe(spark, MOVIES, []), size=2
    )
    assert rows(top_movies_df.drop("titulo", "popularidad")) == [
        (day(1), 1, 1, None, 1),
        (day(1), 2, 2, None, 1),
        (day(2), 1, 3, None, 1),
        (day(2), 2, 2, 2, 2),
        (day(4), 1, 2, None, 3),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_movies_df)


def test_unknown_and_negative_ages_share_one_age_band(spark):
    release_years = {1: 1999, 2: 2000, 3: 1969, 4: None, 5: 1970}
    facts_df = make_dataframe(
        spark,
        FACTS,
        [
            (movie_id, 7, day(day_num))
            for movie_id in (*release_years, 6)
            for day_num in (1, 2)
        ],
    )
    movies_df = make_dataframe(
        spark,
        MOVIES,
        [(movie_id, None, year) for movie_id, year in release_years.items()],
    )
    bands_df = rollups.compute_age_band_totals(
        facts_df,
        movies_df,
        make_dataframe(spark, DIRECTORS, [(7, None, date(1970, 12, 31)), (7,)]),
    )
    assert rows(bands_df, "age_band", "credits") == [(-1, 3), (0, 1), (20, 1), (30, 1)]


def test_daily_volumes_distinguish_partial_loads_from_missed_loads(spark):
    dates_df = make_dataframe(
        spark, DATES, [(day(day_num), 2024, 1, day_num) for day_num in (1, 1, 2)]
    )
    assert rows(
        compute_daily_volumes(
            dates_df,
            popularity(spark, (1, 1, None), (1, 1, None), (1, 4, None), (2, 4, None)),
        )
    ) == [
        (day(1), 2, 2, 1, 1, "loaded"),
        (day(2), 1, 0, 0, 0, "no_facts"),
        (day(3), 0, 0, 0, 0, "missed"),
        (day(4), 0, 2, 2, 1, "no_date"),
    ]


def test_duplicate_key_check_uses_null_safe_comparison(spark):
    directors_df = make_dataframe(
        spark, DIRECTORS, [(1, None), (1, None), (2, None), (2, "A"), (3, "A")]
    )
    assert rows(repeated_keys(DIRECTORS, directors_df)) == [
        (1, "copied_key", 2),
        (2, "conflicting_key", 2),
    ]


def test_title_matching_normalises_case_and_whitespace_but_not_accents(spark):
    titles = ["RÍO  Claro", "\trío\r\nclaro ", "Rio Claro", "río claro", " ", ""]
    movies_df = make_dataframe(
        spark,
        MOVIES,
        [(movie_id, title, 2020) for movie_id, title in enumerate(titles)] * 2,
    )
    assert rows(find_duplicate_movies(movies_df)) == [
        (0, "río claro", 2020, 0, 2),
        (1, "río claro", 2020, 0, 2),
    ]


def test_field_type_profile_deduplicates_documents_and_uses_last_value_per_key(landing):
    landing.add(
        RAW_DETAIL, landing.respond(RAW_DETAIL, at(1), 1, '{"a":1,"a":null,"A":"{}"}')
    )
    for body in ("{}", '{"a":[]}', '{"a":{}}', '{"a":false}', '{"a":1e3}', "[]"):
        landing.respond(RAW_DETAIL, at(2), 1, body)
    assert rows(
        profile_field_types(union_responses({DETAIL: landing.feed().detail})).drop(
            "feed"
        )
    ) == [
        (at(1), "A", 0, 0, 0, 1, 0),
        (at(1), "a", 0, 1, 0, 0, 0),
        (at(2), "A", 5, 0, 0, 0, 0),
        (at(2), "a", 1, 0, 1, 0, 3),
    ]


def test_quarantine_stores_each_invalid_response_once_with_raw_body(landing, warehouse):
    # These malformed bodies are synthetic test data.
    landing.add(RAW_DETAIL, landing.respond(RAW_DETAIL, at(1), 1, ' {"cut\n'))
    landing.respond(RAW_DETAIL, at(1), 1, "{}")
    landing.respond(RAW_LISTING, at(1), 1, None, status=None)
    landing.respond(RAW_PERSON, at(1), 1, "{}")
    landing.respond(RAW_PERSON, at(1), 1, '{"birthday":null}', status=503)
    feed = landing.feed()
    for _ in range(2):
        quarantine_responses(
            {payload: feed.responses(payload) for payload in PAYLOADS}, warehouse
        )
    assert rows(warehouse.read(QUARANTINE), "feed", "reason", "body") == [
        ("detail", "not_object", ' {"cut\n'),
        ("listing", "no_answer", None),
        ("person", "http_error", '{"birthday":null}'),
        ("person", "missing_field", "{}"),
    ]


def test_daily_ranking_deduplicates_movies_before_taking_top_n(spark):
    values = [(0, 1, 1000.0 + offset) for offset in range(50)] + [
        (movie_id, 1, float(movie_id // 2)) for movie_id in range(1, 300)
    ]
    top_movies_df = rankings.rank_daily_top_movies(
        popularity(spark, *values), make_dataframe(spark, MOVIES, []), size=4
    )
    assert rows(top_movies_df, "place", "id_pelicula", "popularidad") == [
        (1, 0, 1049.0),
        (2, 298, 149.0),
        (3, 299, 149.0),
        (4, 296, 148.0),
    ]
