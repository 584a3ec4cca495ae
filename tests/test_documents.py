"""Tests for response parsing. Malformed response bodies are synthetic."""

from datetime import date

from reelstar.plans.extract.documents import (
    explode_entries,
    get_listing_pages,
    parse_movie_documents,
    unpivot_numeric_fields,
    parse_person_documents,
)
from reelstar.plans.extract.providers import get_latest_watch_offers
from reelstar.plans.monitor.responses import (
    count_unreadable_values,
    find_unusable_responses,
)
from reelstar.sources.payloads import DETAIL
from reelstar.tables import RAW_DETAIL, RAW_LISTING, RAW_PERSON
from tests.support import at, entry, get_executed_plan, member, rows

# Bodies that try to break out of the JSON envelope used for parsing.
JSON_INJECTION_PAYLOADS = [
    '{"budget":1}],"x":[1',
    '1],"content":[{"budget":3}',
    '{"budget":2}],"envelope_closed":true} <html>',
]


def movies_from(landing, *bodies):
    for movie_id, body in enumerate(bodies):
        landing.respond(RAW_DETAIL, at(1), movie_id, body)
    return parse_movie_documents(landing.feed().detail)


def collect_column_by_movie(movies_df, column):
    return [value for _, value in rows(movies_df, "id_pelicula", column)]


def test_body_must_be_single_well_formed_json_object(landing):
    valid_bodies = [
        "{}",
        ' \n{"budget":\n1}\r\n',
        '{"budget":1,"budget":2}',
        '{"content":[1],"envelope_closed":false}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        '[{"budget":1}]',
        '"{}"',
        '{"budget":1',
        '{"budget":1,}',
        "{'budget':1}",
        '{"budget":NaN}',
        '{"budget":1} and more',
        '{"budget":1}{"budget":2}',
        '{"budget":1},{"budget":2}',
        '{"budget":1}]}',
        *JSON_INJECTION_PAYLOADS,
        "<html></html>",
    ]
    assert rows(
        movies_from(landing, *valid_bodies, *invalid_bodies),
        "id_pelicula",
        "presupuesto",
    ) == [
        (0, None),
        (1, 1.0),
        (2, 2.0),
        (3, None),
    ]


def test_numeric_type_mismatch_yields_null_without_affecting_other_fields(landing):
    raw_values = [
        "7",
        "0",
        "-3",
        "7.0",
        "7e0",
        "2147483648",
        '"7"',
        "true",
        "[7]",
        '{"n":7}',
        "null",
    ]
    movies_df = movies_from(
        landing,
        *(
            f'{{"vote_count":{text},"budget":{text},"runtime":90}}'
            for text in raw_values
        ),
    )
    assert collect_column_by_movie(movies_df, "cant_votos") == [7, 0, -3, *[None] * 8]
    assert collect_column_by_movie(movies_df, "presupuesto") == [
        7.0,
        0.0,
        -3.0,
        7.0,
        7.0,
        2147483648.0,
        *[None] * 5,
    ]
    assert collect_column_by_movie(movies_df, "duracion") == [90] * len(raw_values)


def test_first_spoken_language_distinguishes_missing_name_from_null(landing):
    without_name = [
        None,
        [],
        [{}],
        [None],
        ["Español"],
        "Español",
        [{}, {"name": "Español"}],
    ]
    with_name = [
        [{"name": "Español"}, {"name": "English"}],
        [{"name": ""}],
        [{"name": None}],
        [{"name": 5}],
    ]
    movies_df = movies_from(
        landing,
        {},
        *({"spoken_languages": languages} for languages in without_name + with_name),
    )
    assert collect_column_by_movie(movies_df, "idioma_original") == [
        "Desconocido"
    ] * 8 + ["Español", "", None, None]


def test_director_is_first_exact_job_match_even_without_id(landing):
    crews = [
        [member(9, "Assistant Director"), None, 4, member(2), member(1)],
        [member(5, "director"), member(6, "Director "), member(7, ["Director"])],
        [member(None), member(8)],
        [member("8", name=3)],
        [member(5_000_000_001)],
        {"0": member(1)},
    ]
    movies_df = movies_from(landing, *({"credits": {"crew": crew}} for crew in crews))
    assert collect_column_by_movie(movies_df, "id_director") == [
        2,
        None,
        None,
        None,
        5_000_000_001,
        None,
    ]
    assert collect_column_by_movie(movies_df, "nombre") == [
        "Person 2",
        None,
        "Person None",
        None,
        "Person 5000000001",
        None,
    ]


def test_deduplicates_to_latest_usable_response(landing):
    landing.movie(at(1), 1, budget=1, after=5)
    landing.add(RAW_DETAIL, landing.movie(at(1), 1, budget=2, after=5))
    landing.movie(at(1), 1, budget=3, after=4)
    landing.respond(RAW_DETAIL, at(1), 1, {"budget": 4}, status=503, after=6)
    landing.respond(RAW_DETAIL, at(1), 1, '{"budget":5', after=7)
    landing.movie(at(2), 1, budget=6, id=99)
    actual = rows(
        parse_movie_documents(landing.feed().detail),
        "run_ts",
        "id_pelicula",
        "presupuesto",
    )
    assert actual == [(at(1), 1, 2.0), (at(2), 1, 6.0)]


def test_explode_entries_returns_one_row_per_element_in_order(landing):
    landing.page(
        at(1),
        1,
        entry(3, title=" Río\n"),
        None,
        "text",
        entry("4", title=4, vote_average="7"),
        entry(3),
    )
    landing.page(at(1), 2)
    landing.respond(RAW_LISTING, at(1), 1, {"results": None}, after=9)
    assert rows(
        explode_entries(get_listing_pages(landing.feed().listing)).drop("run_ts")
    ) == [
        (1, 0, 3, " Río\n", 2020, 7.0),
        (1, 1, None, None, None, None),
        (1, 2, None, None, None, None),
        (1, 3, None, None, 2020, None),
        (1, 4, 3, "Movie 3", 2020, 7.0),
    ]


def test_release_year_requires_four_ascii_digits(landing):
    dates = [
        "1999-12-31",
        "2010",
        "20105",
        "0000",
        "",
        "199",
        " 1999",
        "+999",
        "١٩٩٩",
        None,
        1999,
    ]
    landing.page(
        at(1),
        1,
        *(entry(movie_id, release_date=text) for movie_id, text in enumerate(dates)),
    )
    entries_df = explode_entries(get_listing_pages(landing.feed().listing))
    assert collect_column_by_movie(entries_df, "anio") == [
        1999,
        2010,
        2010,
        0,
        *[None] * 7,
    ]


def test_birthday_must_be_valid_full_iso_date(landing):
    birthdays = [
        "1980-02-29",
        "1981-02-29",
        "1980",
        "1980-2-9",
        "1980-02-29\n",
        "1980-02-29T00",
        "0000-01-01",
        5,
        None,
    ]
    for person_id, birthday in enumerate(birthdays):
        landing.person(at(1), person_id, birthday=birthday)
    landing.respond(RAW_PERSON, at(1), 99, {"place_of_birth": "Chile"})
    actual = rows(
        parse_person_documents(landing.feed().person), "id_director", "fecha_nacimiento"
    )
    assert actual == list(enumerate([date(1980, 2, 29), *[None] * 8]))


def test_country_is_untrimmed_last_segment_of_birthplace(landing):
    country_by_birthplace = {
        "Lyon, Rhône, France": "France",
        "Chile": "Chile",
        "Lima,Peru": "Lima,Peru",
        "Quito, ": "",
        "Oslo,  Norge ": " Norge ",
        " ": " ",
        "": "N/A",
        None: "N/A",
        7: "N/A",
    }
    for person_id, birthplace in enumerate(country_by_birthplace):
        landing.person(at(1), person_id, place=birthplace)
    actual = rows(
        parse_person_documents(landing.feed().person), "id_director", "nacionalidad"
    )
    assert actual == list(enumerate(country_by_birthplace.values()))


def test_sentinels_apply_only_to_missing_keys(landing):
    landing.movie(
        at(1),
        1,
        budget=None,
        revenue="n/d",
        vote_count=2.5,
        Runtime=5,
        extra={"popularity": 1},
    )
    assert rows(
        unpivot_numeric_fields(landing.feed().detail), "field", "amount", "sentinel"
    ) == [
        ("budget", None, None),
        ("popularity", None, "Desconocido"),
        ("revenue", None, None),
        ("runtime", None, "Desconocida"),
        ("vote_average", None, "Desconocido"),
        ("vote_count", 2.5, None),
    ]


def test_watch_offers_use_latest_document_with_providers(landing):
    def add_provider_response(run_ts, offers_by_country):
        landing.respond(
            RAW_DETAIL, run_ts, 1, {"watch/providers": {"results": offers_by_country}}
        )

    add_provider_response(at(1), {"XA": {"buy": [{"name": "Old TV"}]}})
    add_provider_response(
        at(2),
        {
            "XA": {"link": "text", "rent": [{"name": "New TV"}, {"name": 3}, None] * 2},
            "XB": 1,
        },
    )
    landing.movie(at(3), 1)
    assert rows(get_latest_watch_offers(landing.feed().detail)) == [
        (1, "XA", "rent", "New TV", at(2))
    ]


def test_body_is_parsed_once_and_never_shuffled(landing, settings):
    landing.movie(at(1), 1, member(2), budget=5)
    with settings({"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_executed_plan(
            parse_movie_documents(landing.feed().detail).where("presupuesto > 1")
        )
    assert plan.count("parseJson") == 1
    assert "body#" not in plan[: plan.index("Generate")]


def test_json_injection_payloads_are_quarantined(landing):
    movies_from(landing, *JSON_INJECTION_PAYLOADS, '{"budget":2}],"closed":[]} <html>')
    assert (
        rows(find_unusable_responses(DETAIL, landing.feed().detail), "reason")
        == [("not_object",)] * 4
    )


def test_nested_type_mismatches_are_counted_as_unreadable(landing):
    duplicate_response = landing.movie(
        at(1),
        1,
        member("x", "Writer"),
        member("7", name=5),
        spoken_languages=[{"name": 3}],
    )
    landing.add(RAW_DETAIL, duplicate_response)
    languages = [{"name": "A"}, {"name": 3}]
    landing.movie(
        at(1),
        2,
        member(8, name=None),
        member("9"),
        spoken_languages=languages,
        runtime=1.5,
    )
    counts_df = count_unreadable_values(DETAIL, landing.feed().detail).where("sent > 0")
    assert rows(counts_df, "field", "sent", "unreadable") == [
        ("director_id", 2, 1),
        ("director_name", 1, 1),
        ("language_name", 2, 1),
        ("runtime", 1, 1),
    ]
