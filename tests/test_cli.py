"""CLI tests using a single directory for both the landing tables and the warehouse."""

import uuid

import pytest

from reelstar.cli import API_KEY_VARIABLE, main
from reelstar.plans.load.verification import reconcile_facts
from reelstar.tables import DIRECTORS, RAW_DETAIL, RAW_LISTING, RAW_PERSON, RUNS
from tests.support import LandingZone, at, entry, rows


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(
        spark, tmp_path / "data", tables=(RUNS, RAW_LISTING, RAW_DETAIL, RAW_PERSON)
    )


@pytest.fixture
def schema() -> str:
    return f"test_{uuid.uuid4().hex}"


def test_load_maintain_query_and_export_end_to_end(
    spark, landing, schema, tmp_path, capsys
):
    landing.run(at(1), {1: 7}, rating=5.0)
    landing.run(at(1, 20), {1: 7}, rating=6.5)
    data_args = ["--data-dir", landing.flush().root]
    common_args = [*data_args, "--schema", schema]
    main(["load", *common_args])
    main(["maintain", "restate-facts", "--since", "2024-01-01", *common_args])
    main(["maintain", "update-summary", *common_args])
    assert rows(spark.table(f"{schema}.monthly_movie_summary"), "days_listed") == [(1,)]

    main(
        [
            "query",
            "latest_movie_snapshot",
            *data_args,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "result")), "id_pelicula", "rating_drift"
    ) == [(1, 1.5)]

    main(["export", *common_args, "--output", str(tmp_path / "flat")])
    main(["superseded", *data_args])
    *_, export_path, superseded_path = capsys.readouterr().out.splitlines()
    assert rows(
        spark.read.csv(export_path, header=True), "titulo", "prom_puntuacion"
    ) == [("Movie 1", "6.5")]
    assert superseded_path.endswith("/fact_table.parquet/id_tiempo=2024-01-01")


def test_full_verification_fails_until_all_entries_are_loaded(
    spark, landing, schema, tmp_path, capsys
):
    landing.run(at(1), {1: 7, 2: 7, 3: 8}, n=1)
    main(
        [
            "compact",
            "--data-dir",
            landing.flush().root,
            "--archive",
            str(tmp_path / "archive"),
        ]
    )
    common_args = ["--data-dir", str(tmp_path / "archive"), "--schema", schema]
    main(["load", *common_args])
    assert (
        "entries 1, rejected 0, new movies 1, new directors 1, new dates 1, new facts 1"
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="from the feed: 2"):
        main(["verify", "--all-entries", *common_args])

    main(["load", "--all-entries", *common_args])
    assert (
        "entries 3, rejected 0, new movies 3, new directors 2, new dates 1, new facts 3"
        in capsys.readouterr().out
    )
    main(["verify", "--all-entries", *common_args])

    main(["retract", "2024-01-01T12:00", *common_args])
    main(["status", *common_args])
    assert (
        spark.table(f"{schema}.fact_table").isEmpty()
        and "withdrawn" in capsys.readouterr().out
    )

    main(["reinstate", "2024-01-01T12:00", *common_args])
    assert (
        "entries 3, rejected 0, new movies 3, new directors 2, new dates 1, new facts 3"
        in capsys.readouterr().out
    )


def test_verify_confirms_facts_loaded_beyond_manifest_limit(
    spark, landing, schema, tmp_path
):
    landing.run(at(1), {1: 7, 2: 7}, rating=5.0, n=1)
    landing.run(at(1, 20), {2: 7}, rating=6.0, n=1)
    common_args = ["--data-dir", landing.flush().root, "--schema", schema]
    main(["load", "--all-entries", *common_args])
    limited_reconciliation_df = reconcile_facts(
        landing.feed(), landing.folder, limited=True
    )
    assert rows(limited_reconciliation_df, "id_pelicula", "state") == [
        (1, "confirmed"),
        (2, "differs"),
    ]

    main(["verify", "--output", str(tmp_path / "states"), *common_args])
    assert rows(spark.read.parquet(str(tmp_path / "states")), "offers", "state") == [
        (1, "confirmed"),
        (2, "confirmed"),
    ]


def test_watch_emits_movies_missing_from_warehouse(spark, landing, schema, tmp_path):
    landing.page(at(1), 1, entry(4))
    root = landing.flush().root
    main(
        [
            "watch",
            "new-movies",
            "--data-dir",
            root,
            "--schema",
            schema,
            "--checkpoint",
            str(tmp_path / "progress"),
        ]
    )
    assert rows(spark.read.parquet(f"{root}/new_movies.parquet"), "id_pelicula") == [
        (4,)
    ]


def test_fetch_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        main(
            [
                "fetch",
                "--data-dir",
                str(tmp_path),
                "--base-url",
                "https://catalogue.invalid",
            ]
        )


def test_jdbc_warehouse_is_append_only(spark, tmp_path):
    with pytest.raises(SystemExit, match="only ever appended to"):
        main(
            [
                "maintain",
                "repair-keys",
                "--data-dir",
                str(tmp_path),
                "--warehouse",
                "jdbc:derby:memory:unused",
            ]
        )


def test_fill_directors_includes_unfinished_runs(spark, landing, schema):
    landing.add(DIRECTORS, (7, "Person 7", None, "N/A"))
    landing.finish(at(1))
    landing.person(at(2), 7)
    main(
        [
            "maintain",
            "fill-directors",
            "--data-dir",
            landing.flush().root,
            "--schema",
            schema,
        ]
    )
    assert rows(spark.table(f"{schema}.dim_directores"), "nacionalidad") == [
        ("France",)
    ]
