"""Tests for CSV export and JSON Lines ingestion. Corrupt lines are synthetic."""

from itertools import product
from pathlib import Path

from reelstar.sources.csv_files import CsvDataSet
from reelstar.sources.json_files import CORRUPT_LINES, ingest_listing_lines, read_lines
from reelstar.tables import Table
from tests.support import at, day, make_dataframe, rows

NOTES = Table(
    "notes",
    "id bigint, first string, amount double, seen date, last string, month date",
    ("id",),
    partition="month",
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "😀",
        "N",
    ]
    texts = [
        None,
        "null",
        "NULL",
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(characters, repeat=length)
        ),
    ]
    amounts = [None, 0.1 + 0.2, 1e300, -5e-324, 3_000_000_001.0]
    dates = [None, day(1), day(-600_000)]
    notes = [
        (i, text, amounts[i % 5], dates[i % 3], text, day(1 + 31 * (i % 2)))
        for i, text in enumerate(texts)
    ]
    dataset = CsvDataSet(spark, str(tmp_path), NOTES)
    dataset.replace(make_dataframe(spark, NOTES, notes))
    assert rows(dataset.read()) == notes


def test_csv_export_replaces_previous_export(spark, tmp_path):
    dataset = CsvDataSet(spark, str(tmp_path), NOTES)
    dataset.replace(
        make_dataframe(spark, NOTES, [(1, "old", None, None, None, day(1))])
    )
    dataset.replace(make_dataframe(spark, NOTES, [(2, "", None, None, None, day(32))]))
    assert rows(dataset.read(), "id") == [(2,)]
    (csv_path,) = Path(dataset.folder().removeprefix("file:")).glob("*/*.csv")
    assert csv_path.parent.name == "month=2024-02-01"
    assert csv_path.read_text() == 'id,first,amount,seen,last\n2,"",,,\n'


def test_invalid_listing_lines_are_quarantined_once(spark, tmp_path, warehouse):
    page = (
        '{"results":[{"id":1,"title":"Río","release_date":"junk","vote_average":7},5]}'
    )
    corrupt_lines = ["<html>", f"[{page}]", '{"results":[{"id":1}', '{"results":null}']
    partition_dir = tmp_path / "pages" / "run_ts=2024-01-01 12%3A00%3A00"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text(
        "\n".join([page, "", "  ", *corrupt_lines, page]), encoding="utf-8"
    )
    for _ in range(2):
        entries_df = ingest_listing_lines(
            read_lines(spark, str(partition_dir.parent)), warehouse
        )
    assert (
        rows(entries_df)
        == [(at(1), 0, 1, "Río", "junk", 7.0)] * 2
        + [(at(1), 1, None, None, None, None)] * 2
    )
    assert rows(warehouse.read(CORRUPT_LINES)) == [
        (at(1), line) for line in corrupt_lines
    ]
