"""Test data builders and assertion helpers. All movies and people are fictional."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reelstar.plans.load.recovery import SimulatedLoadFailure
from reelstar.sources.landing import Feed, TableFolder
from reelstar.tables import (
    AUDIT,
    RAW_DETAIL,
    RAW_LISTING,
    RAW_PERSON,
    RUNS,
    STAR,
    Table,
)

ALL_TABLES = (RUNS, RAW_LISTING, RAW_DETAIL, RAW_PERSON, *STAR)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def at(number: int, hour: int = 12) -> datetime:
    return datetime(2024, 1, 1, hour) + timedelta(days=number - 1)


def entry(movie: int | None, **fields) -> dict:
    return {
        "id": movie,
        "title": f"Movie {movie}",
        "release_date": "2020-05-04",
        "vote_average": 7.0,
        **fields,
    }


def member(person: int | None, job: str = "Director", **fields) -> dict:
    return {"id": person, "name": f"Person {person}", "job": job, **fields}


def make_arrow_table(ddl: str, values: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], schema
    )


def make_dataframe(
    spark: SparkSession, schema: Table | str, values: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(ddl, values), ddl)


class LandingZone:
    """Buffers rows for a directory of tables. Each ``flush`` writes them as one new Parquet file per table."""

    def __init__(
        self, spark: SparkSession, root: Path, tables: Iterable[Table] = ALL_TABLES
    ):
        self.folder = TableFolder(spark, str(root))
        self._waiting: dict[Table, list[tuple]] = defaultdict(
            list, {table: [] for table in tables}
        )
        self._numbers = count(1)

    def add(self, table: Table, *values: tuple) -> None:
        self._waiting[table].extend(values)

    def respond(
        self,
        table: Table,
        run_ts: datetime,
        key: int,
        body,
        status: int | None = 200,
        after: int = 0,
    ) -> tuple:
        """Add a response completed ``after`` minutes into the run. Dict bodies are serialized to JSON; text is stored as is."""
        payload = json.dumps(body) if isinstance(body, dict) else body
        response = (
            next(self._numbers),
            run_ts,
            key,
            run_ts + timedelta(minutes=after),
            status,
            payload,
        )
        self.add(table, response)
        return response

    def page(self, run_ts: datetime, number: int, *entries, **response_kwargs) -> tuple:
        return self.respond(
            RAW_LISTING, run_ts, number, {"results": list(entries)}, **response_kwargs
        )

    def movie(
        self, run_ts: datetime, movie: int, *crew: dict, after: int = 0, **fields
    ) -> tuple:
        return self.respond(
            RAW_DETAIL,
            run_ts,
            movie,
            {"credits": {"crew": list(crew)}, **fields},
            after=after,
        )

    def person(
        self, run_ts: datetime, person: int, birthday="1970-07-30", place="Lyon, France"
    ) -> tuple:
        return self.respond(
            RAW_PERSON, run_ts, person, {"birthday": birthday, "place_of_birth": place}
        )

    def finish(
        self, run_ts: datetime, n: int | None = None, landed: datetime | None = None
    ) -> None:
        self.add(RUNS, (run_ts, n, landed or run_ts + timedelta(hours=1)))

    def run(
        self,
        run_ts: datetime,
        director_by_movie: dict[int, int],
        rating: float = 7.0,
        **manifest_kwargs,
    ) -> None:
        """Add a complete, valid run listing each movie in ``director_by_movie`` with its director."""
        self.page(
            run_ts,
            1,
            *(entry(movie_id, vote_average=rating) for movie_id in director_by_movie),
        )
        for movie_id, director_id in director_by_movie.items():
            self.movie(run_ts, movie_id, member(director_id), vote_average=rating)
            self.person(run_ts, director_id)
        self.finish(run_ts, **manifest_kwargs)

    def flush(self) -> TableFolder:
        for table, values in self._waiting.items():
            table_dir = Path(self.folder.path(table))
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table.ddl, values),
                table_dir / f"part-{next(self._numbers):06d}.parquet",
            )
        self._waiting.clear()
        return self.folder

    def feed(self) -> Feed:
        return self.flush().feed()


class FailingWarehouse:
    """Warehouse wrapper that fails on the first write to ``table``. Appends commit half their rows first; deletes commit nothing."""

    def __init__(self, warehouse, table: Table):
        self._warehouse = warehouse
        self._table = table

    def __getattr__(self, name: str):
        return getattr(self._warehouse, name)

    def append(self, table: Table, df: DataFrame) -> None:
        if table == self._table:
            sorted_rows = rows(table.conform(df))
            self._warehouse.append(
                table,
                make_dataframe(self.spark, table, sorted_rows[: len(sorted_rows) // 2]),
            )
            raise SimulatedLoadFailure
        self._warehouse.append(table, df)

    def delete(self, table: Table, *dfs: DataFrame) -> None:
        if table == self._table:
            raise SimulatedLoadFailure
        self._warehouse.delete(table, *dfs)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as tuples sorted with nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def read_star_schema(warehouse) -> dict[str, list[tuple]]:
    return {table.name: rows(warehouse.read(table)) for table in STAR}


def assert_audit_reconciles(warehouse) -> None:
    """Assert that audited insert counts match each table's row count. Assumes the warehouse started empty."""
    insert_counts_df = warehouse.read(AUDIT).groupBy("table_name").sum("rows_inserted")
    assert dict(rows(insert_counts_df)) == {
        name: len(table_rows)
        for name, table_rows in read_star_schema(warehouse).items()
    }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def connect_duckdb(data_dir: str, *extra_tables: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views over the feed, warehouse and any extra tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in (*(table.name for table in ALL_TABLES), *extra_tables):
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, *extra_tables: str
) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query. Floats use a tolerance because summation order can differ."""
    relation = connect_duckdb(data_dir, *extra_tables).sql(statement)
    assert df.columns == relation.columns
    actual = sorted(zip(*df.toArrow().to_pydict().values()), key=_row_sort_key)
    expected = sorted(relation.fetchall(), key=_row_sort_key)
    assert len(actual) == len(expected)
    assert [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ] == []


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row: tuple) -> tuple[list, list]:
    non_float_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
