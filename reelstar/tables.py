"""Table definitions for the landing zone, the star schema and the load metadata."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A flat table's DDL schema, expected unique key and optional partition column."""

    name: str
    ddl: str
    key: tuple[str, ...]
    partition: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def values_ddl(self) -> str:
        return ", ".join(f"{column} {self.types[column]}" for column in self.values)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``LIMIT 0`` lets the optimizer eliminate joins with it."""
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {columns} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` by name, in schema order, and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform and rebalance ``df`` for writing, to avoid small files and split large partitions across tasks."""
        return self.conform(df).hint(
            "rebalance", *([self.partition] if self.partition else [])
        )


RUNS = Table(
    "feed_runs", "run_ts timestamp_ntz, n int, landed_ts timestamp_ntz", key=("run_ts",)
)

_RESPONSE_DDL = (
    "response_id bigint, run_ts timestamp_ntz, request_key bigint, "
    "fetched_ts timestamp_ntz, status int, body string"
)
RAW_LISTING = Table(
    "raw_listing", _RESPONSE_DDL, key=("response_id",), partition="run_ts"
)
RAW_DETAIL = Table(
    "raw_detail", _RESPONSE_DDL, key=("response_id",), partition="run_ts"
)
RAW_PERSON = Table(
    "raw_person", _RESPONSE_DDL, key=("response_id",), partition="run_ts"
)

MOVIES = Table(
    "dim_peliculas",
    "id_pelicula bigint, titulo string, anio int, puntuacion double, "
    "duracion int, idioma_original string, presupuesto double",
    key=("id_pelicula",),
)
DIRECTORS = Table(
    "dim_directores",
    "id_director bigint, nombre string, fecha_nacimiento date, nacionalidad string",
    key=("id_director",),
)
DATES = Table(
    "dim_tiempo", "id_tiempo date, anio int, mes int, dia int", key=("id_tiempo",)
)
FACTS = Table(
    "fact_table",
    "id_pelicula bigint, id_director bigint, id_tiempo date, "
    "prom_puntuacion double, cant_votos int, popularidad double, recaudacion double",
    key=("id_pelicula", "id_director", "id_tiempo"),
    partition="id_tiempo",
)

DIMENSIONS = (MOVIES, DIRECTORS, DATES)
# Write order: dimensions are appended first so a fact is never visible before the rows it references.
STAR = (*DIMENSIONS, FACTS)
MEASURES = tuple(FACTS.values)
MOVIE_DAY_KEY = ("id_pelicula", "id_tiempo")

REJECTS = Table(
    "rejects",
    "run_ts timestamp_ntz, page bigint, pos int, id_pelicula bigint, reason string, id_tiempo date",
    key=("run_ts", "page", "pos"),
    partition="id_tiempo",
)
AUDIT = Table(
    "load_audit",
    "run_ts timestamp_ntz, table_name string, rows_staged bigint, rows_inserted bigint",
    key=("run_ts", "table_name"),
)
# Snapshot of the audit table from when the ledger was introduced. The rows it counts are not in the ledger.
OPENING_AUDIT = Table("load_audit_opening", AUDIT.ddl, AUDIT.key)
# Lineage: the run that inserted each key. ``id_tiempo`` is the run date; IDs that are not part of the key are 0.
LEDGER = Table(
    "load_ledger",
    "run_ts timestamp_ntz, table_name string, id_pelicula bigint, id_director bigint, id_tiempo date, attempt int",
    key=(*AUDIT.key, *FACTS.key, "attempt"),
    partition="id_tiempo",
)
# Start and completion markers, written first and last in each load attempt. A null ``row_limit`` means no limit.
STARTS = Table(
    "load_starts",
    "run_ts timestamp_ntz, attempt int, row_limit int",
    key=("run_ts", "attempt"),
)
COMPLETIONS = Table(
    "load_completions",
    f"{STARTS.ddl}, responses bigint, listed bigint, entries bigint, rejected bigint, "
    "new_movies bigint, new_directors bigint, new_dates bigint, new_facts bigint, message string",
    key=STARTS.key,
)
# Start and completion markers, written first and last when rolling back a run.
WITHDRAWALS = Table(
    "withdrawn_runs", "run_ts timestamp_ntz, state string", key=("run_ts", "state")
)

# Maximum length of a warehouse text column, in code points.
MAX_TEXT_LENGTH = 255

# Placeholders stored when the source API omits a value, a runtime or a birthplace.
UNKNOWN = "Desconocido"
UNKNOWN_RUNTIME = "Desconocida"
NO_COUNTRY = "N/A"
