"""Expressions that derive warehouse columns from API response fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    get,
    greatest,
    length,
    lit,
    month,
    regexp_extract,
    substring_index,
    trunc,
    try_variant_get,
    when,
    year,
)
from pyspark.sql.types import StringType

from reelstar.functions.json_values import cast_to_schema
from reelstar.tables import MAX_TEXT_LENGTH, NO_COUNTRY, UNKNOWN

# The API's job title for directors and its delimiter between birthplace components.
DIRECTOR_JOB = "Director"
PLACE_SEPARATOR = ", "


def release_year(release_date: Column) -> Column:
    """Parse the first four characters as a year, or return null unless all four are ASCII digits."""
    return regexp_extract(release_date, "^[0-9]{4}", 0).try_cast("int")


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. A plain cast would also accept a bare year."""
    return regexp_extract(text, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def birth_country(birthplace: Column) -> Column:
    """Return the raw text after the last comma and space, or 'N/A' if the birthplace is null or empty."""
    return when(
        birthplace != "", substring_index(birthplace, PLACE_SEPARATOR, -1)
    ).otherwise(NO_COUNTRY)


def first_spoken_language(languages: Column) -> Column:
    """Return the first language's name, or 'Desconocido' if it is missing. An explicit JSON null stays null."""
    name = get(languages, 0)["name"]
    return when(name.isNull(), UNKNOWN).otherwise(cast_to_schema(name, StringType()))


def is_director(member: Column) -> Column:
    """Check whether a crew member's job is exactly 'Director'. No other JSON value casts to that string."""
    return try_variant_get(member["job"], "$", "string").eqNullSafe(DIRECTOR_JOB)


def first_director(crew: Column) -> Column:
    """Return the first director in the crew array, or null if there is none."""
    return get(F.filter(crew, is_director), 0)


def too_long(*columns: str) -> Column:
    """Check whether any of the given text columns exceeds the warehouse length limit. Never null."""
    return greatest(lit(0), *(length(column) for column in columns)) > MAX_TEXT_LENGTH


def run_date(run_ts: str = "run_ts") -> Column:
    """Return the date assigned to a run's facts, regardless of when its responses arrived."""
    return col(run_ts).cast("date")


def date_parts(date_column: str = "id_tiempo") -> dict[str, Column]:
    """Return the year, month and day columns of the date dimension."""
    return {
        "anio": year(date_column),
        "mes": month(date_column),
        "dia": dayofmonth(date_column),
    }


def month_start(date_column: str = "id_tiempo") -> Column:
    return trunc(date_column, "month")
