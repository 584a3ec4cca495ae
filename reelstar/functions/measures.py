"""Expressions for numeric measures from the API, where 0 means an unknown amount or rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnotnull, lit, log1p, struct, when


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive, otherwise null."""
    return expr(f"CASE WHEN {column} > 0 THEN {column} END")


def safe_log1p(column: str) -> Column:
    """Compute ln(1 + x), treating null or negative x as 0."""
    return log1p(greatest(column, lit(0)))


def latest_non_null(column: str, order_by: str) -> Column:
    """Aggregate to the non-null value of ``column`` with the greatest ``order_by``."""
    return expr(f"max_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL)")


def closing(measure: str) -> Column:
    """Aggregate to the maximum ``measure`` on the group's latest date, or null if that date has no value."""
    return F.max(struct("id_tiempo", measure))[measure].alias(measure)


def rating_weight() -> Column:
    """Return the vote count for a fact's rating, or null if it has no rating or no votes."""
    return when(isnotnull("prom_puntuacion"), positive_or_null("cant_votos"))
