"""Turn the runs or days of one frame into a filter that reaches the scan of a large table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

# Up to this many runs or days are named one by one in a filter. More are covered by their range.
MAX_NAMED = 400


def time_literal(moment: date | datetime) -> Column:
    """A date, or a timestamp without time zone. ``F.lit`` would read the latter as local time."""
    return expr(_to_sql_literal(moment))


@dataclass(frozen=True)
class TimeRange:
    """The range of a date or timestamp column, with its values ``named`` if few; false if there are none."""

    first: date | datetime | None
    last: date | datetime | None
    named: frozenset[date | datetime] | None = None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> TimeRange:
        few = [row[0] for row in rows.select(column).distinct().take(MAX_NAMED + 1)]
        return (
            cls.over(few)
            if len(few) <= MAX_NAMED
            else cls(*rows.agg(F.min(column), F.max(column)).first())
        )

    @classmethod
    def of_gathered(cls, per_run: DataFrame) -> TimeRange:
        """The runs of a :func:`gathered` frame, or of some of its rows. This starts no job."""
        return cls.over(run_ts for (run_ts,) in per_run.select("run_ts").collect())

    @classmethod
    def over(cls, moments: Iterable[date | datetime]) -> TimeRange:
        named = frozenset(moments)
        return cls(
            min(named, default=None),
            max(named, default=None),
            named if len(named) <= MAX_NAMED else None,
        )

    @classmethod
    def at(cls, moment: date | datetime | None) -> TimeRange:
        return cls(moment, moment)

    def __bool__(self) -> bool:
        return self.first is not None

    def days(self) -> TimeRange:
        """The same span in whole days."""
        if not isinstance(self.first, datetime):
            return self
        named = self.named and frozenset(moment.date() for moment in self.named)
        return TimeRange(self.first.date(), self.last.date(), named)

    def has_day(self, day: date) -> bool:
        days = self.days()
        return bool(days) and (
            day in days.named if days.named else days.first <= day <= days.last
        )

    def covers(self, column: str) -> Column:
        """A filter of literals, which prunes folders and row groups and is pushed into databases.

        It may let other values within the range pass. Use :func:`restrict` where the result depends on that.
        """
        if not self:
            return lit(False)
        if self.named:
            return expr(
                f"{column} IN ({', '.join(map(_to_sql_literal, sorted(self.named)))})"
            )
        return expr(
            f"{column} >= {_to_sql_literal(self.first)} AND {column} <= {_to_sql_literal(self.last)}"
        )


def prune_to_matching(
    rows: DataFrame, wanted: DataFrame, column: str, span: TimeRange | None = None
) -> DataFrame:
    """Exactly the rows whose run or day occurs in ``wanted``, read only from its ``span`` of the table."""
    span = TimeRange.of(wanted, column) if span is None else span
    in_span = rows.where(span.covers(column))
    return in_span.join(wanted.select(column).distinct(), column, "left_semi").select(
        *rows.columns
    )


def materialize_with_range(per_run: DataFrame) -> tuple[DataFrame, TimeRange]:
    """Compute a frame of a few rows per run once, with the span of its runs. Using either starts no further job."""
    table = per_run.toArrow()
    return per_run.sparkSession.createDataFrame(table, per_run.schema), TimeRange.over(
        table["run_ts"].to_pylist()
    )


def _to_sql_literal(moment: date | datetime) -> str:
    return f"{'TIMESTAMP_NTZ' if isinstance(moment, datetime) else 'DATE'} '{moment.isoformat()}'"
