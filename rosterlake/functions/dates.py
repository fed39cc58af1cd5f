"""Partition calendar and date arithmetic that is independent of the session time zone."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Start date of the hourly, daily and monthly partition calendars.
CALENDAR_START = date(2020, 1, 1)


@dataclass(frozen=True)
class DayRange:
    """Inclusive date range from ``first`` to ``last``. An omitted endpoint is unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"first day {self.first} is after last day {self.last}")

    @classmethod
    def single(cls, day: date) -> "DayRange":
        return cls(day, day)

    def covers(self, column: str) -> Column:
        """Return a date filter that supports partition pruning and Parquet predicate pushdown."""
        bounds = [(">=", self.first), ("<=", self.last)]
        predicates = [
            f"{column} {operator} DATE '{day}'" for operator, day in bounds if day
        ]
        return expr(" AND ".join(predicates) or "true")

    def shifted(self, days: int) -> "DayRange":
        offset = timedelta(days=days)
        return DayRange(
            self.first and self.first + offset, self.last and self.last + offset
        )

    def whole_months(self) -> "DayRange":
        """Return the range expanded to the start of its first month and the end of its last."""
        first, last = self.first, self.last
        return DayRange(
            first and first.replace(day=1),
            last and last.replace(day=calendar.monthrange(last.year, last.month)[1]),
        )


ALL_DAYS = DayRange()
CALENDAR = DayRange(CALENDAR_START)


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return expr(f"trunc(cast({column} AS date), 'month')")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return expr(f"trunc(cast({column} AS date), 'week')")


def hour_start(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = f"cast(cast({column} AS date) AS timestamp_ntz)"
    return expr(f"{midnight} + make_dt_interval(0, hour({column}))")


def epoch_seconds_sql(column: str, numeric_type: str) -> str:
    """Build SQL that converts a ``timestamp_ntz`` to seconds since the Unix epoch."""
    return f"cast({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS {numeric_type})"


def epoch_seconds(column: str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return expr(epoch_seconds_sql(column, "bigint"))


def day_start(day: date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{day} 00:00:00'")
