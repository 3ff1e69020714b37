"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    trunc,
)

DAYS_PER_WEEK = 7
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_date(time: str) -> Column:
    """Return the date of a wall-clock timestamp column."""
    return col(time).cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def wall_seconds(time: Column) -> Column:
    """Convert a wall-clock timestamp to whole epoch seconds, ignoring daylight saving."""
    return (time - expr(_NTZ_EPOCH)).cast("long")


def from_wall_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of :func:`wall_seconds`."""
    return expr(_NTZ_EPOCH) + seconds.cast("interval second")


def floor_to_interval(seconds: Column, interval_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``interval_seconds``."""
    return floor(seconds / interval_seconds) * interval_seconds


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates.

    An empty range has no bounds. Its expressions are null, so filters on it match no rows and
    callers need no special case for input without dates.
    """

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first is not None and self.first > self.last:
            raise ValueError(
                f"The first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def of(cls, df: DataFrame, column: str) -> DateRange:
        """Return the range from the earliest to the latest date in a date or timestamp column."""
        return cls(
            *df.select(wall_clock_date(column))
            .agg(F.min(column), F.max(column))
            .first()
        )

    def __len__(self) -> int:
        return 0 if self.first is None else (self.last - self.first).days + 1

    def days(self) -> list[date]:
        """Return all dates in ascending order."""
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def ending(self, num_days: int, *, days_back: int = 0) -> DateRange:
        """Return a range of ``num_days`` days ending ``days_back`` days before this one ends."""
        if not self:
            return self
        end_date = self.last - timedelta(days_back)
        return DateRange(end_date - timedelta(num_days - 1), end_date)

    @property
    def start(self) -> Column:
        """The start date as a literal column."""
        return lit(self.first).cast("date")

    @property
    def end(self) -> Column:
        """The end date as a literal column."""
        return lit(self.last).cast("date")

    def holds(self, day: Column) -> Column:
        """Return whether a date is within the range."""
        return day.between(self.start, self.end)

    def offset(self, day: Column) -> Column:
        """Return the number of days from the start of the range to ``day``."""
        return datediff(day, self.start)

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per date in the range."""
        return explode(sequence(self.start, self.end))
