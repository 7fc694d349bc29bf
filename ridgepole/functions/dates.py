"""Date ranges, UTC helpers and date expressions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from ridgepole.functions.sql import date_literal, quoted, timestamp_literal
from ridgepole.schemas import DAY

ONE_DAY = timedelta(days=1)

# Delay between the end of a day and its scheduled scoring time.
SCORING_DELAY = timedelta(minutes=15)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`. It is empty if `end` is before `start`."""

    start: date
    end: date

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def days(self) -> list[date]:
        """Return all dates in the range in ascending order."""
        return [
            self.start + offset * ONE_DAY
            for offset in range((self.end - self.start).days + 1)
        ]

    def holds(self, column: str = DAY) -> Column:
        """Build a range filter directly on the date column to allow partition pruning and predicate pushdown."""
        return expr(
            f"{quoted(column)} BETWEEN {date_literal(self.start)} AND {date_literal(self.end)}"
        )


def date_in(days: Iterable[date], column: str = DAY) -> Column:
    """Build a filter for the given dates, using literals to allow partition pruning."""
    literals = ", ".join(date_literal(day) for day in days)
    return expr(f"{quoted(column)} IN ({literals})" if literals else "false")


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime truncated to seconds, as stored in all tables."""
    return as_utc(datetime.now(UTC)).replace(microsecond=0)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def to_utc_date(value: date) -> date:
    """Return the UTC date of a datetime; a plain date is returned unchanged."""
    return as_utc(value).date() if isinstance(value, datetime) else value


def timestamp_lit(timestamp: datetime) -> Column:
    """Return a literal TIMESTAMP_NTZ column for the given time in UTC."""
    return expr(timestamp_literal(as_utc(timestamp)))


def scoring_due_time(column: str = DAY) -> Column:
    """Return the scheduled scoring time for the row's date."""
    return col(column).cast("timestamp_ntz") + lit(ONE_DAY + SCORING_DELAY)


def day_seed(seed: int, column: str = DAY) -> Column:
    """Derive a per-day seed by adding the date, as a yyyymmdd integer, to the base seed."""
    date_col = quoted(column)
    return expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col}) + {seed:d}"
    )


def date_bucket_index(boundaries: Sequence[date], column: str = DAY) -> Column:
    """Count the sorted `boundaries` on or before the row's date using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        condition = f"{quoted(column)} < {date_literal(boundaries[middle])}"
        return f"if({condition}, {build_search_sql(low, middle)}, {build_search_sql(middle + 1, high)})"

    return expr(build_search_sql(0, len(boundaries)))
