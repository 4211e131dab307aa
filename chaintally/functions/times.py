"""Run date and UTC calendar helpers, all independent of the session time zone."""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    trunc,
    unix_micros,
)

DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def as_date(value: date | str) -> date:
    """Coerce a date or ``YYYY-MM-DD`` string to a date; raise ``ValueError`` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")


def utc_timestamp_literal(day: date, time_of_day: time = time.min) -> Column:
    """Build a timestamp literal from a date and a UTC time of day."""
    return lit(datetime.combine(day, time_of_day, timezone.utc))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size time bucket, counted from the epoch."""
    epoch_micros = f"unix_micros({timestamp_col})"
    bucket_micros = to_micros(bucket_size)
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) div {bucket_micros}"
    )


def utc_date(timestamp_col: str = "block_timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp_col, DAY).cast("int"))


def utc_week(timestamp_col: str = "block_timestamp") -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return trunc(utc_date(timestamp_col), "week")


def missed_daily_run(run_time: time) -> Column:
    """Flag late-arriving rows, loaded after ``run_time`` (UTC) on the day after their block date."""
    cutoff_offset = DAY + (datetime.combine(date.min, run_time) - datetime.min)
    cutoff_micros = time_bucket_index("block_timestamp", DAY) * to_micros(
        DAY
    ) + to_micros(cutoff_offset)
    return unix_micros("loaded_at") > cutoff_micros


def days_around(days: Iterable[date], padding: timedelta) -> set[date]:
    """Expand the given days by ``padding`` in both directions, rounded up to whole days."""
    padding_days = math.ceil(padding / DAY)
    return {
        day + offset * DAY
        for day in days
        for offset in range(-padding_days, padding_days + 1)
    }


@dataclass(frozen=True)
class Period:
    """A half-open UTC date range ``[start, end)``, with no lower bound if ``start`` is None."""

    start: date | None
    end: date

    def __post_init__(self) -> None:
        if self.start is not None and self.start >= self.end:
            raise ValueError(
                f"the start date {self.start} must lie before the end date {self.end}"
            )

    @classmethod
    def before(cls, end: date | str) -> "Period":
        """Create a period covering all history before ``end``."""
        return cls(None, as_date(end))

    @classmethod
    def between(cls, start: date | str, end: date | str) -> "Period":
        """Create a period from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(as_date(start), as_date(end))

    def contains(self, timestamp_col: str = "block_timestamp") -> Column:
        """Check whether a timestamp is in this period, using the raw column for predicate pushdown."""
        before_end = col(timestamp_col) < utc_timestamp_literal(self.end)
        return (
            before_end
            if self.start is None
            else (col(timestamp_col) >= utc_timestamp_literal(self.start)) & before_end
        )

    def contains_date(self, date_col: str = "block_date") -> Column:
        """Check whether a date column falls within this period."""
        before_end = col(date_col) < self.end
        return (
            before_end
            if self.start is None
            else (col(date_col) >= self.start) & before_end
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose block timestamp falls within this period.

        If the input is partitioned by UTC ``block_date``, other days' partitions are pruned.
        """
        filtered = df.where(self.contains())
        return (
            filtered.where(self.contains_date())
            if "block_date" in df.columns
            else filtered
        )


def daily_periods(start: date, end: date) -> list[Period]:
    """Split ``[start, end)`` into consecutive one-day periods."""
    if end < start:
        raise ValueError(f"the last date {end} lies before the first date {start}")
    return [
        Period(start + n * DAY, start + (n + 1) * DAY)
        for n in range((end - start).days)
    ]
