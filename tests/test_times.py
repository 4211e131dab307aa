"""Tests for run date parsing, periods and UTC calendar functions."""

from datetime import date, datetime, timedelta

import pytest

from chaintally.functions.times import (
    Period,
    as_date,
    daily_periods,
    days_around,
    utc_date,
    utc_week,
)
from tests.ledgers import make_dataframe, utc


@pytest.mark.parametrize(
    "value",
    [
        "20190414",
        "2019-4-14",
        "2019-02-30",
        "2019-04-14 ",
        "",
        None,
        datetime(2019, 4, 14),
    ],
)
def test_as_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        as_date(value)


@pytest.mark.parametrize("end", ["2019-04-14", "2019-04-13"])
def test_period_requires_start_before_end(end):
    with pytest.raises(ValueError, match="must lie before"):
        Period.between("2019-04-14", end)


def test_daily_periods_have_no_gaps_or_overlaps():
    periods = daily_periods(date(2020, 2, 27), date(2020, 3, 2))
    assert [period.start.day for period in periods] == [27, 28, 29, 1]
    assert [period.end.day for period in periods] == [28, 29, 1, 2]


def test_days_around_includes_adjacent_days_for_short_interval():
    days = days_around([date(2019, 3, 1)], timedelta(minutes=1))
    assert days == {date(2019, 2, 28), date(2019, 3, 1), date(2019, 3, 2)}


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2019-04-14",
        "2019-04-14 23:59:59",
        "2019-04-15",
    ]
    df = make_dataframe(
        spark, "block_timestamp timestamp", [(utc(text),) for text in timestamps]
    )
    in_period = Period.between("2019-04-14", "2019-04-15").contains()
    assert df.select(utc_date(), utc_week(), in_period).collect() == [
        (date(1969, 12, 31), date(1969, 12, 29), False),
        (date(2019, 4, 14), date(2019, 4, 8), True),
        (date(2019, 4, 14), date(2019, 4, 8), True),
        (date(2019, 4, 15), date(2019, 4, 15), False),
    ]
