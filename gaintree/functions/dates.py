"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> Column:
    """Return the timestamp of the start of `day` in UTC."""
    return timestamp_seconds(lit((day - _EPOCH).days * _SECONDS_PER_DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month_index(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC month as months since January 1970, so consecutive months differ by one."""
    day = utc_date(timestamp)
    return (year(day) - _EPOCH.year) * 12 + month(day) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a `utc_month_index` value."""
    return add_months(lit(_EPOCH), month_index)
