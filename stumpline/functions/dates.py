"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayname,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    month,
    quarter,
    timestamp_add,
    year,
)

_SATURDAY = 6
_EPOCH = "1970-01-01"


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension attributes. Weekdays are numbered 1 (Monday) to 7 (Sunday)."""
    weekday = F.weekday(date) + 1
    return {
        "day": dayofmonth(date),
        "month": month(date),
        "year": year(date),
        "quarter": quarter(date),
        "dayofweek": weekday,
        "dayofmonth": dayofmonth(date),
        "dayofyear": dayofyear(date),
        "dayofweekname": dayname(date),
        "isweekend": weekday >= _SATURDAY,
    }


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, F.weekday(date))


def utc_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", micros, lit(_EPOCH).cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, rounded down. May be negative."""
    return floor((end - start).cast("decimal(20, 6)")).cast("bigint")


def is_before(column: str, cutoff: str) -> Column:
    """Check whether a ``timestamp_ntz`` column is earlier than an ISO date or timestamp."""
    return col(column) < lit(cutoff).cast("timestamp_ntz")
