"""Calendar arithmetic on wall-clock timestamps.

Spark's ``timestamp_diff``, ``date_trunc`` and ``unix_timestamp`` convert a ``timestamp_ntz``
using the session time zone, which shifts timestamps that fall in a daylight-saving gap. These
functions use interval arithmetic instead, so results are independent of the time zone. Interval
logic operates on *minute indices*: whole minutes since the start of year 1.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    months_between,
    sequence,
    transform,
    trunc,
    year,
)

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _origin_timestamp() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def to_minute_index(ts: Column | str) -> Column:
    """Convert a timestamp to its minute index."""
    return minutes_between(_origin_timestamp(), ts)


def from_minute_index(minute_index: Column | str) -> Column:
    """Convert a minute index to the timestamp at the start of that minute."""
    return _origin_timestamp() + as_column(minute_index).cast("interval minute")


def to_period_index(minute_index: Column | str, period_minutes: int | Column) -> Column:
    """Return the index of the fixed-length period that contains ``minute_index``."""
    return floor(as_column(minute_index) / period_minutes)


def hour_start(ts: Column | str) -> Column:
    return from_minute_index(
        to_period_index(to_minute_index(ts), MINUTES_PER_HOUR) * MINUTES_PER_HOUR
    )


def month_start(ts: Column | str) -> Column:
    return trunc(as_column(ts).cast("date"), "month")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array with the first day of each month from ``start`` to ``end``, inclusive."""
    months = months_between(month_start(end), month_start(start)).cast("int")
    return transform(
        sequence(lit(0), months), lambda n: add_months(month_start(start), n)
    )


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def age_on(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in completed years on ``as_of_date``, negative if ``birth_date`` is later.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """

    def month_day_key(col: Column | str) -> Column:
        return month(col) * 100 + dayofmonth(col)

    is_before_birthday = month_day_key(as_of_date) < month_day_key(birth_date)
    return year(as_of_date) - year(birth_date) - is_before_birthday.cast("int")
