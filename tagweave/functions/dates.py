"""Date and time helpers.

Dates in the business tables are text; these helpers turn them into numbers
or compare them as text without wrapping the column, so that filters on the
bare column still reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Length in days of the units a lookback condition may use.
LOOKBACK_UNIT_DAYS = {"day": 1, "month": 30, "year": 365}


def as_date(value: str | dt.date | None) -> dt.date:
    """A date from ``yyyy-MM-dd`` text, a date, or None for today (UTC)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_key(col: Column) -> Column:
    """``1982-01-11`` -> 19820111 by removing every ``-``; no validation.

    ``1982-1-1`` gives 198211; text that is not an integer afterwards
    (slashes, a time of day, empty) gives null.
    """
    return F.regexp_replace(col, "-", "").try_cast("int")


def utc_time(column: str) -> Column:
    """The time that ``yyyy-MM-dd HH:mm:ss`` text states in UTC; null for any other text."""
    text = F.col(column)
    stated = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), F.concat(text, F.lit("Z")))
    return stated.try_cast("timestamp")


def valid_epoch(column: str) -> Column:
    """Epoch seconds written as 1 to 18 digits; null for any other text."""
    return F.when(F.col(column).rlike(r"^[0-9]{1,18}\z"), F.col(column)).try_cast("bigint")


def epoch_day(seconds: Column) -> Column:
    """The UTC calendar day of epoch seconds, as days since 1970-01-01."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def days_since(seconds: Column, as_of: str | dt.date | None) -> Column:
    """Whole calendar days from the UTC day of ``seconds`` to ``as_of``.

    Negative when the time lies after ``as_of``.  Pure integer arithmetic, so
    values far outside the calendar range (millisecond stamps read as
    seconds) never fail a cast.
    """
    day0 = (as_date(as_of) - dt.date(1970, 1, 1)).days
    return F.lit(day0).cast("bigint") - epoch_day(seconds)


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds formatted ``yyyy-MM-dd HH:mm:ss`` in the session zone.

    Seconds beyond Spark's timestamps, which count microseconds in 64 bits,
    give null.
    """
    return F.when(F.abs(seconds) <= (2**63 - 1) // 1_000_000, F.from_unixtime(seconds))


def shift_date(col: Column, days: int, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text by ``fmt``, add a signed number of days, format it again.

    The time of day is kept; text that does not parse gives null.  Parsing
    and formatting use the session time zone, so a clock time that falls in
    a daylight-saving gap of that zone moves with it; UTC sessions have none.
    """
    parsed = F.try_to_timestamp(col, F.lit(fmt))
    return F.date_format(parsed + F.make_interval(days=F.lit(days)), fmt)


def lookback_bounds(unit: str, amount: int, as_of: str | dt.date | None) -> tuple[str, str]:
    """Bounds ``[start, end)`` of a lookback window ending yesterday.

    N is ``amount`` times the unit length (month = 30 days, year = 365 days);
    the window covers N + 1 whole days before ``as_of``.  Both bounds are
    ``yyyy-MM-dd`` text, ready to compare with date or date-time text.
    """
    key = unit.strip().lower()
    if key not in LOOKBACK_UNIT_DAYS:
        raise ValueError(f"unknown lookback unit {unit!r}; expected day, month or year")
    n = LOOKBACK_UNIT_DAYS[key] * int(amount)
    end = as_date(as_of)
    start = end - dt.timedelta(days=n + 1)
    return start.isoformat(), end.isoformat()
