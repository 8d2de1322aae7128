"""UTC calendar fields computed from epoch milliseconds.

Dates and hours come from integer arithmetic on the instant, so they do not
depend on the session's time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def today() -> str:
    """The current UTC date as text."""
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def utc_date_of_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """Two-digit UTC hour, '00' to '23'."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def days_div_365(birthday: Column, as_of: Column) -> Column:
    """Whole days from birthday to as_of divided by 365, rounded down."""
    return F.floor(F.datediff(as_of, birthday) / F.lit(365)).cast("int")
