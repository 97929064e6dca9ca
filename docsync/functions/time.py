"""Time literals and calendar arithmetic for TIMESTAMP_NTZ columns.

Source times carry no zone, so bounds are built as TIMESTAMP_NTZ literals:
a Python datetime passed to ``lit`` would become a zoned timestamp and be
shifted by the session time zone when compared.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A literal bound: datetimes as TIMESTAMP_NTZ, other values unchanged."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def months_before(when: dt.datetime, months: int) -> dt.datetime:
    """``when`` minus whole calendar months; the day is clamped to the month's end."""
    index = when.year * 12 + (when.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(when.day, calendar.monthrange(year, month)[1])
    return when.replace(year=year, month=month, day=day)
