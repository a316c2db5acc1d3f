"""Calendar column expressions: keys, parts, weekday names, horizons.

Everything here is a built-in Spark expression over ``date`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """The date as an integer ``yyyyMMdd``; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(c) -> Column:
    """Full English weekday name with an initial capital (``Monday`` ... ``Sunday``)."""
    return F.date_format(_col(c), "EEEE")


def is_weekend(c) -> Column:
    """Saturday or Sunday. ``dayofweek`` counts 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(c)).isin(1, 7)


def date_attributes(c, prefix: str = "") -> list[Column]:
    """The date dimension's derived columns for a date column, in table order minus
    ``is_holiday``: date_key, day, month, year, day_of_week, is_weekend, quarter."""
    d = _col(c)
    return [
        date_key(d).alias(f"{prefix}date_key"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.month(d).alias(f"{prefix}month"),
        F.year(d).alias(f"{prefix}year"),
        weekday_name(d).alias(f"{prefix}day_of_week"),
        is_weekend(d).alias(f"{prefix}is_weekend"),
        F.quarter(d).alias(f"{prefix}quarter"),
    ]


def horizon_start(c) -> Column:
    """First day of the month of the run day."""
    return F.trunc(_col(c), "MM")


def horizon_end(c) -> Column:
    """Last day of the month that contains the horizon start plus 365 days."""
    return F.last_day(F.date_add(horizon_start(c), 365))


def days_between(start, end) -> Column:
    """Elapsed time between two timestamps in days (seconds / 86,400), as a double."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)) / F.lit(86400.0)


def add_days(c, days) -> Column:
    """A timestamp plus a whole number of days (a Column or an int)."""
    n = days if isinstance(days, Column) else F.lit(days)
    return _col(c) + F.make_dt_interval(n)


def wall_clock(value) -> Column:
    """A timestamp-without-time-zone literal from a ``datetime`` (or ISO text), built from
    text so the session time zone never shifts it."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
