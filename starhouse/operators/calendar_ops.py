"""Calendar tables: date spines, holiday flags and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.calendar import date_attributes

#: Column order of the date dimension.
DIM_DATE_COLUMNS = ["date_key", "date", "day", "month", "year", "day_of_week",
                    "is_holiday", "is_weekend", "quarter"]


def date_spine(bounds: DataFrame, start: Column, end: Column, out_col: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, for each row of ``bounds``
    (normally one); nothing when start is after end (``sequence`` would count down)."""
    return (bounds.where(start.isNotNull() & end.isNotNull() & (start <= end))
            .select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias(out_col)))


def flag_holidays(days: DataFrame, date_col: str, holidays: DataFrame,
                  out_col: str = "is_holiday") -> DataFrame:
    """Add ``out_col``: whether the date is in ``holidays.holiday_date``.

    The holiday table has at most about 16 rows per year of the calendar, so it is
    broadcast.
    """
    marks = F.broadcast(holidays.select(F.col("holiday_date").alias("_h")).distinct())
    joined = days.join(marks, F.col(date_col) == F.col("_h"), "left")
    return joined.withColumn(out_col, F.col("_h").isNotNull()).drop("_h")


def date_dimension(days: DataFrame, date_col: str = "date", holidays: DataFrame | None = None) -> DataFrame:
    """The nine-column date dimension for the distinct non-NULL dates of ``days``.

    Without a holiday table ``is_holiday`` is false.
    """
    distinct = days.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
    if holidays is None:
        flagged = distinct.withColumn("is_holiday", F.lit(False))
    else:
        flagged = flag_holidays(distinct, "date", holidays)
    return flagged.select(*date_attributes(F.col("date")), "date", "is_holiday").select(*DIM_DATE_COLUMNS)


def activity_dates(rentals: DataFrame, start_col: str = "rental_date", end_col: str = "return_date",
                   out_col: str = "activity_date") -> DataFrame:
    """Distinct calendar dates of two timestamp columns, without NULL, in one scan."""
    both = F.explode(F.array(F.to_date(start_col), F.to_date(end_col)))
    return rentals.select(both.alias(out_col)).where(F.col(out_col).isNotNull()).distinct()
