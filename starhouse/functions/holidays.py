"""US federal holidays as Spark expressions over a year column.

The calendar is built from rules, not from a per-row library call, so it is computed on
executors for any range of years and joined to dates as a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The US federal holidays, as (name, month, day) for fixed dates, each also observed on
# the Friday before when it falls on a Saturday and on the Monday after when it falls on
# a Sunday. Juneteenth counts from 2021.
FIXED_HOLIDAYS = (
    ("New Year's Day", 1, 1),
    ("Juneteenth National Independence Day", 6, 19),
    ("Independence Day", 7, 4),
    ("Veterans Day", 11, 11),
    ("Christmas Day", 12, 25),
)
JUNETEENTH_FIRST_YEAR = 2021

# Floating holidays, as (name, month, weekday, which): the n-th given weekday of the
# month, or the last one when which is -1. Martin Luther King Jr. Day counts from 1986.
FLOATING_HOLIDAYS = (
    ("Martin Luther King Jr. Day", 1, "Mon", 3),
    ("Washington's Birthday", 2, "Mon", 3),
    ("Memorial Day", 5, "Mon", -1),
    ("Labor Day", 9, "Mon", 1),
    ("Columbus Day", 10, "Mon", 2),
    ("Thanksgiving", 11, "Thu", 4),
)
MLK_FIRST_YEAR = 1986


def _nth_weekday(year: Column, month: int, weekday: str, which: int) -> Column:
    if which > 0:
        first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
        return F.date_add(first, 7 * (which - 1))
    month_end = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(month_end, 7), weekday)


def _observed(day: Column) -> Column:
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return (F.when(dow == 7, F.date_sub(day, 1))
            .when(dow == 1, F.date_add(day, 1)))


def holiday_dates_for_year(year: Column) -> Column:
    """An array of every holiday and observed day generated by one year's rules.

    An observed day can fall in the neighbouring year (Friday Dec 31 for a Saturday Jan 1).
    """
    days = []
    for name, month, day in FIXED_HOLIDAYS:
        actual = F.make_date(year, F.lit(month), F.lit(day))
        if month == 6 and day == 19:
            actual = F.when(year >= JUNETEENTH_FIRST_YEAR, actual)
        days.append(actual)
        days.append(_observed(actual))
    for name, month, weekday, which in FLOATING_HOLIDAYS:
        day = _nth_weekday(year, month, weekday, which)
        if month == 1:
            day = F.when(year >= MLK_FIRST_YEAR, day)
        days.append(day)
    return F.array(*days)


def us_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Distinct holiday and observed dates that fall in ``first_year``..``last_year``.

    The year after the range is generated too, so a Jan 1 observed on Friday Dec 31 of the
    last year is included. The result has at most about 16 rows per year.
    """
    years = spark.range(first_year, last_year + 2).select(F.col("id").cast("int").alias("year"))
    return holidays_for_years(years, first_year_col=F.lit(first_year), last_year_col=F.lit(last_year))


def holidays_for_years(years: DataFrame, first_year_col: Column, last_year_col: Column) -> DataFrame:
    """Holiday dates generated from a DataFrame of ``year`` values, kept to a year range."""
    out = (years
           .select(F.explode(holiday_dates_for_year(F.col("year"))).alias("holiday_date"))
           .where(F.col("holiday_date").isNotNull())
           .where(F.year("holiday_date").between(first_year_col, last_year_col))
           .distinct())
    return out


def holidays_between_years_of(dates: DataFrame, date_col: str) -> DataFrame:
    """Holidays for every year from the smallest to the largest year of ``date_col``.

    The year bounds come from one aggregate over ``dates``; the year list is then built on
    executors with ``sequence``, so nothing but two integers passes through the driver.
    """
    bounds = dates.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
    years = (bounds.where(F.col("lo").isNotNull())
             .select("lo", "hi", F.explode(F.sequence(F.col("lo"), F.col("hi") + 1)).alias("year")))
    return (years
            .select("lo", "hi", F.explode(holiday_dates_for_year(F.col("year"))).alias("holiday_date"))
            .where(F.col("holiday_date").isNotNull())
            .where(F.year("holiday_date").between(F.col("lo"), F.col("hi")))
            .select("holiday_date")
            .distinct())
