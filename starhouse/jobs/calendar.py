"""Calendar jobs: date spines, the US holiday calendar and the monthly refresh horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.calendar import horizon_end, horizon_start
from starhouse.functions.holidays import holidays_between_years_of
from starhouse.jobs.sql_common import us_holidays_cte
from starhouse.operators.calendar_ops import date_spine as spine
from starhouse.sources.tables import read_tables


def date_spine(spark: SparkSession, root: str, start: dt.date | None = None,
               end: dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; the defaults are the first and
    last rental start days."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    days = F.to_date("rental_date")
    bounds = rentals.agg(F.min(days).alias("lo"), F.max(days).alias("hi"))
    lo = F.lit(start) if start is not None else F.col("lo")
    hi = F.lit(end) if end is not None else F.col("hi")
    return spine(bounds, lo, hi, "day")


DATE_SPINE_SQL = """
SELECT CAST(unnest(generate_series(min(CAST(rental_date AS DATE)), max(CAST(rental_date AS DATE)),
                                   INTERVAL 1 DAY)) AS DATE) AS day
FROM rentals"""


def us_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """US federal holidays and observed days for the years rentals cover."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    days = rentals.where(F.col("rental_date").isNotNull()).select(F.to_date("rental_date").alias("d"))
    return holidays_between_years_of(days, "d")


US_HOLIDAY_CALENDAR_SQL = f"""WITH
{us_holidays_cte("(SELECT min(year(rental_date)) FROM rentals)", "(SELECT max(year(rental_date)) FROM rentals)")}
SELECT holiday_date FROM holidays"""


def calendar_horizon(spark: SparkSession, root: str) -> DataFrame:
    """For each rental start day, the horizon a monthly calendar refresh run that day covers."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    days = rentals.where(F.col("rental_date").isNotNull()).select(F.to_date("rental_date").alias("run_day")).distinct()
    return days.select(
        "run_day", horizon_start("run_day").alias("horizon_start"), horizon_end("run_day").alias("horizon_end"),
        (F.datediff(horizon_end("run_day"), horizon_start("run_day")) + 1).alias("day_count"))


CALENDAR_HORIZON_SQL = """
WITH d AS (SELECT DISTINCT CAST(rental_date AS DATE) AS run_day FROM rentals WHERE rental_date IS NOT NULL),
h AS (SELECT run_day, CAST(date_trunc('month', run_day) AS DATE) AS horizon_start FROM d)
SELECT run_day, horizon_start, last_day(horizon_start + INTERVAL 365 DAY) AS horizon_end,
       CAST(date_diff('day', horizon_start, last_day(horizon_start + INTERVAL 365 DAY)) + 1 AS INTEGER) AS day_count
FROM h"""
