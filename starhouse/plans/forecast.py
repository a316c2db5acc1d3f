"""Daily rental forecast from history with weekday, month and US holiday effects.

A multiplicative seasonal model fitted with plain aggregates: the overall mean rentals per
ordinary day, a factor per weekday and per calendar month, a holiday factor, and the
recent level relative to the whole history. All fitted tables have at most 12 rows, so
they are broadcast; the history itself is aggregated per day first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.calendar import weekday_name
from starhouse.functions.holidays import holidays_between_years_of
from starhouse.operators.calendar_ops import date_spine, flag_holidays


def daily_counts(rentals: DataFrame, time_col: str = "rental_date") -> DataFrame:
    """``(day, rentals)`` for every day from the first to the last start, 0 on empty days."""
    per_day = (rentals.where(F.col(time_col).isNotNull())
               .groupBy(F.to_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("rentals")))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = date_spine(bounds, F.col("lo"), F.col("hi"), "day")
    return days.join(per_day, "day", "left").select("day", F.coalesce("rentals", F.lit(0)).alias("rentals"))


def forecast_daily(history: DataFrame, horizon_days: int = 28, recent_days: int = 56) -> DataFrame:
    """Forecast ``(day, day_of_week, is_holiday, forecast_rentals)`` for the
    ``horizon_days`` days after the last day of ``history`` (``day``, ``rentals``)."""
    bounds = history.agg(F.max("day").alias("hi"))
    future = date_spine(bounds, F.date_add("hi", 1), F.date_add("hi", horizon_days), "day")
    holidays = holidays_between_years_of(history.select("day").unionByName(future), "day")
    hist = flag_holidays(history, "day", holidays).withColumns(
        {"_dow": F.dayofweek("day"), "_month": F.month("day")})
    ordinary = hist.where(~F.col("is_holiday"))
    overall = ordinary.agg(F.avg("rentals")).first()[0] or 0.0
    if overall == 0.0:
        return flag_holidays(future, "day", holidays).select(
            "day", weekday_name("day").alias("day_of_week"), "is_holiday", F.lit(0.0).alias("forecast_rentals"))
    weekday = ordinary.groupBy("_dow").agg((F.avg("rentals") / F.lit(overall)).alias("_wf"))
    month = ordinary.groupBy("_month").agg((F.avg("rentals") / F.lit(overall)).alias("_mf"))
    base = (hist.join(F.broadcast(weekday), "_dow", "left").join(F.broadcast(month), "_month", "left")
            .withColumn("_base", F.lit(overall) * F.coalesce("_wf", F.lit(1.0)) * F.coalesce("_mf", F.lit(1.0))))
    hol = base.where(F.col("is_holiday")).agg(F.sum("rentals").alias("n"), F.sum("_base").alias("b")).first()
    holiday_factor = (hol["n"] / hol["b"]) if hol["b"] else 1.0
    adjusted = F.col("_base") * F.when(F.col("is_holiday"), F.lit(holiday_factor)).otherwise(F.lit(1.0))
    last = history.agg(F.max("day")).first()[0]
    recent = base.where(F.col("day") > F.date_sub(F.lit(last), recent_days)).agg(
        F.sum("rentals").alias("n"), F.sum(adjusted).alias("b")).first()
    level = (recent["n"] / recent["b"]) if recent["b"] else 1.0
    ahead = (flag_holidays(future, "day", holidays)
             .withColumns({"_dow": F.dayofweek("day"), "_month": F.month("day")})
             .join(F.broadcast(weekday), "_dow", "left").join(F.broadcast(month), "_month", "left"))
    value = (F.lit(overall * level) * F.coalesce("_wf", F.lit(1.0)) * F.coalesce("_mf", F.lit(1.0))
             * F.when(F.col("is_holiday"), F.lit(holiday_factor)).otherwise(F.lit(1.0)))
    return ahead.select("day", weekday_name("day").alias("day_of_week"), "is_holiday",
                        value.alias("forecast_rentals"))
