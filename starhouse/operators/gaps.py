"""Gaps between consecutive events of an entity, without sorting an entity in one task.

The count and mean of the gaps telescope: n events have n - 1 gaps summing to
last - first. Only the longest gap needs neighbours. Events are split by calendar day:
gaps inside a day come from a window over (entity, day), gaps across days from a window
over the per-day first and last times, which has at most one row per active day. A
customer holding a third of all rentals is then spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.calendar import days_between


def gap_stats(df: DataFrame, entity: str, time_col: str) -> DataFrame:
    """Per entity with at least two events: ``gaps``, ``avg_gap_days``, ``max_gap_days``.
    Events with a NULL time are ignored."""
    events = df.where(F.col(time_col).isNotNull()).select(entity, time_col)
    totals = (events.groupBy(entity)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_first"),
                   F.max(time_col).alias("_last"))
              .where(F.col("_n") >= 2))

    bucketed = events.withColumn("_day", F.to_date(time_col))
    in_day = Window.partitionBy(entity, "_day").orderBy(time_col)
    within = (bucketed
              .withColumn("_prev", F.lag(time_col).over(in_day))
              .groupBy(entity, "_day")
              .agg(F.max(days_between(F.col("_prev"), F.col(time_col))).alias("_gap"),
                   F.min(time_col).alias("_day_first"), F.max(time_col).alias("_day_last")))
    across_days = Window.partitionBy(entity).orderBy("_day")
    per_day = within.withColumn(
        "_cross", days_between(F.lag("_day_last").over(across_days), F.col("_day_first")))
    longest = per_day.groupBy(entity).agg(
        F.greatest(F.max("_gap"), F.max("_cross")).alias("max_gap_days"))

    stats = totals.select(
        entity,
        (F.col("_n") - 1).alias("gaps"),
        (days_between(F.col("_first"), F.col("_last")) / (F.col("_n") - 1)).alias("avg_gap_days"))
    return stats.join(longest, entity)
