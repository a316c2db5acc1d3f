"""Day-partitioned Parquet datasets.

Rows are written under ``date_partition=YYYY-MM-DD`` folders. A write replaces exactly the
days it contains (dynamic partition overwrite) and leaves every other day as it was, so a
rerun with some changed days rewrites only those days. Before the write the rows are range
partitioned on (day, row key): each task writes a contiguous slice, a busy day is split over
several tasks instead of one, and small days share a task instead of making one tiny file
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.runtime import target_partitions

PARTITION_COLUMN = "date_partition"


def with_day(df: DataFrame, time_col: str, partition_col: str = PARTITION_COLUMN) -> DataFrame:
    """Add the calendar day of ``time_col`` and drop rows without one."""
    return df.withColumn(partition_col, F.to_date(F.col(time_col))).where(F.col(partition_col).isNotNull())


def write_days(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN,
               sort_cols: list | None = None, num_partitions: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the days present."""
    n = num_partitions or target_partitions(df)
    order = [F.col(partition_col)] + [F.col(c) if isinstance(c, str) else c for c in (sort_cols or [])]
    (df.repartitionByRange(n, *order)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def days_in(df: DataFrame, partition_col: str = PARTITION_COLUMN) -> DataFrame:
    return df.select(partition_col).distinct()


def day_counts(spark: SparkSession, path: str, days: DataFrame | None = None,
               partition_col: str = PARTITION_COLUMN) -> DataFrame:
    """Rows per day folder of a dataset, optionally only for the given days."""
    data = spark.read.parquet(path)
    counts = data.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))
    if days is not None:
        counts = counts.join(days, partition_col, "left_semi")
    return counts
