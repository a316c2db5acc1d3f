"""Key and reference checks that a relational database would enforce on write.

Both checks aggregate first (a partial hash aggregate per key), so a hot key costs one
row per map task, and only then compare keys across tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row:
    ``(table_name, key_value, row_count)``."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col("key_value").cast("long").alias("key_value"), "row_count")


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      child_table: str) -> DataFrame:
    """Non-NULL values of ``child_col`` that match no ``parent_col`` value, with the number
    of child rows holding each: ``(child_table, child_column, key_value, row_count)``."""
    counts = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_col).alias("key_value")).where(F.col("key_value").isNotNull())
    missing = counts.join(parents, "key_value", "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                          F.col("key_value").cast("long").alias("key_value"), "row_count")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
