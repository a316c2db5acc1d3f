"""Top-k per group that stays parallel when a group is huge.

Ranking inside ``Window.partitionBy(group)`` sorts each whole group in one task, and there
may be very few groups (18 film categories). Rows are first ranked within (group, salt)
sub-groups, where the salt is a hash of a row id, keeping k per sub-group; every global
top-k row is in the top-k of its sub-group, so the second ranking over the survivors
(at most k x buckets rows per group) is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    salt_cols: list[str], rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, with a 1-based rank.

    ``order_cols`` must break all ties so the ranking is deterministic.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    inner = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(inner)).where(F.col("_r") <= k)
    outer = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = survivors.withColumn(rank_col, F.row_number().over(outer)).where(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_r")
