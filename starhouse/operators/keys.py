"""Dense, ordered surrogate keys and running totals without a single-task window.

A global ``row_number() OVER (ORDER BY id)`` runs in one task. Instead the rows are range
partitioned and sorted on the order columns, cut from their lineage in the shared checkpoint
folder (so both passes below see the very same partitions), counted per partition, and
each row's key is its position in its partition plus the total of all earlier partitions.
The per-partition table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.runtime import cut_lineage, target_partitions

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    return num_partitions or target_partitions(df)


def _ordered_and_tagged(df: DataFrame, order_cols: list, num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    ordered = cut_lineage(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols))
    pid = F.spark_partition_id()
    return (ordered
            .withColumn("_pid", pid)
            .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)))


def assign_surrogate_keys(df: DataFrame, order_cols: list, key_col: str, start_after: int = 0,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` numbering the rows ``start_after + 1, + 2, ...`` in ``order_cols`` order.

    The result equals ``start_after + row_number() OVER (ORDER BY order_cols)`` and does
    not depend on how the input was partitioned. Ties in ``order_cols`` get distinct keys in
    an unspecified order.
    """
    tagged = _ordered_and_tagged(df, order_cols, num_partitions)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    keyed = tagged.join(F.broadcast(offsets), "_pid")
    key = F.lit(int(start_after)) + F.col("_off") + F.col("_pos") + F.lit(1)
    return keyed.select(key.cast("long").alias(key_col), *[F.col(c) for c in df.columns])


def running_total(df: DataFrame, order_cols: list, value_col: str, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``, the sum of ``value_col`` over all rows strictly before each row in
    ``order_cols`` order (an exclusive prefix sum). ``order_cols`` must be unique."""
    tagged = _ordered_and_tagged(df, order_cols, num_partitions)
    sizes = tagged.groupBy("_pid").agg(F.sum(value_col).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*[F.col(c) for c in df.columns], (F.col("_off") + F.col("_local")).alias(out_col))


def max_key(df: DataFrame, key_col: str) -> int:
    """The largest existing key, 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
