"""Reducing versioned extracts to current rows, and describing their history.

Source extracts hold several versions of a row (one per ``last_update``) and exact repeats.
The current row of a key is its version with the greatest ``last_update``. It is found with
a hash aggregate of ``max(struct(last_update, ...))``: the partial aggregate collapses
repeats and old versions on the map side, so the shuffle carries at most one row per key
and map task, and no key can pile up in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.calendar import wall_clock


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_by_key(df: DataFrame, key: str, order_col: str = "last_update") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows tied on (key, order_col) must be copies, so the choice is deterministic. NULLs in
    the winning row win over older values. When every column is fixed-width (ids, numbers,
    times) each column is taken with ``max_by(col, order_col)``, whose buffers fit the hash
    aggregate; otherwise the row is packed into one ``max(struct(order_col, ...))``, which
    Spark aggregates by sorting.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in others):
        agg = df.groupBy(key).agg(F.max(order_col).alias(order_col),
                                  *[F.max_by(c, order_col).alias(c) for c in others])
        return agg.select(*df.columns)
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    agg = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return agg.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def latest_with_version_count(df: DataFrame, key: str, order_col: str = "last_update",
                              count_col: str = "version_count") -> DataFrame:
    """``latest_by_key`` plus the number of distinct ``order_col`` values per key."""
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    agg = df.groupBy(key).agg(F.max(packed).alias("_latest"),
                              F.count_distinct(order_col).alias(count_col))
    cols = [F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    return agg.select(*cols, F.col(count_col))


def rows_before(df: DataFrame, cutoff, order_col: str = "last_update") -> DataFrame:
    """Rows whose ``order_col`` is before ``cutoff`` (an as-of view of the extract)."""
    return df.where(F.col(order_col) < wall_clock(cutoff))
